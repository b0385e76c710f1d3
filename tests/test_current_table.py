"""The table of latest booking versions: replayed batches, and reading some columns only."""

from __future__ import annotations
from freightlens.plans import bookings
from freightlens.streaming import versions


def test_newest_version_skips_what_was_not_committed(spark, tmp_path):
    root = f"{tmp_path}/versions"
    assert versions.newest_version(spark, root) is None and versions.committed_versions(spark, root) == []
    for number in (0, 3, 12):
        spark.range(number).write.parquet(versions.version_path(root, number))
    (tmp_path / "versions" / "v=0000000020").mkdir()
    assert versions.newest_version(spark, root) == 12 and versions.newest_version(spark, root, 12) == 3
    assert versions.committed_versions(spark, root, after=0) == [3, 12]
    assert versions.latest_before(spark, root, 0) is None
