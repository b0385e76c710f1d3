"""Versioned tables written by streaming micro-batches.

A micro-batch writes version ``v=<batch id>`` in full and then marks it
committed (Spark's ``_SUCCESS`` file). A batch replayed after a restart
rewrites only its own version folder, from the same inputs, so readers
always see one consistent, committed version; older versions are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _descending(spark: SparkSession, root: str, after: int = -1, before: int | None = None) -> Iterator[int]:
    """Batch ids of the committed versions between two ids, newest first. A version is looked into only when its turn comes."""
    fs, path = file_system(spark, root)
    if not fs.exists(path):
        return
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    ids = [int(name[len(_PREFIX):]) for name in names if name.startswith(_PREFIX)]
    for number in sorted((i for i in ids if i > after and (before is None or i < before)), reverse=True):
        if fs.exists(file_system(spark, f"{version_path(root, number)}/_SUCCESS")[1]):
            yield number


def committed_versions(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Batch ids of the committed versions under ``root`` that are newer than ``after``, ascending."""
    return sorted(_descending(spark, root, after))


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Batch id of the newest committed version, or of the newest older than ``before``, if any. Older ones aren't looked into."""
    return next(_descending(spark, root, before=before), None)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:010d}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, folder = file_system(spark, path)
    return fs.getContentSummary(folder).getLength()


def latest_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The newest committed version older than ``batch_id``, if any."""
    older = newest_version(spark, root, batch_id)
    return None if older is None else version_path(root, older)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version."""
    newest = newest_version(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, newest))
