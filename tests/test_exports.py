"""Exports and publishing: exact round trips."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from freightlens.functions.timestamps import parse_landing_ts
from freightlens.plans import bookings
from freightlens.schema import LANDING_COLUMNS, LANDING_SCHEMA
from freightlens.sources import export, publish


def test_shards_are_time_ordered_and_round_trip(spark, odd):
    silver = bookings.silver(spark, odd)
    path = f"{tempfile.mkdtemp(prefix='shards-')}/out"
    export.export_shards(silver, path, 8)
    summary = export.shard_summary(spark, path).collect()
    assert [r["shard"] for r in summary] == list(range(8))
    assert sum(r["rows"] for r in summary) == silver.count()
    for a, b in zip(summary, summary[1:]):
        if a["max_booking_ts"] is not None and b["min_booking_ts"] is not None:
            assert a["max_booking_ts"] <= b["min_booking_ts"]
    back = spark.read.schema(LANDING_SCHEMA).json(path)
    typed = back.withColumns({c: parse_landing_ts(c) for c in ("booking_ts", "departure_ts")})
    original = silver.select(*LANDING_COLUMNS).withColumn("amendment_count", F.col("amendment_count").cast("bigint"))
    assert typed.exceptAll(original).count() == 0 and original.exceptAll(typed).count() == 0
    null_shards = back.filter(F.col("booking_ts").isNull()).select(F.col("_metadata.file_name")).distinct().collect()
    assert all("part-00007" in r[0] for r in null_shards)


def test_preview_csv_round_trip(spark, odd):
    silver = bookings.silver(spark, odd)
    path = f"{tempfile.mkdtemp(prefix='preview-')}/out"
    back = export.export_preview(silver, path, 200)
    assert len(glob.glob(f"{path}/*.csv")) == 1
    want = export.earliest_bookings(silver, 200)
    assert back.count() == 200
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    with open(glob.glob(f"{path}/*.csv")[0], encoding="utf-8") as fh:
        assert fh.readline().strip().split(",") == LANDING_COLUMNS


def test_publish_keeps_comment_and_tags(spark, sf0001):
    silver = bookings.silver(spark, sf0001)
    root = f"{tempfile.mkdtemp(prefix='published-')}/bookings_clean"
    name = "silver_test.bookings_clean"
    publish.publish_table(silver, name, root, publish.SILVER_COMMENT, publish.SILVER_TAGS)
    publish.publish_table(silver.limit(10), name, root, publish.SILVER_COMMENT, publish.SILVER_TAGS)
    assert spark.table(name).count() == 10
    location = publish.publish_table(silver, name, root, publish.SILVER_COMMENT, publish.SILVER_TAGS)
    assert spark.table(name).count() == silver.count()
    assert publish.table_comment(spark, name) == publish.SILVER_COMMENT
    tags = {(r[0], r[1]): r[2] for r in publish.table_tags(spark, name).collect()}
    assert len(tags) == 14 and tags[("defect_reason", "genai_input")] == "true"
    by_path = spark.read.parquet(location)
    assert by_path.schema["channel"].metadata[publish.TAGS_KEY]["topic"] == "automation_share"


def test_partitioned_silver_reads_back_whole(spark, odd, tmp_path):
    records = bookings.booking_records(spark, odd)
    stored, report = bookings.write_silver(records, str(tmp_path / "silver"), partition_by=("booking_month",))
    silver = bookings.silver(spark, odd)
    assert stored.columns == silver.columns
    assert stored.exceptAll(silver).count() == 0 and silver.exceptAll(stored).count() == 0
    assert report.filter("rule = 'valid_booking_id'").first()["failed"] == records.filter("booking_id IS NULL").count()


def test_bookings_of_one_moment_fill_all_shards(spark, sf0001):
    # Made up for the test: every booking is moved to one moment.
    silver = bookings.keyed_silver(spark, sf0001).withColumn("booking_ts", F.lit("2025-11-03 10:00:00").cast("timestamp"))
    path = f"{tempfile.mkdtemp(prefix='burst-')}/out"
    export.export_shards(silver, path, 8, tiebreak=bookings.RECORD_KEY, compression="gzip")
    assert len(glob.glob(f"{path}/part-*.json.gz")) == 8
    rows = [r["rows"] for r in export.shard_summary(spark, path).collect()]
    assert sum(rows) == silver.count() and min(rows) * 2 > max(rows)
