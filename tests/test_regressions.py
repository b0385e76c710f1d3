"""Cases that once gave wrong results, with values worked out by hand."""

from __future__ import annotations

import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from freightlens.operators import audit, defects
from freightlens.plans import bookings, reports
from freightlens.session import work_dir
from freightlens.sources import export


def test_road_capacity_is_rounded_as_its_unit(spark):
    row = spark.createDataFrame([("ROAD", 5.0, 0.0139)], "mode string, weight_kg double, volume_m3 double")
    units = audit.recompute_freight_units(row)
    found = row.select(units["ldm"].alias("ldm"), units["booked_capacity"].alias("capacity")).first()
    assert tuple(found) == (0.008, 0.008)


def test_bookings_without_a_time_go_to_the_last_shard(spark, sf0001):
    silver = bookings.silver(spark, sf0001)
    silver = silver.withColumn("booking_ts", F.when(F.crc32(F.col("booking_id")) % 3 > 0, F.col("booking_ts")))
    path = work_dir(spark, "shards")
    export.export_shards(silver, path)
    lines = spark.read.json(path).groupBy(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("s"))
    missing = {r.s: r.n for r in lines.agg(F.count_if(F.col("booking_ts").isNull()).alias("n")).collect() if r.n}
    assert missing == {7: silver.where("booking_ts is null").count()}


def test_texts_with_line_breaks_and_quotes_stay_whole_in_the_preview(spark, sf0001):
    # Made-up defect texts.
    text = F.lit('first line\n"quoted", then\r\nanother \\ "" end')
    silver = bookings.silver(spark, sf0001).withColumn("defect_reason", text)
    back = export.export_preview(silver, work_dir(spark, "preview"), 5)
    assert [r.defect_reason for r in back.collect()] == [silver.first().defect_reason] * 5


def test_only_complete_objects_with_text_are_answers(spark):
    cases = {
        '{"category":"A"} hope this helps': None, '{"category":5}': None, '{"category":"cut': None, "[1]": None,
        '{"result":{"category":"I"},"category":"T"}': "I", '{"result":"{}","category":"T"}': "T",
        '{"category":"A"}{"category":"B"}': None, '{"category":"A"}, {"category":"B"}': None, ' {"category":"S"}\n': "S",
        '\n\t{"category":"L"}\r\n\n': "L", '\u00a0{"category":"N"}': None,
    }
    answers = spark.createDataFrame([(k, k) for k in cases], "text string, answer string")
    assert {r.text: r.defect_category for r in defects.flatten_classification(answers, "answer").collect()} == cases


def test_a_failing_classifier_fails_the_job(spark):
    def broken(texts):
        raise RuntimeError("no answer")

    with pytest.raises(Exception, match="no answer"):
        defects.classify_texts(spark.createDataFrame([("x",)], "defect_reason string"), broken).collect()


def test_a_refresh_replaces_the_marts_under_their_names(spark, sf0001, odd):
    bookings.refresh_marts(spark, odd)
    bookings.refresh_marts(spark, sf0001)
    mart = bookings.stored_mart(spark, "booking_velocity")
    from_mart, built = reports.velocity_mix(spark, sf0001, mart), reports.velocity_mix(spark, sf0001)
    assert from_mart.collect() == built.collect()
    assert not any("booking_records" in f for f in from_mart.inputFiles())
