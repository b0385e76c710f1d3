"""Exact half-up rounding and the silver edge rows, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlens.functions.exact import half_up_mean, half_up_quotient
from freightlens.functions.measures import aggregate, count_rows, mean, rate, total
from freightlens.operators import clean, marts
from freightlens.schema import LANDING_SCHEMA


def _landing_rows(spark, rows):
    """Landing records with defaults for every field not given (values made up for the test)."""
    base = {f.name: None for f in LANDING_SCHEMA.fields}
    base.update(booking_id="BK-1", booking_ts="2025-01-01 10:00:00", departure_ts="2025-01-02 10:00:00")
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in LANDING_SCHEMA.fields) for r in full], LANDING_SCHEMA)


def test_half_up_quotient_matches_decimal_rounding(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (5, 10000), (-5, 10000), (2, 3), (0, 5), (3, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_quotient("n", "d", 4)).collect()]
    assert got == [0.0713, 0.125, 0.0005, -0.0005, 0.6667, 0.0, None]


def test_rate_counts_only_known_flags(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    row = aggregate(df, [], [count_rows(), rate("r", "f", 4)]).first()
    assert row["bookings"] == 3 and row["r"] == 0.5


def test_mean_and_total_are_exact(spark):
    df = spark.createDataFrame([(1.005,), (None,)], "x double")
    row = aggregate(df, [], [mean("m", "x", 2), total("t", "x", 2)]).first()
    assert row["m"] == 1.01 and row["t"] == 1.01
    empty = spark.createDataFrame([(None,)], "x double")
    row = aggregate(empty, [], [mean("m", "x", 2), total("t", "x", 2)]).first()
    assert row["m"] is None and row["t"] is None
    neg = spark.createDataFrame([(-1.005,), (-1.005,)], "x double")
    assert aggregate(neg, [], [mean("m", "x", 2)]).first()["m"] == -1.01


def test_half_up_mean_unrounded(spark):
    df = spark.createDataFrame([(1, 3)], "s long, n long").withColumn("s", F.col("s").cast("decimal(38,12)"))
    assert abs(df.select(half_up_mean("s", "n", None)).first()[0] - 1 / 3) < 1e-15


def test_silver_edge_rows(spark):
    rows = _landing_rows(
        spark,
        [
            {"booking_id": None},
            {"booking_id": "BK-2", "channel": "PORTAL", "origin_hub": None, "destination_hub": "AAA",
             "booked_capacity": 3.0, "available_capacity": 2.0},
            {"booking_id": "BK-3", "channel": "api", "available_capacity": 0.0, "booked_capacity": 1.0,
             "missing_address": True, "missing_customs_doc": None, "wrong_weight": False, "missing_service_code": False},
            {"booking_id": "BK-4", "channel": None, "available_capacity": -1.0, "booked_capacity": 1.0,
             "booking_ts": "2025-01-01T10:00:00", "missing_address": True, "missing_customs_doc": True,
             "wrong_weight": False, "missing_service_code": True},
            {"booking_id": "BK-5", "channel": "API", "booking_ts": "n/a", "departure_ts": "2025-02-30 10:00:00"},
            {"booking_id": "BK-5", "channel": "API ", "booking_ts": " 2025-01-01 10:00:00"},
        ],
    )
    silver = {r["booking_id"]: r for r in clean.clean_bookings(rows).collect()}
    assert None not in silver and len(silver) == 4
    assert silver["BK-2"]["is_electronic"] is False and silver["BK-2"]["lane"] is None
    assert silver["BK-2"]["capacity_utilization"] == 1.5
    assert silver["BK-3"]["is_electronic"] is False and silver["BK-3"]["capacity_utilization"] is None
    assert silver["BK-3"]["defect_count"] is None
    assert silver["BK-4"]["is_electronic"] is False and silver["BK-4"]["capacity_utilization"] is None
    assert silver["BK-4"]["defect_count"] == 3
    assert silver["BK-4"]["booking_ts"] == dt.datetime(2025, 1, 1, 10, 0)
    assert silver["BK-4"]["booking_week"] == dt.datetime(2024, 12, 30)
    assert silver["BK-4"]["booking_month"] == dt.datetime(2025, 1, 1)
    assert silver["BK-4"]["booking_date"] == dt.date(2025, 1, 1)
    assert silver["BK-5"]["booking_ts"] is None
    assert clean.clean_bookings(rows).filter(F.col("booking_id") == "BK-5").count() == 2


def test_lead_buckets(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.99, 1.0, 3.0, 7.0, 14.0, None)], "lead_time_days double")
    got = [r[0] for r in df.select(marts.lead_bucket(F.col("lead_time_days"))).collect()]
    assert got == ["0_same_day", "0_same_day", "1_1-3_days", "2_3-7_days", "3_1-2_weeks", "4_2wk_plus", "4_2wk_plus"]


def test_partials_roll_up_like_direct_aggregation(spark, odd):
    from freightlens.functions.measures import finalize, merge_partials, partial_aggregate
    from freightlens.plans import bookings

    silver = bookings.silver(spark, odd)
    measures = marts.volume_daily_measures()
    daily = partial_aggregate(silver.withColumn("m", F.date_trunc("month", "booking_ts")), ["m", "booking_date", "mode"], measures)
    monthly = finalize(merge_partials(daily, ["m", "mode"], measures), ["m", "mode"], measures)
    direct = finalize(
        partial_aggregate(silver.withColumn("m", F.date_trunc("month", "booking_ts")), ["m", "mode"], measures),
        ["m", "mode"],
        measures,
    )
    assert monthly.exceptAll(direct).count() == 0 and direct.exceptAll(monthly).count() == 0
