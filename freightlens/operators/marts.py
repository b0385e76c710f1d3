"""The six gold marts over silver bookings.

Each mart is one ``groupBy().agg()``: Spark aggregates partially on the map
side, so a skewed key (a channel holding a third of all rows) shuffles one
row per task, not its rows. NULL keys form groups of their own and key values
are taken as they are, so ``road`` and ``ROAD`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.measures import (
    Measure,
    aggregate,
    count_rows,
    distinct_count,
    mean,
    rate,
    total,
)

# Lead-time buckets: upper bounds (exclusive) in days and their labels; anything else falls in the last.
LEAD_BUCKETS = [(1, "0_same_day"), (3, "1_1-3_days"), (7, "2_3-7_days"), (14, "3_1-2_weeks")]
LAST_LEAD_BUCKET = "4_2wk_plus"

MART_NAMES = [
    "volume_daily_by_mode",
    "lane_concentration",
    "booking_velocity",
    "quality_by_channel",
    "completeness_breakdown",
    "quality_monthly_trend",
]


def lead_bucket(lead_time_days: Column) -> Column:
    """Lead-time bucket label; NULL lead times fall in the last bucket, negative ones in the first."""
    expr = None
    for bound, label in LEAD_BUCKETS:
        expr = F.when(lead_time_days < bound, label) if expr is None else expr.when(lead_time_days < bound, label)
    return expr.otherwise(LAST_LEAD_BUCKET)


def amendment_flag() -> Column:
    """True when the booking was amended at least once; NULL when the count is unknown."""
    return F.col("amendment_count") > 0


def volume_daily_measures() -> list[Measure]:
    return [
        count_rows(),
        total("total_weight_kg", "weight_kg", 1),
        total("total_volume_m3", "volume_m3", 2),
        mean("avg_capacity_utilization", "capacity_utilization", 4),
        mean("avg_lead_time_days", "lead_time_days", 2),
    ]


def volume_daily_by_mode(silver: DataFrame) -> DataFrame:
    """Daily volume per mode: bookings, weight, volume, mean utilization and lead time."""
    return aggregate(silver, ["booking_date", "mode"], volume_daily_measures())


def lane_concentration(silver: DataFrame) -> DataFrame:
    """Per directed lane and mode: bookings, exact distinct customers, weight, FTR rate, lead time."""
    return aggregate(
        silver,
        ["lane", "origin_hub", "destination_hub", "mode"],
        [
            count_rows(),
            distinct_count("distinct_customers", "customer_id"),
            total("total_weight_kg", "weight_kg", 1),
            rate("ftr_rate", "first_time_right", 4),
            mean("avg_lead_time_days", "lead_time_days", 2),
        ],
    )


def booking_velocity(silver: DataFrame) -> DataFrame:
    """Weekly bookings per lead-time bucket, with the mean lead time."""
    bucketed = silver.withColumn("lead_bucket", lead_bucket(F.col("lead_time_days")))
    return aggregate(
        bucketed,
        ["booking_week", "lead_bucket"],
        [count_rows(), mean("avg_lead_time_days", "lead_time_days", 2)],
    )


def channel_quality_measures() -> list[Measure]:
    return [
        count_rows(),
        rate("ftr_rate", "first_time_right", 4),
        mean("avg_defects_per_booking", "defect_count", 3),
        rate("amendment_rate", amendment_flag(), 4),
        rate("cancel_rate", "cancelled", 4),
        rate("no_show_rate", "no_show", 4),
    ]


def quality_by_channel(silver: DataFrame) -> DataFrame:
    """Per channel and electronic flag: FTR, defects per booking, amendment, cancel and no-show rates."""
    return aggregate(silver, ["channel", "is_electronic"], channel_quality_measures())


def completeness_breakdown(silver: DataFrame) -> DataFrame:
    """Per channel, the rate of each completeness defect flag. There is no overall row."""
    return aggregate(
        silver,
        ["channel"],
        [
            count_rows(),
            rate("rate_missing_address", "missing_address", 4),
            rate("rate_missing_customs_doc", "missing_customs_doc", 4),
            rate("rate_wrong_weight", "wrong_weight", 4),
            rate("rate_missing_service_code", "missing_service_code", 4),
        ],
    )


def quality_monthly_trend(silver: DataFrame) -> DataFrame:
    """Per booking month (NULL for unreadable times): FTR, electronic share, defects, no-show rate."""
    return aggregate(
        silver,
        ["booking_month"],
        [
            count_rows(),
            rate("ftr_rate", "first_time_right", 4),
            rate("electronic_share", "is_electronic", 4),
            mean("avg_defects_per_booking", "defect_count", 3),
            rate("no_show_rate", "no_show", 4),
        ],
    )


MART_BUILDERS = {
    "volume_daily_by_mode": volume_daily_by_mode,
    "lane_concentration": lane_concentration,
    "booking_velocity": booking_velocity,
    "quality_by_channel": quality_by_channel,
    "completeness_breakdown": completeness_breakdown,
    "quality_monthly_trend": quality_monthly_trend,
}
