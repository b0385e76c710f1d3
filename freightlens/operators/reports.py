"""Headline KPIs, dashboard datasets and ordered reports over silver and the marts.

Roll-ups that start from a mart take the mart as an argument, so the
dashboards read the small stored aggregates instead of rescanning bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from freightlens.functions.exact import half_up_quotient
from freightlens.functions.measures import aggregate, count_rows, maximum, mean, minimum, rate, total
from freightlens.operators.marts import amendment_flag

# The four completeness rates of the channel breakdown, in tie-break order.
COMPLETENESS_RATES = [
    "rate_missing_address",
    "rate_missing_customs_doc",
    "rate_wrong_weight",
    "rate_missing_service_code",
]

# Headline KPIs of the serving snapshot, in output order.
SNAPSHOT_METRICS = ["ftr_rate", "automation_share", "no_show_rate", "amendment_rate", "avg_lead_time_days"]


def velocity_mix(velocity: DataFrame) -> DataFrame:
    """Total bookings per lead-time bucket, summed from the weekly velocity mart."""
    return velocity.groupBy("lead_bucket").agg(F.sum("bookings").cast("bigint").alias("bookings"))


def monthly_volume_by_mode(daily: DataFrame) -> DataFrame:
    """Bookings per month and mode, rolled up from the daily volume mart."""
    month = F.date_trunc("month", F.col("booking_date").cast("timestamp")).alias("booking_month")
    return daily.groupBy(month, "mode").agg(F.sum("bookings").cast("bigint").alias("bookings"))


def utilization_by_mode(daily: DataFrame) -> DataFrame:
    """Per mode, unweighted means of the daily mart's stored means: every day counts equally."""
    return aggregate(
        daily,
        ["mode"],
        [
            mean("avg_cap_util", "avg_capacity_utilization", 4),
            mean("avg_lead", "avg_lead_time_days", 2),
            total("bookings", "bookings", 0),
        ],
    ).withColumn("bookings", F.col("bookings").cast("bigint"))


def kpi_summary(silver: DataFrame) -> DataFrame:
    """One row of headline KPIs over all bookings."""
    return aggregate(
        silver,
        [],
        [
            count_rows(),
            rate("ftr_rate", "first_time_right", 4),
            rate("automation_share", "is_electronic", 4),
            rate("no_show_rate", "no_show", 4),
            rate("amendment_rate", amendment_flag(), 4),
            mean("avg_lead_time_days", "lead_time_days", 2),
        ],
    )


def volume_summary(silver: DataFrame) -> DataFrame:
    """Dashboard counter: total bookings, total weight and mean lead time."""
    return aggregate(
        silver,
        [],
        [count_rows(), total("total_weight_kg", "weight_kg", 0), mean("avg_lead_time", "lead_time_days", 2)],
    )


def ftr_by_channel(silver: DataFrame, digits: int | None = 4, skip_null: bool = False) -> DataFrame:
    """First-time-right rate and bookings per channel, best channel first.

    ``digits=None`` leaves the rate unrounded; ``skip_null`` leaves out the
    NULL channel.
    """
    rows = silver.filter(F.col("channel").isNotNull()) if skip_null else silver
    return (
        aggregate(rows, ["channel"], [rate("ftr_rate", "first_time_right", digits), count_rows()])
        .orderBy(F.col("ftr_rate").desc_nulls_last(), F.col("channel").asc_nulls_first())
    )


# Standard ordered reads of the marts: mart -> sort columns (a leading '-' sorts descending).
MART_REPORT_ORDER = {
    "quality_by_channel": ["-ftr_rate", "channel", "is_electronic"],
    "quality_monthly_trend": ["booking_month"],
    "completeness_breakdown": ["channel"],
}


def mart_report(mart: DataFrame, columns: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """An ordered read of a mart: chosen columns, sorted by ``order`` (``-name`` for descending).

    Marts are small, so the global sort runs on few rows.
    """
    selected = mart.select(*(columns or mart.columns))
    keys = [
        F.col(o[1:]).desc_nulls_last() if o.startswith("-") else F.col(o).asc_nulls_first() for o in (order or [])
    ]
    return selected.orderBy(*keys) if keys else selected


def report_cells(mart: DataFrame, name: str) -> DataFrame:
    """A mart's ordered report with a row for each number: ``report``, ``position``, ``label``, ``measure``, ``value``.

    ``label`` is the row's channel or month. Reports are small, so one task numbers their rows.
    """
    order = MART_REPORT_ORDER[name]
    keys = [F.desc_nulls_last(o[1:]) if o.startswith("-") else F.asc_nulls_first(o) for o in order]
    label = F.date_format("booking_month", "yyyy-MM-dd") if "booking_month" in mart.columns else F.col("channel")
    numbers = [f.name for f in mart.schema.fields if isinstance(f.dataType, NumericType)]
    placed = mart.select(
        F.lit(name).alias("report"), F.row_number().over(Window.orderBy(*keys)).alias("position"), label.alias("label"),
        *[F.col(c).cast("double").alias(c) for c in numbers],
    )
    return placed.unpivot(["report", "position", "label"], numbers, "measure", "value")


def lead_time_by_mode(silver: DataFrame) -> DataFrame:
    """Exact (unrounded) mean lead time per mode; NULL modes and lead times are left out."""
    known = silver.filter(F.col("mode").isNotNull() & F.col("lead_time_days").isNotNull())
    return aggregate(known, ["mode"], [mean("avg_lead_time_days", "lead_time_days", None)])


def profile_bookings(silver: DataFrame) -> DataFrame:
    """One-row profile: row count, booking time range and outcome rates @3."""
    has_reason = F.coalesce(F.length("defect_reason") > 0, F.lit(False))
    return aggregate(
        silver,
        [],
        [
            count_rows("rows"),
            minimum("first_booking_ts", "booking_ts"),
            maximum("last_booking_ts", "booking_ts"),
            rate("ftr_rate", "first_time_right", 3),
            rate("amendment_rate", amendment_flag(), 3),
            rate("cancel_rate", "cancelled", 3),
            rate("no_show_rate", "no_show", 3),
            rate("has_reason_rate", has_reason, 3),
        ],
    )


def category_mix(silver: DataFrame, dimensions: tuple[str, ...] = ("channel", "mode")) -> DataFrame:
    """Count and share @3 of each value of each dimension, NULL a value of its own.

    All dimensions are counted in one pass; the shares divide by the grand
    total, which is summed from the handful of per-value rows.
    """
    stacked = silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
        ).alias("kv")
    ).select("kv.dimension", "kv.value")
    counts = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("bookings"))
    per_dimension = Window.partitionBy("dimension")
    return counts.select(
        "dimension",
        "value",
        "bookings",
        half_up_quotient(F.col("bookings"), F.sum("bookings").over(per_dimension), 3).alias("share"),
    )


def top_lane_modes(lanes: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest (lane, mode) rows of the lane mart; ties by lane, then mode, NULL first."""
    return (
        lanes.orderBy(F.col("bookings").desc(), F.col("lane").asc_nulls_first(), F.col("mode").asc_nulls_first())
        .limit(n)
        .select("lane", "mode", "bookings", "total_weight_kg", "ftr_rate", "avg_lead_time_days")
    )


def top_lanes(lanes: DataFrame, n: int | None = 12) -> DataFrame:
    """Busiest directed lanes across modes; weight is the sum of the mart's rounded weights, @0."""
    rolled = aggregate(lanes, ["lane"], [total("bookings", "bookings", 0), total("total_weight_kg", "total_weight_kg", 0)])
    ordered = rolled.withColumn("bookings", F.col("bookings").cast("bigint")).orderBy(
        F.col("bookings").desc(), F.col("lane").asc_nulls_first()
    )
    return ordered.limit(n) if n is not None else ordered


def monthly_series(monthly: DataFrame, metrics: tuple[str, ...] = ("electronic_share", "no_show_rate")) -> DataFrame:
    """One metric per row and month from the monthly quality mart, NULLs removed, months ascending."""
    long = monthly.unpivot(["booking_month"], list(metrics), "metric", "value")
    return (
        long.filter(F.col("booking_month").isNotNull() & F.col("value").isNotNull())
        .select("metric", "booking_month", F.col("value").cast("double"))
        .orderBy("metric", "booking_month")
    )


def kpi_snapshot(silver: DataFrame) -> DataFrame:
    """The five unrounded headline KPIs as ``(metric, value)`` rows, from one aggregation pass."""
    wide = aggregate(
        silver,
        [],
        [
            rate("ftr_rate", "first_time_right", None),
            rate("automation_share", "is_electronic", None),
            rate("no_show_rate", "no_show", None),
            rate("amendment_rate", amendment_flag(), None),
            mean("avg_lead_time_days", "lead_time_days", None),
        ],
    )
    return wide.unpivot([], SNAPSHOT_METRICS, "metric", "value").select("metric", F.col("value").cast("double"))


def top_defect_by_channel(completeness: DataFrame) -> DataFrame:
    """Per channel, the completeness defect with the highest rate; ties go to the earlier rate name."""
    long = completeness.select(
        "channel",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.col(c).alias("rate"), F.lit(-i).alias("order"), F.lit(c).alias("defect")
                    )
                    for i, c in enumerate(COMPLETENESS_RATES)
                ]
            )
        ).alias("d"),
    ).filter(F.col("d.rate").isNotNull())
    best = long.groupBy("channel").agg(F.max("d").alias("best"))
    return best.select("channel", F.col("best.defect").alias("defect"), F.col("best.rate").alias("rate"))
