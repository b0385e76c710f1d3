"""Ad-hoc KPI drill-downs and concentration, quantile and capacity reports.

Every KPI of the booking glossary is a named :class:`Measure`, so any set of
them can be asked for by any booking dimensions at day, week or month grain.
Drill-downs always start from silver: stored mart rates and distinct counts do
not add up across rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exact import half_up_quotient
from freightlens.functions.measures import Measure, aggregate, count_rows, count_values, count_where, maximum, mean, rate, total
from freightlens.operators.common import attach_single_row
from freightlens.operators.marts import amendment_flag

# Glossary KPIs: name -> builder of its measure with a given number of decimals.
KPIS: dict[str, Callable[[int | None], Measure]] = {
    "bookings": lambda d: count_rows("bookings"),
    "ftr_rate": lambda d: rate("ftr_rate", "first_time_right", d),
    "automation_share": lambda d: rate("automation_share", "is_electronic", d),
    "amendment_rate": lambda d: rate("amendment_rate", amendment_flag(), d),
    "no_show_rate": lambda d: rate("no_show_rate", "no_show", d),
    "cancel_rate": lambda d: rate("cancel_rate", "cancelled", d),
    "avg_lead_time_days": lambda d: mean("avg_lead_time_days", "lead_time_days", d),
    "avg_capacity_utilization": lambda d: mean("avg_capacity_utilization", "capacity_utilization", d),
    "avg_defects_per_booking": lambda d: mean("avg_defects_per_booking", "defect_count", d),
    "total_weight_kg": lambda d: total("total_weight_kg", "weight_kg", d),
    "total_volume_m3": lambda d: total("total_volume_m3", "volume_m3", d),
}

# Default rounding of each KPI: rates @4, lead time and weight means @2.
KPI_DIGITS = {
    "bookings": None,
    "ftr_rate": 4,
    "automation_share": 4,
    "amendment_rate": 4,
    "no_show_rate": 4,
    "cancel_rate": 4,
    "avg_lead_time_days": 2,
    "avg_capacity_utilization": 4,
    "avg_defects_per_booking": 3,
    "total_weight_kg": 1,
    "total_volume_m3": 2,
}

# Time grains and the silver column that carries each.
GRAINS = {"day": "booking_date", "week": "booking_week", "month": "booking_month"}

HEADLINE_KPIS = ["bookings", "ftr_rate", "automation_share", "amendment_rate", "no_show_rate", "avg_lead_time_days"]


def kpis_by(
    silver: DataFrame,
    metrics: Sequence[str] = tuple(HEADLINE_KPIS),
    dims: Sequence[str] = (),
    grain: str | None = None,
    where: Column | str | None = None,
    digits: dict[str, int | None] | None = None,
) -> DataFrame:
    """Any glossary KPIs, by any booking dimensions, optionally per day, week or month.

    ``where`` filters silver first (a Column or a SQL predicate); it reaches the
    Parquet scan when it touches stored columns. NULL dimension values form
    groups of their own.
    """
    unknown = [m for m in metrics if m not in KPIS]
    if unknown:
        raise ValueError(f"unknown KPIs: {unknown}; known: {sorted(KPIS)}")
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    rounding = {**KPI_DIGITS, **(digits or {})}
    df = silver
    if where is not None:
        df = df.filter(F.expr(where) if isinstance(where, str) else where)
    keys = ([GRAINS[grain]] if grain else []) + list(dims)
    return aggregate(df, keys, [KPIS[m](rounding[m]) for m in metrics])


def weekly_kpis_by_customer_type(silver: DataFrame) -> DataFrame:
    """Weekly headline KPIs per customer type."""
    return kpis_by(silver, HEADLINE_KPIS, ["customer_type"], grain="week")


def kpis_by_customer(silver: DataFrame) -> DataFrame:
    """Headline KPIs per customer and its share of all bookings @4.

    A single customer may hold a large share of all rows; partial aggregation
    folds its rows per task before the shuffle. The grand total is a plain
    row count (a scan of one column) broadcast as one row.
    """
    per_customer = kpis_by(silver, HEADLINE_KPIS, ["customer_id"])
    grand = silver.agg(F.count(F.lit(1)).alias("__all"))
    return attach_single_row(per_customer, grand).select(
        *per_customer.columns, half_up_quotient(F.col("bookings"), F.col("__all"), 4).alias("share_of_bookings")
    )


def customer_concentration_by_lane(silver: DataFrame) -> DataFrame:
    """Per lane: bookings, distinct customers, the largest customer (ties to the smallest id) and its share @4."""
    pairs = (
        silver.filter(F.col("lane").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("lane", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_lane = pairs.groupBy("lane").agg(
        F.sum("n").cast("bigint").alias("bookings"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("customer_id"))).alias("top"),
    )
    return per_lane.select(
        "lane",
        "bookings",
        "customers",
        F.col("top.customer_id").alias("top_customer_id"),
        half_up_quotient(-F.col("top.neg_n"), F.col("bookings"), 4).alias("top_customer_share"),
    )


def approx_distinct_customers_by_lane(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per lane and mode: exact bookings and a HyperLogLog++ estimate of distinct customers.

    The estimate never exceeds the row count, since distinct values cannot.
    """
    counted = silver.groupBy("lane", "mode").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )
    return counted.select(
        "lane", "mode", "bookings", F.least("approx_customers", "bookings").cast("bigint").alias("approx_customers")
    )


def lead_time_quantiles_by_mode(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 lead time per mode; each is a value present in the group."""
    quantiles = (
        silver.filter(F.col("lead_time_days").isNotNull())
        .groupBy("mode")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.percentile_approx("lead_time_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return quantiles.select(
        "mode", "bookings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def overbooking_by_mode(silver: DataFrame) -> DataFrame:
    """Per mode: bookings with utilization, those above 1, their share @4 and the largest utilization."""
    counted = aggregate(
        silver,
        ["mode"],
        [
            count_rows(),
            count_values("with_utilization", "capacity_utilization"),
            count_where("overbooked", F.col("capacity_utilization") > 1),
            maximum("max_utilization", "capacity_utilization"),
        ],
    )
    return counted.select(
        "mode",
        "bookings",
        "with_utilization",
        "overbooked",
        half_up_quotient(F.col("overbooked"), F.col("with_utilization"), 4).alias("overbooked_share"),
        "max_utilization",
    )


def lane_weekly_trend(silver: DataFrame) -> DataFrame:
    """Weekly bookings, weight @1, first-time-right rate @4 and mean lead time @2 per directed lane.

    Shows lanes whose booking quality drops while their volume grows. Rows
    without a lane (a missing hub) form a NULL lane of their own.
    """
    return kpis_by(silver, ["bookings", "total_weight_kg", "ftr_rate", "avg_lead_time_days"], ["lane"], grain="week")


def customer_volume_drops(silver: DataFrame, history: int = 3, threshold: float = 0.5) -> DataFrame:
    """Customer months whose bookings fell below ``threshold`` x the mean of the customer's previous months.

    The mean runs over the customer's previous ``history`` months that had
    bookings (months without bookings have no row); a month needs that many
    earlier months to be judged. ``trailing_mean`` is @2 and ``drop_share``
    (1 - bookings / trailing mean) @4. The window runs per customer over at
    most one row per month, so a customer holding a large share of all rows
    adds only a handful of rows.
    """
    monthly = (
        silver.filter(F.col("customer_id").isNotNull() & F.col("booking_month").isNotNull())
        .groupBy("customer_id", "booking_month")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("booking_month").rowsBetween(-history, -1)
    with_history = monthly.select(
        "customer_id",
        "booking_month",
        "bookings",
        F.sum("bookings").over(earlier).alias("__s"),
        F.count(F.lit(1)).over(earlier).alias("__k"),
    ).filter(F.col("__k") == history)
    # bookings < threshold x (s / history)  <=>  bookings x history < threshold x s
    dropped = with_history.filter(F.col("bookings") * F.lit(history) < F.lit(threshold) * F.col("__s"))
    return dropped.select(
        "customer_id",
        "booking_month",
        F.col("bookings").cast("bigint"),
        half_up_quotient(F.col("__s"), F.lit(history), 2).alias("trailing_mean"),
        half_up_quotient(F.col("__s") - F.col("bookings") * F.lit(history), F.col("__s"), 4).alias("drop_share"),
    )
