"""Daily bookings per transport mode, foretold from their level, trend and spread over the week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.common import attach_single_row

MODES = ("AIR", "OCEAN", "ROAD")


def daily_counts(silver: DataFrame) -> DataFrame:
    """Bookings per date and known mode."""
    known = silver.where(F.col("mode").isin(*MODES) & F.col("booking_date").isNotNull())
    return known.groupBy("booking_date", "mode").agg(F.count("*").alias("n"))


def forecast_volume(counts: DataFrame, cutoff: date, days: int = 28, weeks: int = 8, damping: float = 0.5) -> DataFrame:
    """Expected and actual bookings of each of the ``days`` after ``cutoff`` and each mode.

    ``counts`` come from :func:`daily_counts`. A mode's level is its weekly mean over the last two weeks up
    to the cutoff. It is carried on by the growth of all modes since the two weeks before, of which ``damping`` is
    expected to last, and spread over the week as in the last ``weeks`` weeks. Dates without bookings count as 0.
    """
    ahead = counts.sparkSession.range(1, days + 1).select(
        F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("forecast_date"), F.ceil(F.col("id") / 7).alias("week"),
        F.pmod(-F.col("id"), F.lit(7)).alias("weekday"), F.explode(F.array(*map(F.lit, MODES))).alias("mode"),
    )
    age = F.datediff(F.lit(cutoff), "booking_date")
    past = counts.where(age.between(0, 7 * weeks - 1)).withColumns({"age": age, "weekday": F.pmod(age, F.lit(7))})
    between = lambda low, high: F.sum(F.when(F.col("age").between(low, high), F.col("n")).otherwise(0))
    levels = past.groupBy("mode").agg((between(0, 13) / 2).alias("level"), F.sum("n").alias("total"))
    # Growth over two weeks; without bookings in either fortnight none is assumed.
    growth = past.agg(F.nullif(between(0, 13), F.lit(0)).alias("new"), F.nullif(between(14, 27), F.lit(0)).alias("old"))
    growth = growth.select(F.coalesce(F.sqrt(F.col("new") / F.col("old")), F.lit(1.0)).alias("growth"))
    by_weekday = past.groupBy("mode", "weekday").agg(F.sum("n").alias("on_weekday"))
    joined = attach_single_row(ahead.join(levels, "mode", "left").join(by_weekday, ["mode", "weekday"], "left"), growth)
    # The level stands for the middle of the last two weeks, half a week before the week up to the cutoff.
    trend = F.pow("growth", damping * (F.col("week") + 0.5))
    expected = F.coalesce(F.col("level") * F.col("on_weekday") / F.col("total") * trend, F.lit(0.0))
    actual = counts.withColumnRenamed("booking_date", "forecast_date")
    return joined.join(actual, ["forecast_date", "mode"], "left").select(
        "forecast_date", "mode", expected.alias("forecast"), F.coalesce("n", F.lit(0)).cast("long").alias("actual")
    )
