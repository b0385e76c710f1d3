"""How far scored requests differ from the bookings that the model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.running import running_totals
from freightlens.operators.features import CATEGORICAL, STANDARDIZED


def _stacked(rows: DataFrame, columns: list[str], kind: str, keys: list[str]) -> DataFrame:
    """The number of rows of each feature's values, all features below one another."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]))
    return rows.select(*keys, values.alias("v")).groupBy(*keys, "v.feature", "v.value").agg(F.count("*").alias("n"))


def category_distances(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per source and categorical feature, half the summed differences of all values' shares.

    Values that only bookings have add their whole share: one less the shares of those that requests have too.
    """
    asked = _stacked(requests, CATEGORICAL, "string", ["source"])
    learned = _stacked(bookings, CATEGORICAL, "string", [])
    learned = learned.withColumn("learned", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).drop("n")
    learned = learned.withColumnsRenamed({"feature": "f", "value": "v"})
    share = F.col("n") / F.sum("n").over(Window.partitionBy("source", "feature"))
    both = asked.withColumn("share", share).join(learned, (F.col("feature") == F.col("f")) & F.col("value").eqNullSafe(F.col("v")), "left")
    known = F.coalesce("learned", F.lit(0.0))
    distance = (F.sum(F.abs(F.col("share") - known)) + 1 - F.sum(known)) / 2
    # Summed shares may miss 0 or 1 by a rounding error.
    within = F.least(F.greatest(distance, F.lit(0.0)), F.lit(1.0))
    return both.groupBy("source", "feature").agg(F.sum("n").alias("requests"), within.alias("distance"))


def numeric_distances(requests: DataFrame, bookings: DataFrame, folder: str) -> DataFrame:
    """Per source and numeric feature, the largest difference between the shares of rows up to a value.

    Between two values of a source its own share stays, so the largest
    difference lies at one of its values or just before it. The running totals are stored in ``folder``.
    """
    asked = _stacked(requests, STANDARDIZED, "double", ["source"])
    learned = _stacked(bookings, STANDARDIZED, "double", [])
    # Requested values take part with no bookings, so that each finds its place among them.
    places = learned.union(asked.select("feature", "value", F.lit(0).cast("long"))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    up_to = running_totals(places, ["feature"], "value", "n", f"{folder}/bookings")
    totals = learned.groupBy("feature").agg(F.sum("n").alias("all_bookings"))
    up_to = up_to.join(totals, "feature").select(
        "feature", "value", (F.col("running") / F.col("all_bookings")).alias("at"), ((F.col("running") - F.col("n")) / F.col("all_bookings")).alias("before")
    )
    own = running_totals(asked, ["source", "feature"], "value", "n", f"{folder}/requests")
    sizes = asked.groupBy("source", "feature").agg(F.sum("n").alias("requests"))
    both = own.join(sizes, ["source", "feature"]).join(up_to, ["feature", "value"])
    at = F.abs(F.col("running") / F.col("requests") - F.col("at"))
    before = F.abs((F.col("running") - F.col("n")) / F.col("requests") - F.col("before"))
    return both.groupBy("source", "feature").agg(F.first("requests").alias("requests"), F.max(F.greatest(at, before)).alias("distance"))


def input_drift(requests: DataFrame, bookings: DataFrame, folder: str) -> DataFrame:
    """One row per ``source`` of requests and model feature: ``requests`` and ``distance``, from 0 (alike) to 1."""
    return category_distances(requests, bookings).union(numeric_distances(requests, bookings, folder))
