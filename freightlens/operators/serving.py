"""Keyed serving tables: projection, latest batch, insert-if-absent and upsert merges, read-backs.

Merges return a new table; callers write it to a new location, never over
the table it was computed from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exact import half_up_round
from freightlens.functions.measures import aggregate, count_rows, rate
from freightlens.operators.common import null_safe_differs
from freightlens.schema import SERVING_COLUMNS

# Serving measures stored as zero when missing, with the zero of their type.
SERVING_ZERO_FILL = {"weight_kg": 0.0, "capacity_utilization": 0.0, "lead_time_days": 0.0, "amendment_count": 0}


def latest_order() -> list[Column]:
    """Most recent first, NULL times last, then by id: the order of the latest-bookings batch."""
    return [F.col("booking_ts").desc_nulls_last(), F.col("booking_id").asc_nulls_last()]


def serving_projection(silver: DataFrame) -> DataFrame:
    """The 14 serving columns of each silver row; missing numeric measures become 0."""
    projected = silver.select(*SERVING_COLUMNS)
    return projected.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in SERVING_ZERO_FILL.items()})


def latest_bookings(projected: DataFrame, n: int = 5000) -> DataFrame:
    """The ``n`` most recent bookings: a top-k, planned as a per-task heap, with no global sort."""
    return projected.orderBy(*latest_order()).limit(n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def insert_new(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-if-absent: every target row unchanged, plus incoming rows whose key is new.

    ``incoming`` must hold one row per key. Only the target keys that meet the
    incoming batch are looked up (a semi-join against the batch), so the large
    target is not shuffled against itself. Loading the same batch twice gives
    the same table.
    """
    incoming_keys = incoming.select(*keys).distinct()
    seen = target.select(*keys).join(incoming_keys, list(keys), "left_semi")
    fresh = incoming.join(seen, list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], now: Column, stamp: str = "updated_at") -> DataFrame:
    """Update-or-insert: keys in ``updates`` take the new values and ``stamp = now``; other rows stay."""
    stamped = updates.withColumn(stamp, now.cast("timestamp"))
    kept = target.join(stamped.select(*keys), list(keys), "left_anti")
    return kept.unionByName(stamped.select(*target.columns))


def kpi_board_readback(board: DataFrame) -> DataFrame:
    """The KPI table with values rounded half-up @4, in metric order."""
    return board.select("metric", half_up_round("value", 4).alias("value"), "updated_at").orderBy("metric")


def served_ftr_by_channel(served: DataFrame) -> DataFrame:
    """Bookings and first-time-right rate @3 per channel of the serving table, largest first."""
    return aggregate(served, ["channel"], [count_rows("n"), rate("ftr", "first_time_right", 3)]).orderBy(
        F.col("n").desc(), F.col("channel").asc_nulls_first()
    )


def served_latest_lookup(served: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent bookings held in the serving table."""
    return (
        served.orderBy(F.col("booking_ts").desc_nulls_last(), F.col("booking_id").asc_nulls_last())
        .limit(n)
        .select("booking_id", "channel", "mode", "lane", "first_time_right")
    )


def served_drift(served: DataFrame, current_projection: DataFrame) -> DataFrame:
    """Status of each serving row against the current landed version of its booking.

    ``missing`` when the booking no longer lands, ``stale`` when any serving
    column differs (NULL equal to NULL), else ``current``; ``changed_columns``
    counts the differences.
    """
    compared = [c for c in SERVING_COLUMNS if c != "booking_id"]
    current = current_projection.select(
        "booking_id", F.lit(True).alias("__present"), *[F.col(c).alias(f"__cur_{c}") for c in compared]
    )
    joined = served.join(current, "booking_id", "left")
    changed = sum(
        (null_safe_differs(F.col(c), F.col(f"__cur_{c}")).cast("int") for c in compared), F.lit(0)
    )
    present = F.col("__present").isNotNull()
    return joined.select(
        "booking_id",
        F.when(~present, "missing").when(changed > 0, "stale").otherwise("current").alias("status"),
        F.when(present, changed).cast("int").alias("changed_columns"),
    )
