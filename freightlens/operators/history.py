"""The change history of every booking, from all its landed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.clean import clean_bookings
from freightlens.schema import SILVER_COLUMNS


def booking_history(records: DataFrame) -> DataFrame:
    """Each distinct silver version of a booking with the time spans in which its landings held it.

    A span runs from its first landing to the booking's next landing without the version
    (``valid_to``, NULL while the version is current). Unchanged resends open no span;
    a version that returns after a change opens another. Rows move once, by booking id.
    """
    silver = clean_bookings(records, keep=["landed_at"]).repartition("booking_id").distinct()
    # From the last landing backwards, so that the frame only grows and an id with very many landings takes linear time.
    later = "min(landed_at) OVER (PARTITION BY booking_id ORDER BY landed_at DESC RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    landings = silver.withColumn("next_landing", F.expr(later))
    version = Window.partitionBy(*SILVER_COLUMNS).orderBy("landed_at")
    # A span goes on where the landing after the version's previous one is this one.
    opens = ~F.lag("next_landing").over(version).eqNullSafe(F.col("landed_at"))
    spans = landings.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(version))
    last = F.max(F.struct("landed_at", "next_landing"))["next_landing"]
    found = spans.groupBy(*SILVER_COLUMNS, "span").agg(F.min("landed_at").alias("valid_from"), last.alias("valid_to"))
    return found.drop("span").withColumn("is_current", F.col("valid_to").isNull())
