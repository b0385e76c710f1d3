"""Declared data-quality rules on landed bookings and their pass/fail counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.timestamps import parse_landing_ts


@dataclass(frozen=True)
class Expectation:
    """A named row predicate. ``drop`` removes failing rows; ``keep`` only counts them.

    A predicate that evaluates to NULL counts as failed.
    """

    name: str
    predicate: Column
    action: str


def booking_rules() -> list[Expectation]:
    """The rules on landed bookings, read from the landed text."""
    departs_after_booking = parse_landing_ts("departure_ts") >= parse_landing_ts("booking_ts")
    return [
        Expectation("valid_booking_id", F.col("booking_id").isNotNull(), "drop"),
        Expectation("valid_timestamps", departs_after_booking, "keep"),
        Expectation("non_negative_weight", F.col("weight_kg") >= 0, "keep"),
    ]


def enforce_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Remove the rows failing any ``drop`` rule."""
    for rule in rules:
        if rule.action == "drop":
            df = df.filter(F.coalesce(rule.predicate, F.lit(False)))
    return df


def expectation_report(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """One row per rule: ``rule, action, passed, failed``; passed + failed is the row count.

    All rules are measured in one pass over the input, then unpivoted.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"__pass_{i}") for i, r in enumerate(rules)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"__pass_{i}").alias("passed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(F.col("__rows"), stacked.alias("r")).select(
        F.col("r.rule").alias("rule"),
        F.col("r.action").alias("action"),
        F.col("r.passed").cast("bigint").alias("passed"),
        (F.col("__rows") - F.col("r.passed")).cast("bigint").alias("failed"),
    )


def intake_rules(known_hubs: Column) -> list[Expectation]:
    """The rules of :func:`booking_rules`, and those on agreed codes, which are compared exactly."""
    return [
        *booking_rules(),
        Expectation("known_mode", F.col("mode").isin("AIR", "OCEAN", "ROAD"), "quarantine"),
        Expectation("known_channel", F.col("channel").isin("API", "EDI", "PORTAL", "EMAIL", "FAX_OCR"), "quarantine"),
        Expectation("known_customer_type", F.col("customer_type").isin("SPARE_PARTS", "SAMPLES", "PRODUCTION", "HEALTHCARE"), "quarantine"),
        Expectation("known_hubs", known_hubs, "quarantine"),
    ]


def judge_records(records: DataFrame, hubs: DataFrame) -> DataFrame:
    """All landed records with ``failed_rules``, the names of the intake rules they break, in order; none gives an empty list."""
    known = hubs.select("hub").distinct()
    marked = records
    for end in ("origin", "destination"):
        side = known.select(F.col("hub").alias(f"{end}_hub"), F.lit(True).alias(f"__{end}"))
        marked = marked.join(side, f"{end}_hub", "left")
    broken = [
        F.when(~F.coalesce(rule.predicate, F.lit(False)), rule.name) for rule in intake_rules(F.col("__origin") & F.col("__destination"))
    ]
    return marked.select(*records.columns, F.array_compact(F.array(*broken)).alias("failed_rules"))
