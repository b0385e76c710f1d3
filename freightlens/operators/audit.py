"""Audits of landed records: per-file checks, repeated ids, NULL profile, units and hubs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exact import EXACT_SCALE, half_up_quotient
from freightlens.functions.timestamps import parse_landing_ts
from freightlens.schema import LANDING_COLUMNS

# Capacity-unit rules: cubic metres per TEU, cubic metres per loading metre, and kg per cubic metre for air.
M3_PER_TEU = 33
M3_PER_LDM = "1.76"
AIR_KG_PER_M3 = 167


def landing_file_audit(records: DataFrame) -> DataFrame:
    """Per landed file: records, NULL ids, exact repeats, distinct ids, unreadable times and the time range.

    Rows are first folded to distinct rows (all columns, NULLs equal) with
    their multiplicity; every per-file figure is then summed from those. Rows
    are told apart by file, booking id and a 128-bit hash of all columns, so
    only these and the two times move, not whole records.
    """
    # A hash passes over NULLs, so which columns are NULL is hashed too.
    values = [*[F.col(c) for c in records.columns], *[F.col(c).isNull() for c in records.columns]]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"__h{seed}") for seed in (1, 2)]
    parsed = F.col("__ts")
    distinct_rows = records.withColumn("__ts", parse_landing_ts("booking_ts")).groupBy("source_file", "booking_id", *digest).agg(
        F.count(F.lit(1)).alias("__n"), F.max("landed_at").alias("landed_at"), F.max("__ts").alias("__ts")
    )
    return distinct_rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("__n").cast("bigint").alias("records"),
        F.sum(F.when(F.col("booking_id").isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("null_ids"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_distinct("booking_id").cast("bigint").alias("distinct_ids"),
        F.sum(F.when(parsed.isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("unreadable_ts"),
        F.min(parsed).alias("min_booking_ts"),
        F.max(parsed).alias("max_booking_ts"),
    )


def duplicate_booking_report(records: DataFrame) -> DataFrame:
    """Booking ids found in more than one landed row, with their versions, files and landing times.

    Repeated ids are found from the id column alone; only their rows are compared in full.
    """
    repeated = records.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").count().filter("count > 1")
    per_version_file = (
        records.join(repeated, "booking_id", "left_semi")
        .groupBy(*LANDING_COLUMNS, "source_file")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min("landed_at").alias("__first"),
            F.max("landed_at").alias("__last"),
        )
    )
    version = F.struct(*[F.col(c) for c in LANDING_COLUMNS])
    return per_version_file.groupBy("booking_id").agg(
        F.sum("__n").cast("bigint").alias("records"),
        F.count_distinct(version).cast("bigint").alias("versions"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.min("__first").alias("first_landed_at"),
        F.max("__last").alias("last_landed_at"),
    )


def null_profile(records: DataFrame, columns: list[str] = LANDING_COLUMNS) -> DataFrame:
    """NULL count and share @4 of each landing field, from one aggregation pass."""
    counts = records.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)]
    )
    stacked = counts.select(
        "rows",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count")) for i, c in enumerate(columns)]
            )
        ).alias("p"),
    )
    return stacked.select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("rows").cast("bigint").alias("rows"),
        half_up_quotient(F.col("p.null_count"), F.col("rows"), 4).alias("null_share"),
    )


def _exact(c: Column) -> Column:
    return c.cast(f"decimal(38,{EXACT_SCALE})")


def _scaled(c: Column) -> Column:
    return (_exact(c) * F.lit(10**EXACT_SCALE)).cast("decimal(38,0)")


def _round_exact(c: Column, digits: int) -> Column:
    return F.round(c, digits).cast("double")


def recompute_freight_units(df: DataFrame) -> dict[str, Column]:
    """Capacity units from mode, weight and volume, each rounded half-up from the exact value.

    OCEAN: TEU = m3 / 33 @4. ROAD: loading metres = m3 / 1.76 @3. AIR:
    chargeable kg = max(kg, 167 x m3) @2. Each unit is 0 outside its mode.
    ``booked_capacity`` is the mode's own unit @4, taken for air before the
    @2 rounding. NULL inputs give NULL.
    """
    mode, volume, weight = F.col("mode"), F.col("volume_m3"), F.col("weight_kg")
    per_teu = F.lit(M3_PER_TEU * 10**EXACT_SCALE).cast("decimal(38,0)")
    per_ldm = (F.lit(M3_PER_LDM).cast("decimal(38,12)") * F.lit(10**EXACT_SCALE)).cast("decimal(38,0)")

    def teu_at(digits: int) -> Column:
        return half_up_quotient(_scaled(volume), per_teu, digits)

    def ldm_at(digits: int) -> Column:
        return half_up_quotient(_scaled(volume), per_ldm, digits)

    air_kg = F.when(
        weight.isNotNull() & volume.isNotNull(), F.greatest(_exact(weight), _exact(volume) * F.lit(AIR_KG_PER_M3))
    )
    zero = F.lit(0.0)
    return {
        "teu": F.when(mode == "OCEAN", teu_at(4)).otherwise(zero),
        "ldm": F.when(mode == "ROAD", ldm_at(3)).otherwise(zero),
        "chargeable_kg": F.when(mode == "AIR", _round_exact(air_kg, 2)).otherwise(zero),
        "booked_capacity": F.when(mode == "OCEAN", teu_at(4))
        .when(mode == "ROAD", ldm_at(3))
        .when(mode == "AIR", _round_exact(air_kg, 4)),
    }


def freight_unit_audit(silver: DataFrame) -> DataFrame:
    """Recomputed capacity units per booking and whether all four equal the landed values."""
    known = silver.filter(F.col("mode").isin("AIR", "OCEAN", "ROAD"))
    units = recompute_freight_units(known)
    names = list(units)
    recomputed = known.select("booking_id", "mode", *[units[n].alias(n) for n in names], *[F.col(n).alias(f"__landed_{n}") for n in names])
    sides = [F.col(n) for n in names] + [F.col(f"__landed_{n}") for n in names]
    any_null = F.lit(False)
    for side in sides:
        any_null = any_null | side.isNull()
    all_equal = F.lit(True)
    for n in names:
        all_equal = all_equal & (F.col(n) == F.col(f"__landed_{n}"))
    return recomputed.select(
        "booking_id", "mode", *names, F.when(~any_null, all_equal).alias("agrees")
    )


def enrich_hubs(silver: DataFrame, hubs: DataFrame) -> DataFrame:
    """Both hubs' countries from the hub table, and a check of the landed international flag.

    Spark broadcasts the hub table while it is small, so even a hub that carries a
    third of all bookings costs no shuffle.
    """
    countries = hubs.select("hub", "country")
    origin = countries.withColumnsRenamed({"hub": "__o_hub", "country": "hub_origin_country"})
    destination = countries.withColumnsRenamed({"hub": "__d_hub", "country": "hub_destination_country"})
    joined = (
        silver.select("booking_id", "origin_hub", "destination_hub", "is_international")
        .join(origin, F.col("origin_hub") == F.col("__o_hub"), "left")
        .join(destination, F.col("destination_hub") == F.col("__d_hub"), "left")
    )
    hub_international = F.col("hub_origin_country") != F.col("hub_destination_country")
    return joined.select(
        "booking_id",
        "origin_hub",
        "destination_hub",
        "hub_origin_country",
        "hub_destination_country",
        hub_international.alias("hub_is_international"),
        (F.col("is_international") == hub_international).alias("flag_agrees"),
    )


# Completeness flags in the order that decides a failed booking's primary defect.
PRIMARY_DEFECT_ORDER = ["missing_customs_doc", "missing_address", "wrong_weight", "missing_service_code"]


def primary_defect(silver: DataFrame) -> DataFrame:
    """For each failed booking, the first set flag in :data:`PRIMARY_DEFECT_ORDER`, else ``other``."""
    label = None
    for flag in PRIMARY_DEFECT_ORDER:
        is_set = F.coalesce(F.col(flag), F.lit(False))
        label = F.when(is_set, flag) if label is None else label.when(is_set, flag)
    failed = silver.filter(F.col("first_time_right") == F.lit(False))
    return failed.select("booking_id", "channel", label.otherwise("other").alias("primary_defect"))


def primary_defect_by_channel(silver: DataFrame) -> DataFrame:
    """Failed bookings per channel and primary defect, with the defect's share of the channel's failures @4.

    Counts rows, where the completeness breakdown reports flag rates: each
    failed booking is counted once, under its dominant defect.
    """
    counts = primary_defect(silver).groupBy("channel", "primary_defect").agg(F.count(F.lit(1)).alias("failed_bookings"))
    per_channel = Window.partitionBy("channel")
    return counts.select(
        "channel",
        "primary_defect",
        F.col("failed_bookings").cast("bigint"),
        half_up_quotient(F.col("failed_bookings"), F.sum("failed_bookings").over(per_channel), 4).alias("share_of_failed"),
    )
