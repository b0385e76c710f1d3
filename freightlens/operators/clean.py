"""Silver bookings: typed landed records with derived quality and volume fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.exact import EXACT_SCALE, half_up_quotient
from freightlens.functions.timestamps import parse_landing_ts
from freightlens.schema import DEFECT_FLAGS, ELECTRONIC_CHANNELS, SILVER_COLUMNS


def cast_bookings(raw: DataFrame) -> DataFrame:
    """Parse the two timestamp texts and make ``amendment_count`` an int; other fields pass as landed."""
    return raw.withColumns(
        {
            "booking_ts": parse_landing_ts("booking_ts"),
            "departure_ts": parse_landing_ts("departure_ts"),
            "amendment_count": F.col("amendment_count").cast("int"),
        }
    )


def electronic_flag(channel: Column, channels: Sequence[str] = ELECTRONIC_CHANNELS) -> Column:
    """True exactly when the channel is one of the automated ones; never NULL."""
    return F.coalesce(channel.isin(*channels), F.lit(False))


def lane_of(origin: Column, destination: Column) -> Column:
    """Directed lane ``origin-destination``; NULL when either hub is NULL."""
    return F.concat(origin, F.lit("-"), destination)


def utilization(booked: Column, available: Column, digits: int = 4) -> Column:
    """Booked over available capacity, exact and rounded half-up; NULL unless available > 0. Not capped.

    The double quotient decides the rounding whenever it is clearly away
    from a half-way point; only quotients within 1e-6 of one (or huge ones)
    are recomputed exactly in decimals.
    """
    scale = F.lit(10**EXACT_SCALE)
    scaled_booked = booked.cast(f"decimal(38,{EXACT_SCALE})") * scale
    scaled_available = available.cast(f"decimal(38,{EXACT_SCALE})") * scale
    exact = half_up_quotient(scaled_booked, scaled_available, digits)
    shifted = F.abs(booked / available) * F.lit(float(10**digits))
    distance = F.abs(shifted - F.floor(shifted) - F.lit(0.5))
    fast = F.signum(booked) * F.floor(shifted + F.lit(0.5)) / F.lit(float(10**digits))
    safe = (distance > F.lit(1e-6)) & (shifted < F.lit(1e9))
    return F.when(available > 0, F.when(safe, fast).otherwise(exact))


def defect_count(flags: Sequence[str] = DEFECT_FLAGS) -> Column:
    """Number of defect flags set; NULL if any flag is NULL."""
    total = F.col(flags[0]).cast("int")
    for flag in flags[1:]:
        total = total + F.col(flag).cast("int")
    return total


def with_derived_fields(typed: DataFrame) -> DataFrame:
    """Add the seven derived silver columns to typed bookings."""
    return typed.withColumns(
        {
            "is_electronic": electronic_flag(F.col("channel")),
            "lane": lane_of(F.col("origin_hub"), F.col("destination_hub")),
            "capacity_utilization": utilization(F.col("booked_capacity"), F.col("available_capacity")),
            "defect_count": defect_count(),
            "booking_date": F.to_date("booking_ts"),
            "booking_week": F.date_trunc("week", "booking_ts"),
            "booking_month": F.date_trunc("month", "booking_ts"),
        }
    )


def clean_bookings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 37-column silver table from landed records.

    Rows without a booking id are dropped (the ``valid_booking_id`` rule);
    every other row is kept, repeats included. ``keep`` names extra landed
    columns (such as ``landed_at``) to carry after the silver columns.
    """
    return clean_typed(cast_bookings(raw), keep)


def clean_typed(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver from records whose timestamps are already parsed (see :func:`cast_bookings`)."""
    kept = typed.filter(F.col("booking_id").isNotNull())
    return with_derived_fields(kept).select(*SILVER_COLUMNS, *keep)
