"""Parsing of landed timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts accepted in landing files: space or 'T' between date and time.
LANDING_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

# Layout used when bookings are written back out in the landing format.
LANDING_TS_OUTPUT = "yyyy-MM-dd HH:mm:ss"


def parse_landing_ts(c: Column | str) -> Column:
    """Landed timestamp text as a UTC timestamp; any other text, impossible dates included, gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in LANDING_TS_FORMATS])
