"""Exact half-up rounding.

Double arithmetic rounds sums and quotients before they are rounded for
display, so a stored ``@n`` value can flip at a half-way point. Here sums are
kept as decimals and quotients are formed with integer division, so every
rounded measure is taken from the exact value, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept for doubles that are summed exactly.
EXACT_SCALE = 12
EXACT_TYPE = DecimalType(38, EXACT_SCALE)
_INT_TYPE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: Column | str) -> Column:
    """A double as the decimal it was written as (shortest form), for exact sums."""
    return _col(c).cast(EXACT_TYPE)


def half_up_quotient(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` hold whole numbers (counts, or decimals already scaled to
    integers). The result is NULL when ``den`` is 0 or NULL.
    """
    num, den = _col(num).cast(_INT_TYPE), _col(den).cast(_INT_TYPE)
    scale = 10**digits
    quotient = F.call_function("div", F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    return F.when(den > 0, F.signum(num) * quotient / F.lit(scale))


def half_up_mean(exact_sum: Column | str, count: Column | str, digits: int | None) -> Column:
    """Mean from an exact decimal sum and a count, rounded half-up, or unrounded if ``digits`` is None."""
    exact_sum, count = _col(exact_sum), _col(count)
    if digits is None:
        return F.when(count > 0, exact_sum.cast("double") / count.cast("double"))
    scaled_sum = (exact_sum * F.lit(10**EXACT_SCALE)).cast(_INT_TYPE)
    scaled_count = count.cast(_INT_TYPE) * F.lit(10**EXACT_SCALE).cast(_INT_TYPE)
    return half_up_quotient(scaled_sum, scaled_count, digits)


def half_up_round(value: Column | str, digits: int) -> Column:
    """Round a double, with all its digits, half away from zero; returns a double."""
    return F.round(_col(value).cast("decimal(38,18)"), digits).cast("double")
