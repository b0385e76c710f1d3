"""Column expressions shared by the jobs: parsing, exact rounding and KPI measures."""

from freightlens.functions.exact import exact_decimal, half_up_mean, half_up_quotient, half_up_round
from freightlens.functions.measures import (
    Measure,
    aggregate,
    count_rows,
    distinct_count,
    finalize,
    maximum,
    mean,
    merge_partials,
    minimum,
    partial_aggregate,
    rate,
    total,
)
from freightlens.functions.timestamps import parse_landing_ts

__all__ = [
    "Measure", "aggregate", "count_rows", "distinct_count", "exact_decimal", "finalize",
    "half_up_mean", "half_up_quotient", "half_up_round", "maximum", "mean", "merge_partials",
    "minimum", "parse_landing_ts", "partial_aggregate", "rate", "total",
]
