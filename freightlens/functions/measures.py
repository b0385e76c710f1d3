"""KPI measures as mergeable partial aggregates.

A :class:`Measure` is split into additive partials (counts, exact sums,
extremes) and a final expression over them. Batch jobs aggregate and finalize
in one step; streaming jobs keep only the partials as state and finalize after
each batch; roll-ups merge partials of finer groups. Partials combine with
map-side partial aggregation, so a hot key costs one row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.exact import exact_decimal, half_up_mean, half_up_quotient


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Measure:
    """One output column, built from named partial aggregates.

    ``partials`` maps a partial name to ``(aggregate expression, merge kind)``,
    where the kind is ``sum``, ``min`` or ``max``. ``final`` turns the partial
    columns into the output column.
    """

    name: str
    partials: dict[str, tuple[Column, str]] = field(hash=False)
    final: Callable[[Callable[[str], Column]], Column] = field(hash=False)
    mergeable: bool = True

    def partial_name(self, part: str) -> str:
        return f"__{self.name}__{part}"


def count_rows(name: str = "bookings") -> Measure:
    """Number of rows in the group, NULLs included."""
    return Measure(name, {"n": (F.count(F.lit(1)), "sum")}, lambda p: p("n").cast("bigint"))


def count_where(name: str, predicate: Column) -> Measure:
    """Number of rows where ``predicate`` is true."""
    return Measure(name, {"n": (F.count_if(predicate), "sum")}, lambda p: p("n").cast("bigint"))


def count_values(name: str, c: Column | str) -> Measure:
    """Number of non-NULL values."""
    return Measure(name, {"n": (F.count(_col(c)), "sum")}, lambda p: p("n").cast("bigint"))


def rate(name: str, flag: Column | str, digits: int | None = 4) -> Measure:
    """Share of true among the non-NULL values of a boolean, rounded half-up."""
    flag = _col(flag)

    def final(p):
        if digits is None:
            return F.when(p("d") > 0, p("t").cast("double") / p("d").cast("double"))
        return half_up_quotient(p("t"), p("d"), digits)

    return Measure(name, {"t": (F.count_if(flag), "sum"), "d": (F.count(flag), "sum")}, final)


def mean(name: str, c: Column | str, digits: int | None) -> Measure:
    """Mean of the non-NULL values, from the exact sum; NULL if there are none."""
    c = _col(c)
    return Measure(
        name,
        {"s": (F.sum(exact_decimal(c)), "sum"), "n": (F.count(c), "sum")},
        lambda p: half_up_mean(p("s"), p("n"), digits),
    )


def total(name: str, c: Column | str, digits: int | None) -> Measure:
    """Sum of the non-NULL values, exact, rounded half-up; NULL if there are none."""
    c = _col(c)

    def final(p):
        s = p("s")
        return (F.round(s, digits) if digits is not None else s).cast("double")

    return Measure(name, {"s": (F.sum(exact_decimal(c)), "sum")}, final)


def minimum(name: str, c: Column | str) -> Measure:
    return Measure(name, {"v": (F.min(_col(c)), "min")}, lambda p: p("v"))


def maximum(name: str, c: Column | str) -> Measure:
    return Measure(name, {"v": (F.max(_col(c)), "max")}, lambda p: p("v"))


def distinct_count(name: str, c: Column | str) -> Measure:
    """Exact number of distinct non-NULL values. Not mergeable across groups."""
    return Measure(
        name, {"n": (F.count_distinct(_col(c)), "sum")}, lambda p: p("n").cast("bigint"), mergeable=False
    )


def _partial_columns(measures: Sequence[Measure]) -> list[Column]:
    return [expr.alias(m.partial_name(part)) for m in measures for part, (expr, _) in m.partials.items()]


def finalize(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Turn partial columns into the measures' output columns."""
    outputs = [F.col(k) for k in keys]
    for m in measures:
        outputs.append(m.final(lambda part, m=m: F.col(m.partial_name(part))).alias(m.name))
    return df.select(*outputs)


def partial_aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """Group and compute the partial columns only."""
    cols = _partial_columns(measures)
    return df.groupBy(*keys).agg(*cols) if keys else df.agg(*cols)


def merge_partials(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Combine partial rows that share a key (for roll-ups and streaming state)."""
    kinds = {"sum": F.sum, "min": F.min, "max": F.max}
    cols = []
    for m in measures:
        if not m.mergeable:
            raise ValueError(f"measure {m.name} cannot be merged across groups")
        for part, (_, kind) in m.partials.items():
            name = m.partial_name(part)
            cols.append(kinds[kind](F.col(name)).alias(name))
    return df.groupBy(*keys).agg(*cols) if keys else df.agg(*cols)


def aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """``groupBy(keys)`` with the measures, finalized; an empty ``keys`` gives one global row."""
    return finalize(partial_aggregate(df, keys, measures), keys, measures)
