"""The risk model in use: input drift, the monthly backtest, the volume forecast and scores, against values worked out independently."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from freightlens.functions.running import running_totals
from freightlens.operators import drift, evaluation, forecast
from freightlens.plans import bookings
from freightlens.session import work_dir
from tests.conftest import data_root


def distance(a: pd.Series, b: pd.Series, numeric: bool) -> float:
    if numeric:
        at = sorted({*a, *b})
        return max(abs((a <= x).mean() - (b <= x).mean()) for x in at)
    a, b = a.fillna("<none>"), b.fillna("<none>")
    return sum(abs((a == x).mean() - (b == x).mean()) for x in {*a, *b}) / 2


def test_running_totals_across_ranges(spark):
    rows = [(k, i, i % 7) for k in "ab" for i in range(500)]
    table = spark.createDataFrame(rows, "k string, i long, n long").repartition(6)
    found = running_totals(table, ["k"], "i", "n", work_dir(spark, "running")).collect()
    assert {(r.k, r.i): r.running for r in found} == {(k, i): sum(j % 7 for j in range(i + 1)) for k, i, _ in rows}


def test_area_of_each_group(spark):
    rows = [(1, 0.9, 1), (1, 0.8, 0), (1, 0.7, 1), (1, 0.1, 0), (2, 0.5, 1), (2, 0.5, 0), (3, 0.4, 1)]
    scored = spark.createDataFrame(rows, "g int, probability double, needs_correction int")
    found = {r.g: (r.rows, r.positives, r.auc) for r in evaluation.auc_by(scored, "g", work_dir(spark, "auc")).collect()}
    assert found == {1: (4, 2, 0.75), 2: (2, 1, 0.5), 3: (1, 1, None)}


def test_forecast_beats_a_plain_repeat_and_ignores_what_comes_later(spark):
    cutoff = date(2026, 5, 27)
    counts = spark.createDataFrame(forecast.daily_counts(bookings.silver(spark, f"{data_root()}/sf0.1")).toPandas())
    known = {(r.booking_date, r["mode"]): r.n for r in counts.collect()}
    rows = forecast.forecast_volume(counts, cutoff).collect()
    assert len(rows) == 84 and all(r.forecast >= 0 and r.actual == known.get((r.forecast_date, r["mode"]), 0) for r in rows)
    repeat = lambda d: cutoff - timedelta(days=(cutoff - d).days % 7)
    plain = sum(abs(r.actual - known.get((repeat(r.forecast_date), r["mode"]), 0)) for r in rows)
    assert sum(r.actual for r in rows) >= 5000 and sum(abs(r.actual - r.forecast) for r in rows) <= plain
    blind = forecast.forecast_volume(counts.where(F.col("booking_date") <= F.lit(cutoff)), cutoff).collect()
    assert {r[:3] for r in blind} == {r[:3] for r in rows}


def test_forecast_without_any_past(spark):
    counts = spark.createDataFrame([(date(2026, 6, 1), "AIR", 3)], "booking_date date, mode string, n long")
    rows = forecast.forecast_volume(counts, date(2026, 5, 27)).collect()
    assert len(rows) == 84 and {r.forecast for r in rows} == {0.0} and sum(r.actual for r in rows) == 3
