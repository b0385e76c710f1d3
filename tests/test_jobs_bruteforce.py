"""Jobs without a reference statement, checked against brute-force pandas or their laws."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from freightlens.operators import defects, drilldown, marts, serving
from freightlens.plans import audits, bookings, defects as defect_jobs, reports
from freightlens.plans.reference_sql import BOOKINGS_CLEAN_SQL, CORRECTION_FEATURES_SQL, _on_silver
from tests.compare import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def records_pdf(odd):
    return pd.read_parquet(f"{odd}/booking_records.parquet")


def test_refresh_marts_totals_reconcile(spark, odd):
    counts = {r["table_name"]: r["rows"] for r in bookings.refresh_marts(spark, odd).collect()}
    silver_rows = counts["bookings_clean"]
    assert set(counts) == {"bookings_clean", *marts.MART_NAMES}
    s = bookings.silver(spark, odd)
    for name, build in marts.MART_BUILDERS.items():
        mart = build(s)
        assert mart.count() == counts[name]
        assert mart.agg(F.sum("bookings")).first()[0] == silver_rows


def test_expectation_counts_add_up(spark, odd, records_pdf):
    for row in bookings.expectation_report(spark, odd).collect():
        assert row["passed"] + row["failed"] == len(records_pdf)


def test_approx_distinct_within_bounds(spark, odd):
    exact = {
        (r["lane"], r["mode"]): (r["n"], r["b"])
        for r in bookings.silver(spark, odd)
        .groupBy("lane", "mode")
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("b"))
        .collect()
    }
    got = reports.approx_distinct_customers_by_lane(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        n, b = exact[(r["lane"], r["mode"])]
        assert r["bookings"] == b and r["approx_customers"] <= b
        if n < 20:
            assert abs(r["approx_customers"] - n) <= 1
        else:
            assert abs(r["approx_customers"] - n) <= 0.05 * n


def test_lead_time_quantiles_rank_error(spark, odd):
    silver = bookings.silver(spark, odd).select("mode", "lead_time_days").toPandas()
    silver = silver[silver["lead_time_days"].notna()]
    for r in reports.lead_time_quantiles_by_mode(spark, odd).collect():
        group = silver[silver["mode"].isna()] if r["mode"] is None else silver[silver["mode"] == r["mode"]]
        values = sorted(group["lead_time_days"])
        n = len(values)
        assert r["bookings"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_upsert_kpi_board(spark, odd):
    board = spark.read.parquet(f"{odd}/kpi_board.parquet")
    updates = reports.kpi_snapshot(spark, odd)
    now = F.lit("2026-07-01 00:00:00").cast("timestamp")
    once = serving.upsert(board, updates, ["metric"], now)
    twice = serving.upsert(once, updates, ["metric"], now)
    rows = {r["metric"]: r for r in once.collect()}
    assert once.exceptAll(twice).count() == 0 and len(rows) == 6
    for u in updates.collect():
        assert rows[u["metric"]]["value"] == u["value"]
        assert str(rows[u["metric"]]["updated_at"]).startswith("2026-07-01")
    stale = board.filter(F.col("metric") == "cancel_rate").first()
    assert rows["cancel_rate"]["value"] == stale["value"] and rows["cancel_rate"]["updated_at"] == stale["updated_at"]


def test_customer_concentration_on_hot_customer(spark, odd):
    got = {r["lane"]: r for r in reports.customer_concentration_by_lane(spark, odd).collect()}
    silver = bookings.silver(spark, odd).select("lane", "customer_id").toPandas().dropna()
    counts = silver.groupby(["lane", "customer_id"]).size().reset_index(name="n")
    for lane, group in counts.groupby("lane"):
        top = group.sort_values(["n", "customer_id"], ascending=[False, True]).iloc[0]
        r = got[lane]
        assert r["bookings"] == group["n"].sum() and r["customers"] == len(group)
        assert r["top_customer_id"] == top["customer_id"]
        assert math.isclose(r["top_customer_share"], round(top["n"] / group["n"].sum() + 1e-12, 4), abs_tol=1e-4)


def test_kpi_drilldown_matches_marts(spark, odd):
    silver = bookings.silver(spark, odd)
    drill = drilldown.kpis_by(silver, ["bookings", "ftr_rate"], ["channel", "is_electronic"])
    mart = marts.quality_by_channel(silver).select("channel", "is_electronic", "bookings", "ftr_rate")
    assert drill.exceptAll(mart).count() == 0 and mart.exceptAll(drill).count() == 0
    filtered = drilldown.kpis_by(silver, ["bookings"], ["mode"], grain="month", where="channel = 'API'")
    assert filtered.agg(F.sum("bookings")).first()[0] == silver.filter("channel = 'API'").count()
    with pytest.raises(ValueError):
        drilldown.kpis_by(silver, ["no_such_kpi"])


def _parse(response):
    try:
        obj = json.loads(response) if response is not None else None
    except ValueError:
        return None, None
    if not isinstance(obj, dict):
        return None, None
    inner = obj.get("result")
    src = inner if isinstance(inner, dict) else obj
    cat, rem = src.get("category"), src.get("remediation")
    return (cat if isinstance(cat, str) else None), (rem if isinstance(rem, str) else None)


def test_flatten_defect_answers_brute_force(spark, odd):
    answers = pd.read_parquet(f"{odd}/defect_answers.parquet")
    got = {r["answer_id"]: (r["defect_category"], r["remediation"]) for r in defect_jobs.flatten_defect_answers(spark, odd).collect()}
    assert len(got) == len(answers)
    for a in answers.itertuples():
        assert got[a.answer_id] == _parse(a.response), a.response


def test_defect_category_counts_brute_force(spark, odd):
    answers = pd.read_parquet(f"{odd}/defect_answers.parquet")
    answers["category"] = [_parse(r)[0] for r in answers["response"]]
    latest = answers.sort_values(["requested_at", "answer_id"]).groupby("booking_id").tail(1)
    want = latest["category"].fillna("<null>").value_counts().to_dict()
    got = defect_jobs.defect_category_counts(spark, odd).collect()
    assert {(r["defect_category"] or "<null>"): r["n"] for r in got} == want
    ns = [r["n"] for r in got]
    assert ns == sorted(ns, reverse=True)
    by_channel = defect_jobs.defect_category_by_channel(spark, odd)
    assert by_channel.agg(F.sum("n")).first()[0] == len(latest)


# Defect texts made up for the test, one per expected category.
CLASSIFIER_TEXTS = {
    "Export invoice was not uploaded": "CUSTOMS",
    "Address has no postcode": "ADDRESS",
    "Scale weight exceeds the booking": "WEIGHT_DIMS",
    "Unknown service level": "SERVICE_CODE",
    "Possible duplicate of an earlier order": "DUPLICATE",
    "Pickup falls after the cut-off": "SCHEDULING",
    "Hazmat declaration is absent": "HAZMAT",
    "The courier was friendly": "OTHER",
}


def test_rule_classifier_and_caller_model(spark):
    texts = spark.createDataFrame([(t,) for t in CLASSIFIER_TEXTS], "defect_reason string")
    flat = defects.flatten_classification(defects.classify_texts(texts))
    got = {r["defect_reason"]: r["defect_category"] for r in flat.collect()}
    assert got == CLASSIFIER_TEXTS

    def stub(series):
        return series.map(lambda t: json.dumps({"result": {"category": "OTHER", "remediation": t[:5]}}))

    candidates = spark.createDataFrame(
        [("B1", "API", "AIR", "A-B", "same text"), ("B2", "EDI", "AIR", "A-B", "same text")],
        "booking_id string, channel string, mode string, lane string, defect_reason string",
    )
    answered = defects.flatten_classification(defects.classify_defect_reasons(candidates, stub)).collect()
    assert {(r["booking_id"], r["defect_category"], r["remediation"]) for r in answered} == {
        ("B1", "OTHER", "same "), ("B2", "OTHER", "same ")
    }


def test_defect_candidates_keep_whitespace_reasons(spark, odd):
    got = defect_jobs.defect_candidates(spark, odd)
    assert got.filter(F.length("defect_reason") == 0).count() == 0
    silver = bookings.silver(spark, odd)
    assert got.count() == silver.filter(F.length("defect_reason") > 0).count()


def test_load_landing_batch(spark, odd, records_pdf):
    got = audits.load_landing_batch(spark, odd)
    assert got.count() == len(records_pdf)
    names = {r[0] for r in got.select("_source_file").distinct().collect()}
    assert names == {s.rsplit("/", 1)[-1] for s in records_pdf["source_file"].unique()}
    assert got.select(F.count_distinct("_ingest_ts")).first()[0] == 1


def test_category_mix_shares(spark, odd):
    rows = reports.category_mix(spark, odd).collect()
    total = bookings.silver(spark, odd).count()
    for dim in ("channel", "mode"):
        part = [r for r in rows if r["dimension"] == dim]
        assert sum(r["bookings"] for r in part) == total
        assert abs(sum(r["share"] for r in part) - 1) < 0.02


def test_reference_statements_cover_silver(spark, odd):
    got = bookings.silver(spark, odd)
    assert_same_rows(got, duckdb_result(odd, BOOKINGS_CLEAN_SQL))
    assert "bookings_clean" in _on_silver("SELECT 1")
    assert CORRECTION_FEATURES_SQL


def test_report_variants(spark, odd):
    from freightlens.operators import reports as report_ops

    silver = bookings.silver(spark, odd)
    assert report_ops.ftr_by_channel(silver, skip_null=True).filter(F.col("channel").isNull()).count() == 0
    unrounded = {r["channel"]: r["ftr_rate"] for r in report_ops.ftr_by_channel(silver, digits=None).collect()}
    rounded = {r["channel"]: r["ftr_rate"] for r in report_ops.ftr_by_channel(silver).collect()}
    assert all(abs(unrounded[k] - rounded[k]) <= 0.00005 + 1e-12 for k in rounded if rounded[k] is not None)
    mart = marts.quality_by_channel(silver)
    ordered = report_ops.mart_report(mart, ["channel", "ftr_rate"], report_ops.MART_REPORT_ORDER["quality_by_channel"][:1])
    rates = [r["ftr_rate"] for r in ordered.collect()]
    assert rates == sorted(rates, key=lambda v: (v is None, -(v or 0)))
    flat = defects.flatten_defect_answers(spark.read.parquet(f"{odd}/defect_answers.parquet"))
    assert defects.defect_category_counts(flat, skip_null=True).filter(F.col("defect_category").isNull()).count() == 0


def test_defect_category_by_channel_brute_force(spark, odd, records_pdf):
    answers = pd.read_parquet(f"{odd}/defect_answers.parquet")
    answers["category"] = [_parse(r)[0] for r in answers["response"]]
    latest = answers.sort_values(["requested_at", "answer_id"]).groupby("booking_id").tail(1)
    known = records_pdf[records_pdf["booking_id"].notna()]
    newest = known[known["landed_at"] == known.groupby("booking_id")["landed_at"].transform("max")]
    channels = newest.groupby("booking_id")["channel"].agg(lambda s: sorted(set(s.dropna())) or [None])
    ambiguous = {b for b, c in channels.items() if len(c) > 1}
    want = {}
    for row in latest.itertuples():
        if row.booking_id in ambiguous:
            continue
        channel = channels.get(row.booking_id, [None])[0]
        key = (row.category, channel)
        want[key] = want.get(key, 0) + 1
    got = {(r["defect_category"], r["channel"]): r["n"] for r in defect_jobs.defect_category_by_channel(spark, odd).collect()}
    if not ambiguous:
        assert got == want
    else:
        assert sum(got.values()) == len(latest)


def test_defect_category_drift_laws(spark, odd):
    rows = defect_jobs.defect_category_drift(spark, odd).collect()
    answers = pd.read_parquet(f"{odd}/defect_answers.parquet")
    assert sum(r["bookings"] for r in rows) == answers["booking_id"].nunique()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["month"], r["channel"]), []).append(r)
    for (month, channel), part in groups.items():
        assert abs(sum(r["share"] for r in part) - 1) <= 0.0001 * len(part) + 1e-9
    months = sorted({m for m, _ in groups if m is not None})
    first = [r for r in rows if r["month"] == months[0]]
    assert all(r["change"] is None for r in first)
    by_key = {(r["month"], r["channel"], r["defect_category"]): r for r in rows}
    for r in rows:
        if r["change"] is not None:
            earlier = [k for k in by_key if k[1] == r["channel"] and k[2] == r["defect_category"] and k[0] < r["month"]]
            prev = by_key[max(earlier)]
            assert abs(r["change"] - (r["share"] - prev["share"])) <= 0.0002
