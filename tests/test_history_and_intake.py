"""Booking versions over time, the intake gate, the correction worklist and published marts, against brute force."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from freightlens.operators import expectations, history
from freightlens.operators.clean import clean_bookings
from freightlens.plans import bookings, defects, reports
from freightlens.schema import SILVER_COLUMNS
from freightlens.session import work_dir


def copy_tables(spark, source: str, **changed) -> str:
    """A folder with the tables at ``source``, some of them replaced."""
    folder = work_dir(spark, "tables")
    for name in ("booking_records", "hubs", "defect_answers"):
        changed.get(name, spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def replay(rows: list) -> list[tuple]:
    """Each version's spans, by walking through every booking's landings in order."""
    by_booking: dict = {}
    for r in rows:
        by_booking.setdefault(r.booking_id, {}).setdefault(r.landed_at, set()).add(tuple(r[c] for c in SILVER_COLUMNS))
    out = []
    for landings in by_booking.values():
        open_since: dict = {}
        for at in sorted(landings):
            for version in [v for v in open_since if v not in landings[at]]:
                out.append((*version, open_since.pop(version), at, False))
            for version in landings[at]:
                open_since.setdefault(version, at)
        out += [(*version, since, None, True) for version, since in open_since.items()]
    return out


def as_text(rows) -> list[str]:
    return sorted(repr(tuple(r)) for r in rows)


def test_history_equals_a_replay(spark, sf0001, odd):
    for records in (spark.read.parquet(f"{odd}/booking_records.parquet"), spark.read.parquet(f"{sf0001}/booking_records.parquet")):
        some = records.where(F.crc32("booking_id") % 5 == 0)
        again = some.groupBy("booking_id").agg(F.max("landed_at").alias("last"))
        # Made-up landings: one without a change, one with a change, and the first version once more.
        resent = some.join(again, "booking_id").withColumn("landed_at", F.col("last") + F.expr("INTERVAL 1 DAY")).drop("last")
        changed = resent.withColumns({"landed_at": F.col("landed_at") + F.expr("INTERVAL 1 DAY"), "weight_kg": F.lit(None).cast("double")})
        back = resent.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 2 DAY"))
        everything = records.unionByName(resent).unionByName(changed).unionByName(back)
        found = history.booking_history(everything.repartition(7)).collect()
        assert as_text(found) == as_text(replay(clean_bookings(everything, keep=["landed_at"]).collect()))


def test_history_of_a_booking_with_very_many_landings(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/booking_records.parquet")
    # Made up: one booking that lands every second and changes its weight each time.
    one = records.where("booking_id IS NOT NULL").limit(1).drop("landed_at", "weight_kg")
    many = one.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(30_000))))
    many = many.withColumns({"landed_at": F.timestamp_seconds(F.col("i") + 1_750_000_000), "weight_kg": (F.col("i") % 7).cast("double")})
    found = history.booking_history(many.select(records.columns))
    assert found.agg(F.count("*"), F.count_if("is_current")).first() == (30_000, 1)


def test_current_history_is_the_latest_landing(spark, odd):
    table = bookings.booking_history(spark, odd)
    silver = clean_bookings(spark.read.parquet(f"{odd}/booking_records.parquet"), keep=["landed_at"])
    last = silver.groupBy("booking_id").agg(F.max("landed_at").alias("landed_at"))
    latest = silver.join(last, ["booking_id", "landed_at"]).select(*SILVER_COLUMNS).distinct()
    current = table.where("is_current").select(*SILVER_COLUMNS)
    assert current.exceptAll(latest).count() == 0 and latest.exceptAll(current).count() == 0


def test_quarantined_and_accepted_records_add_up(spark, odd):
    records, hubs = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("booking_records", "hubs"))
    judged = expectations.judge_records(records, hubs)
    assert judged.drop("failed_rules").exceptAll(records).count() == 0 and judged.count() == records.count()
    known = {r.hub for r in hubs.collect()}
    codes = {
        "known_mode": ("mode", {"AIR", "OCEAN", "ROAD"}),
        "known_channel": ("channel", {"API", "EDI", "PORTAL", "EMAIL", "FAX_OCR"}),
        "known_customer_type": ("customer_type", {"SPARE_PARTS", "SAMPLES", "PRODUCTION", "HEALTHCARE"}),
    }
    for r in judged.collect():
        late = [name for name, (column, allowed) in codes.items() if r[column] not in allowed]
        late += ["known_hubs"] * (r.origin_hub not in known or r.destination_hub not in known)
        assert r.failed_rules[len(r.failed_rules) - len(late) :] == late
    report = {r.rule: r.failed for r in bookings.expectation_report(spark, odd).collect()}
    named = bookings.quarantine_bookings(spark, odd).select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in named if r.rule in report} == {k: v for k, v in report.items() if v}


def test_later_landings_and_answers_change_no_worklist(spark, odd):
    now = datetime(2025, 12, 12, tzinfo=UTC)
    before = defects.correction_worklist(spark, odd).collect()
    assert before == sorted(before, key=lambda r: (r.departure_ts, r.booking_id)) and len(before) > 10
    assert all(r.departure_ts > now.replace(tzinfo=None) for r in before) and any(r.remediation for r in before)
    records, answers = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("booking_records", "defect_answers"))
    later = F.lit(now + timedelta(seconds=1))
    folder = copy_tables(
        spark, odd,
        booking_records=records.union(records.withColumns({"first_time_right": F.lit(True), "landed_at": later})),
        defect_answers=answers.union(answers.withColumns({"response": F.lit('{"category": "OTHER"}'), "requested_at": later})),
    )
    assert defects.correction_worklist(spark, folder).collect() == before


def test_published_marts_outlive_the_session(spark, sf0001):
    folder = copy_tables(spark, sf0001)
    first = bookings.publish_dashboard_tables(spark, folder)
    cells = {(r.report, r.position, r.measure): (r.label, r.value) for r in first.collect()}
    rates = [v for (report, _, measure), (_, v) in sorted(cells.items()) if (report, measure) == ("quality_by_channel", "ftr_rate")]
    assert rates == sorted(rates, reverse=True) and len(cells) == first.count()
    code = f"""
from freightlens.session import build_session
from freightlens.plans import bookings
spark = build_session("local[1]", conf={{"spark.checkpoint.dir": {spark.conf.get("spark.checkpoint.dir")!r}}})
mart = bookings.published_mart(spark, {folder!r}, "quality_by_channel")
print(sorted(mart.inputFiles()), mart.count())
"""
    there = bookings.published_mart(spark, folder, "quality_by_channel")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    seen = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120, cwd=root, check=True).stdout
    assert seen.strip() == f"{sorted(there.inputFiles())} {there.count()}"


@pytest.mark.parametrize("job", ["velocity_mix", "monthly_volume_by_mode", "utilization_by_mode", "top_lane_modes", "top_lanes", "monthly_series", "top_defect_by_channel"])
def test_roll_ups_read_marts_and_follow_new_landings(spark, sf0001, job):
    folder = copy_tables(spark, sf0001)
    run = getattr(reports, job)
    assert not any("booking_records" in f for f in run(spark, folder).inputFiles())
    if job == "velocity_mix":
        total = run(spark, folder).agg(F.sum("bookings")).first()[0]
        spark.read.parquet(f"{sf0001}/booking_records.parquet").write.mode("append").parquet(f"{folder}/booking_records.parquet")
        assert run(spark, folder).agg(F.sum("bookings")).first()[0] == 2 * total
