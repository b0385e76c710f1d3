"""The booking desk's lists, against plain loops over all rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from freightlens.operators import defects
from freightlens.operators.clean import clean_bookings
from freightlens.plans import audits, desk
from freightlens.schema import LANDING_COLUMNS, SILVER_COLUMNS


@pytest.fixture(scope="module")
def silver(spark, odd) -> list:
    return clean_bookings(spark.read.parquet(f"{odd}/booking_records.parquet"), keep=["landed_at"]).collect()


def latest_rows(silver: list, until: datetime | None = None) -> list[tuple]:
    """Distinct rows of each booking's last landing, with the time of its first."""
    landings, rows = defaultdict(set), {}
    for r in silver:
        if until is None or r.landed_at <= until:
            landings[r.booking_id].add(r.landed_at)
            rows[repr(tuple(r[c] for c in SILVER_COLUMNS)), r.landed_at] = r
    return [(r, min(landings[r.booking_id])) for r in rows.values() if r.landed_at == max(landings[r.booking_id])]


def test_double_bookings_equal_a_comparison_of_all_pairs(spark, odd, silver):
    groups = defaultdict(list)
    for r, _ in latest_rows(silver):
        if not r.cancelled and r.booking_ts and (r.weight_kg or 0) > 0 and None not in (r.customer_id, r.lane, r.mode):
            groups[r.customer_id, r.lane, r.mode].append(r)
    expected = {}
    for rows in groups.values():
        for b in rows:
            for a in rows:
                light, heavy = sorted([Fraction(repr(a.weight_kg)), Fraction(repr(b.weight_kg))])
                first = (a.booking_ts, a.booking_id) < (b.booking_ts, b.booking_id)
                if a.booking_id != b.booking_id and first and b.booking_ts - a.booking_ts <= timedelta(days=1) and light * 10 >= heavy * 9:
                    expected[b.booking_id] = max(expected.get(b.booking_id, (datetime.min, "")), (a.booking_ts, a.booking_id))
    found = {r.booking_id: (r.earlier_booking_ts, r.earlier_booking_id) for r in desk.suspected_double_bookings(spark, odd).collect()}
    assert found == expected and len(found) > 100


def test_outlook_equals_sums_over_single_dates(spark, odd, silver):
    today = date(2025, 12, 12)
    rows = [(r, first) for r, first in latest_rows(silver, datetime(2025, 12, 12)) if not r.cancelled and r.departure_ts]
    found = desk.departure_load_outlook(spark, odd, datetime(2025, 12, 12, tzinfo=UTC)).collect()
    assert len(found) == 42 and any(r.later_load for r in found)
    for r in found:
        ahead = (r.departure_date - today).days
        on = lambda day: [(x, first) for x, first in rows if x["mode"] == r["mode"] and x.departure_ts.date() == day]
        past = [day for day in (today - timedelta(days=i) for i in range(7, 90)) if day.weekday() == r.departure_date.weekday()][:8]
        start = lambda day: datetime.combine(day, datetime.min.time()) - timedelta(days=ahead)
        later = sum(x.booked_capacity or 0 for day in past for x, first in on(day) if first > start(day)) / 8
        booked = on(r.departure_date)
        assert (r.days_ahead, r.bookings) == (ahead, len(booked))
        assert math.isclose(r.booked_load, sum(x.booked_capacity or 0 for x, _ in booked), abs_tol=1e-6)
        assert math.isclose(r.later_load, later, abs_tol=1e-6) and math.isclose(r.expected_load, r.booked_load + r.later_load, abs_tol=1e-6)


def test_onboarding_targets_equal_a_loop(spark, odd, silver):
    group = lambda r: (r["mode"], r.customer_type, r.is_international)
    known = [r for r in silver if r.first_time_right is not None]
    electronic, failed = Counter(group(r) for r in known if r.is_electronic), Counter(group(r) for r in known if r.is_electronic and not r.first_time_right)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for r in known:
        if not r.is_electronic and r.customer_id is not None and electronic[group(r)]:
            sums = expected[r.customer_id]
            sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + (not r.first_time_right), sums[2] + failed[group(r)] / electronic[group(r)]
    rows = desk.electronic_onboarding_targets(spark, odd).collect()
    assert {r.customer_id: [*r[1:3], round(r[3], 6)] for r in rows} == {k: [*v[:2], round(v[2], 6)] for k, v in expected.items()}
    saved = [r.corrections - r.expected_corrections for r in rows]
    assert all(a >= b - 1e-9 for a, b in zip(saved, saved[1:]))


def test_corrected_fields_equal_a_walk_through_all_landings(spark, odd, silver):
    fields = [c for c in LANDING_COLUMNS if c != "booking_id"]
    landings = defaultdict(lambda: defaultdict(list))
    for r in silver:
        landings[r.booking_id][r.landed_at].append(r)
    expected = defaultdict(lambda: [0, 0, 0])
    for times in landings.values():
        order = [times[t] for t in sorted(times)]
        channel = min((r.channel for r in order[0] if r.channel is not None), default=None)
        for before, after in zip(order, order[1:]):
            for c in fields:
                old, new = {r[c] for r in before}, {r[c] for r in after}
                sums = expected[channel, c]
                sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + (old != new), sums[2] + (old != new and old == {None})
    assert {(r.channel, r.field): list(r[2:]) for r in desk.corrected_fields_by_channel(spark, odd).collect()} == dict(expected)


def test_classifier_audit_equals_a_loop(spark, odd):
    named = defaultdict(set)
    for r in audits.primary_defect(spark, odd).collect():
        named[r.booking_id].add(r.primary_defect)
    answers = spark.read.parquet(f"{odd}/defect_answers.parquet")
    agreed = {*defects.CATEGORY_DEFECTS, "DUPLICATE", "SCHEDULING", "HAZMAT", "OTHER"}
    expected = defaultdict(Counter)
    for r in defects.flatten_defect_answers(answers).join(answers.select("answer_id", F.col("response").isNull().alias("failed")), "answer_id").collect():
        kind = "failed" if r.failed else "unreadable" if r.defect_category is None else "usable" if r.defect_category in agreed else "off_list"
        defect = named[r.booking_id]
        checked = kind == "usable" and len(defect) == 1 and defect != {"other"}
        expected[r.model] += Counter({"answers": 1, kind: 1, "checked": checked, "agreed": checked and {defects.CATEGORY_DEFECTS.get(r.defect_category)} == defect})
    for r in desk.audit_defect_classifier(spark, odd).collect():
        counts = expected.pop(r.model)
        assert {c: r[c] for c in r.asDict() if c not in ("model", "agreement")} == {c: counts[c] for c in r.asDict() if c not in ("model", "agreement")}
        assert r.failed + r.unreadable + r.off_list + r.usable == r.answers and r.agreement == (r.agreed / r.checked if r.checked else None)
    assert not expected
