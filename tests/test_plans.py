"""Physical plans: shared scans, no Python in the marts, top-k without a global sort, pushdown."""

from __future__ import annotations

import re

from freightlens.operators import marts, reports as report_ops, serving
from freightlens.plans import bookings, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _physical(df) -> str:
    text = _plan(df)
    return text[text.index("== Physical Plan =="):]


def test_snapshot_scans_bookings_once(spark, sf0001):
    plan = _physical(reports.kpi_snapshot(spark, sf0001))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_marts_run_without_python(spark, sf0001):
    silver = bookings.silver(spark, sf0001)
    for build in marts.MART_BUILDERS.values():
        plan = _physical(build(silver))
        assert "Python" not in plan and "HashAggregate" in plan


def test_top_k_is_a_per_task_heap(spark, sf0001):
    silver = bookings.silver(spark, sf0001)
    for df in (
        report_ops.top_lane_modes(marts.lane_concentration(silver)),
        serving.latest_bookings(serving.serving_projection(silver)),
    ):
        assert "TakeOrderedAndProject" in _physical(df)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _physical(bookings.silver(spark, sf0001).filter("channel = 'API'").select("booking_id"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(channel,API)" in pushed and "IsNotNull(booking_id)" in pushed
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(scan.split(",")) == {"booking_id:string", "channel:string"}


def test_results_do_not_depend_on_partitioning(spark, odd):
    records = bookings.booking_records(spark, odd)
    from freightlens.operators.clean import clean_bookings

    a = marts.quality_by_channel(clean_bookings(records.repartition(3)))
    b = marts.quality_by_channel(clean_bookings(records.repartition(13)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
