"""What large jobs move between tasks: only the rows and columns that they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.functions.running import running_totals
from freightlens.plans import audits, defects, desk
from freightlens.session import work_dir


@pytest.fixture
def plan(spark):
    """The physical plan of a result, with all columns named."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_corrected_fields_group_only_bookings_that_came_again(spark, sf0001, plan):
    assert "LeftSemi" in plan(desk.corrected_fields_by_channel(spark, sf0001))


def test_file_audit_does_not_move_whole_records(spark, sf0001, plan):
    moves = [line for line in plan(audits.landing_file_audit(spark, sf0001)).splitlines() if "Exchange" in line]
    assert moves and not any("weight_kg" in line for line in moves)


def test_file_audit_tells_rows_apart_by_where_their_nulls_are(spark, sf0001):
    # Two made-up records that differ only in which of two columns is NULL, and a copy of the first.
    one = spark.read.parquet(f"{sf0001}/booking_records.parquet").where("booking_id IS NOT NULL").orderBy("booking_id").limit(1)
    first, other = (one.withColumns({c: F.lit(1.0 if c == known else None).cast("double") for c in ("teu", "ldm")}) for known in ("teu", "ldm"))
    found = audits.audit.landing_file_audit(first.union(first).union(other)).first()
    assert (found.records, found.repeated_rows, found.distinct_ids) == (3, 1, 1)


def test_worklist_reads_only_its_own_columns(spark, sf0001, plan):
    assert "weight_kg" not in plan(defects.correction_worklist(spark, sf0001))


def test_double_bookings_read_only_what_they_compare(spark, sf0001, plan):
    assert "defect_reason" not in plan(desk.suspected_double_bookings(spark, sf0001))


def test_running_totals_do_not_move_stored_rows_again(spark, plan):
    rows = spark.range(100).selectExpr("id % 2 AS k", "id AS i", "1L AS n")
    moves = [line for line in plan(running_totals(rows, ["k"], "i", "n", work_dir(spark, "running"))).splitlines() if "Exchange" in line]
    assert moves and all("BroadcastExchange" in line for line in moves)
