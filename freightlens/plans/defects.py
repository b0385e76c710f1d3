"""Jobs that select, classify and count booking defect texts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import current, defects
from freightlens.plans.bookings import booking_records, silver
from freightlens.session import work_dir
from freightlens.sources.tables import read_table, write_table


def defect_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with a non-empty defect text."""
    return defects.defect_candidates(silver(spark, data_dir))


def classify_defect_reasons(spark: SparkSession, data_dir: str, classifier=None) -> DataFrame:
    """Each candidate with its classification answer, one classifier call per distinct text."""
    return defects.classify_defect_reasons(defects.defect_candidates(silver(spark, data_dir)), classifier)


def build_defect_classification(spark: SparkSession, data_dir: str, classifier=None) -> DataFrame:
    """Whole job: select candidates, classify, store the answers, and return them flattened.

    The answer for each distinct text is stored before it is joined back, so
    a recomputed task never asks the (possibly non-deterministic) classifier
    again and every booking with the same text gets the same answer.
    """
    base = work_dir(spark, "defects")
    candidates = defects.defect_candidates(silver(spark, data_dir))
    answers = write_table(defects.classify_texts(defects.distinct_texts(candidates), classifier), f"{base}/text_answers")
    stored = write_table(defects.attach_answers(candidates, answers), f"{base}/defect_classification")
    return defects.flatten_classification(stored)


def flatten_defect_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored classifier answers parsed into category and remediation."""
    return defects.flatten_defect_answers(read_table(spark, data_dir, "defect_answers"))


def defect_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per defect category, largest first."""
    return defects.defect_category_counts(defects.flatten_defect_answers(read_table(spark, data_dir, "defect_answers")))


def defect_category_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per defect category and channel, largest first."""
    flat = defects.flatten_defect_answers(read_table(spark, data_dir, "defect_answers"))
    channels = current.current_columns(booking_records(spark, data_dir), ["channel"], flat)
    return defects.defect_category_by_channel(flat, channels)


def defect_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly defect-category shares per channel and their change from the previous month."""
    flat = defects.flatten_defect_answers(read_table(spark, data_dir, "defect_answers"))
    channels = current.current_columns(booking_records(spark, data_dir), ["channel"], flat)
    return defects.defect_category_drift(flat, channels)


def correction_worklist(spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 12, 12, tzinfo=UTC)) -> DataFrame:
    """Failed bookings that can still be corrected before they depart, as known at ``now``; later landings and answers don't count."""
    landed = booking_records(spark, data_dir).where(F.col("landed_at") <= F.lit(now))
    answers = read_table(spark, data_dir, "defect_answers").where(F.col("requested_at") <= F.lit(now))
    latest = current.current_columns(landed, defects.WORKLIST_INPUTS)
    return defects.correction_worklist(latest, defects.flatten_defect_answers(answers), now)
