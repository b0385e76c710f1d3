"""Jobs that give the booking desk its lists."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import audit, defects, desk
from freightlens.plans.bookings import booking_records, silver
from freightlens.sources.tables import read_table


def suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that a customer seems to have made twice under different ids."""
    return desk.double_bookings(desk.latest_landing(booking_records(spark, data_dir), desk.COMPARED))


def departure_load_outlook(spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 12, 12, tzinfo=UTC)) -> DataFrame:
    """Expected load per mode on the 14 departure dates from ``now`` (a midnight) on, from records landed until then."""
    landed = booking_records(spark, data_dir).where(F.col("landed_at") <= F.lit(now))
    return desk.load_outlook(desk.latest_landing(landed), now.date())


def electronic_onboarding_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who book by hand, by the corrections that electronic booking would save."""
    return desk.onboarding_targets(silver(spark, data_dir))


def corrected_fields_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields change when bookings are sent again, per intake channel."""
    return desk.corrected_fields(booking_records(spark, data_dir))


def audit_defect_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usable each model's defect answers are, and how well they agree with the bookings' flags."""
    return defects.classifier_audit(read_table(spark, data_dir, "defect_answers"), audit.primary_defect(silver(spark, data_dir)))
