"""Jobs that audit landed records and check them against the hub table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import audit
from freightlens.plans.bookings import booking_records, silver
from freightlens.sources.landing import with_lineage
from freightlens.sources.tables import read_table


def load_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record with the declared landing types plus its file name and the scan time."""
    return with_lineage(booking_records(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: counts, repeats, unreadable times and the booking time range."""
    return audit.landing_file_audit(booking_records(spark, data_dir))


def duplicate_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking ids that landed more than once."""
    return audit.duplicate_booking_report(booking_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share per landing field."""
    return audit.null_profile(booking_records(spark, data_dir))


def freight_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed capacity units against the landed ones."""
    return audit.freight_unit_audit(silver(spark, data_dir))


def enrich_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub countries from the hub table and a check of the international flag."""
    return audit.enrich_hubs(silver(spark, data_dir), read_table(spark, data_dir, "hubs"))


def primary_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant completeness defect of each failed booking."""
    return audit.primary_defect(silver(spark, data_dir))


def primary_defect_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed bookings per channel and dominant defect."""
    return audit.primary_defect_by_channel(silver(spark, data_dir))
