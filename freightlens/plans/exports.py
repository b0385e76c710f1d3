"""Jobs that export bookings and publish the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.bookings import RECORD_KEY, keyed_silver, silver
from freightlens.session import shared_dir, work_dir
from freightlens.sources import export, publish


def export_landing_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver bookings as eight time-ordered, gzipped JSON shards; report each shard's rows and time range."""
    path = f"{work_dir(spark, 'export')}/landing_shards"
    export.export_shards(keyed_silver(spark, data_dir), path, 8, tiebreak=RECORD_KEY, compression="gzip")
    return export.shard_summary(spark, path)


def export_preview_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 200 earliest bookings to one CSV file with a header; returns the rows written."""
    return export.export_preview(silver(spark, data_dir), f"{work_dir(spark, 'export')}/preview_csv", 200)


def publish_silver_with_tags(spark: SparkSession, data_dir: str, name: str = "silver.bookings_clean") -> DataFrame:
    """Publish silver as a named table with its comment and column tags; return the stored tags."""
    root = f"{shared_dir(spark)}/freightlens/published/bookings_clean"
    publish.publish_table(silver(spark, data_dir), name, root, publish.SILVER_COMMENT, publish.SILVER_TAGS)
    return publish.table_tags(spark, name)
