"""Publishing a result as a named catalog table with a comment and column tags."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

TAGS_KEY = "tags"

# Governance tags of the published silver bookings table: column -> {tag: value}.
SILVER_TAGS: dict[str, dict[str, str]] = {
    "first_time_right": {"kpi_family": "quality"},
    "amendment_count": {"kpi_family": "quality"},
    "no_show": {"kpi_family": "quality"},
    "channel": {"kpi_family": "quality", "topic": "automation_share"},
    "defect_reason": {"kpi_family": "quality", "genai_input": "true"},
    "booked_capacity": {"kpi_family": "volume"},
    "lead_time_days": {"kpi_family": "volume", "topic": "booking_velocity"},
    "origin_hub": {"kpi_family": "volume", "topic": "lane"},
    "destination_hub": {"kpi_family": "volume", "topic": "lane"},
}

SILVER_COMMENT = "One row for each landed booking record that has an id: typed fields, lane, capacity use and defect count."


def tagged_schema(schema: StructType, tags: dict[str, dict[str, str]]) -> StructType:
    """The schema with each column's tags stored in its field metadata."""
    fields = []
    for f in schema.fields:
        meta = dict(f.metadata)
        if f.name in tags:
            meta[TAGS_KEY] = dict(tags[f.name])
        fields.append(StructField(f.name, f.dataType, f.nullable, meta))
    return StructType(fields)


def publish_table(
    df: DataFrame, name: str, root: str, comment: str, tags: dict[str, dict[str, str]] | None = None
) -> str:
    """Publish ``df`` as table ``name``, keeping the table's comment and column tags.

    Each publish writes a complete new version under ``root`` (the tags go
    into the files' schema too, so a read by path keeps them). The first
    publish creates the table there, with the comment and the tagged schema;
    later ones repoint the existing table at the new version in one catalog
    step, so readers see either the old or the new rows, never a mix, and the
    comment and tags stay with the table. Earlier versions are left in place.
    Returns the new version's folder.
    """
    spark = df.sparkSession
    schema = tagged_schema(df.schema, tags or {})
    tagged = df.select(*[df[f.name].alias(f.name, metadata=f.metadata) for f in schema.fields])
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    tagged.write.mode("errorifexists").parquet(version)
    if not spark.catalog.tableExists(name):
        database = name.split(".")[0] if "." in name else None
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.catalog.createTable(name, path=version, source="parquet", schema=schema, description=comment)
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    return version


def table_tags(spark: SparkSession, name: str) -> DataFrame:
    """One row per stored column tag: ``column_name, tag_key, tag_value``."""
    rows = [
        (f.name, key, str(value))
        for f in spark.table(name).schema.fields
        for key, value in f.metadata.get(TAGS_KEY, {}).items()
    ]
    return spark.createDataFrame(rows, "column_name string, tag_key string, tag_value string")


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description
