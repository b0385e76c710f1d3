"""Parquet tables: reading the named input tables and writing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table from a folder of ``<name>.parquet`` tables."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result as Parquet to a new folder and return it read back, which also cuts its lineage.

    The folder must not exist yet: a job writes each result to a folder of
    its own and never over an existing table. Partition folders, when asked
    for, are read back in the original column order.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
