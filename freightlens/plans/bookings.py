"""Jobs that build silver bookings and the six gold marts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import clean, expectations, history, marts, reports
from freightlens.session import shared_dir, work_dir
from freightlens.sources import publish, registry
from freightlens.sources.tables import read_table, table_path, write_table


def booking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed booking records."""
    return read_table(spark, data_dir, "booking_records")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings computed on the fly from the landed records (not stored)."""
    return clean.clean_bookings(booking_records(spark, data_dir))


# Identifies a landed record by its file name and row position in that file.
RECORD_KEY = "__record_key"


def keyed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings plus :data:`RECORD_KEY`, unique per landed record even among identical copies.

    Jobs that must order or spread rows evenly (the stratified split, the
    time-ordered export) break ties on it, so a group of identical copies
    never lands in a single task.
    """
    records = read_table(spark, data_dir, "booking_records").withColumn(
        RECORD_KEY, F.concat_ws("#", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    )
    return clean.clean_bookings(records, keep=[RECORD_KEY])


def write_silver(records: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Write silver to ``path`` and the rule counts beside it (``path + '_expectations'``).

    The counts read only the columns the rules need, in one aggregation over
    the landed rows; the dropped rows are those failing ``valid_booking_id``.
    ``partition_by`` (for example ``("booking_month",)``) lays silver out in
    folders, so later filters on those columns skip whole folders.
    Returns the stored silver and the stored counts.
    """
    report = expectations.expectation_report(records, expectations.booking_rules())
    stored_report = write_table(report, f"{path}_expectations")
    stored = write_table(clean.clean_bookings(records), path, partition_by=partition_by)
    return stored, stored_report


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed silver table, counting rule failures, and return it as stored."""
    stored, _ = write_silver(booking_records(spark, data_dir), f"{work_dir(spark, 'silver')}/bookings_clean")
    return stored


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of each data-quality rule over all landed rows."""
    return expectations.expectation_report(booking_records(spark, data_dir), expectations.booking_rules())


def _store_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one mart from silver and write it as a table; returns the stored mart."""
    mart = marts.MART_BUILDERS[name](silver(spark, data_dir))
    return write_table(mart, f"{work_dir(spark, 'gold')}/{name}")


def volume_daily_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily volume mart per transport mode."""
    return _store_mart(spark, data_dir, "volume_daily_by_mode")


def lane_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the lane and mode concentration mart."""
    return _store_mart(spark, data_dir, "lane_concentration")


def booking_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the weekly lead-time bucket mart."""
    return _store_mart(spark, data_dir, "booking_velocity")


def quality_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the channel quality mart."""
    return _store_mart(spark, data_dir, "quality_by_channel")


def completeness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-channel completeness mart."""
    return _store_mart(spark, data_dir, "completeness_breakdown")


def quality_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly quality trend mart."""
    return _store_mart(spark, data_dir, "quality_monthly_trend")


def refresh_marts(spark: SparkSession, data_dir: str, silver_table: str = "silver.bookings_clean", gold: str = "gold") -> DataFrame:
    """Rebuild silver once, then all six marts from it; report each table's row count.

    Silver becomes the table ``silver_table``, and each mart one of its own name in the database ``gold``
    (read it with :func:`stored_mart`). A refresh replaces the tables' previous versions. The marts are also
    registered in the shared folder, where later sessions find them (see :func:`published_mart`).
    """
    root = f"{shared_dir(spark)}/freightlens/published"
    read_from = registry.files_state(spark, table_path(data_dir, "booking_records"))
    records = booking_records(spark, data_dir)
    write_table(expectations.expectation_report(records, expectations.booking_rules()), work_dir(spark, "expectations"))
    version = publish.publish_table(
        clean.clean_bookings(records), silver_table, f"{root}/bookings_clean", publish.SILVER_COMMENT, publish.SILVER_TAGS
    )
    stored = spark.read.parquet(version)
    tables = {"bookings_clean": stored}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {gold}")

    def store(name: str) -> str:
        build = marts.MART_BUILDERS[name]
        return publish.publish_table(build(stored), f"{gold}.{name}", f"{root}/{name}", build.__doc__.splitlines()[0])

    # The six marts are independent jobs over the stored silver; submitting them
    # together lets the scheduler overlap their scans and small final stages.
    with ThreadPoolExecutor(max_workers=len(marts.MART_BUILDERS)) as pool:
        folders = dict(zip(marts.MART_BUILDERS, pool.map(store, marts.MART_BUILDERS)))
    registry.register(spark, _registry(spark, data_dir), folders, read_from)
    tables |= {name: spark.read.parquet(folder) for name, folder in folders.items()}
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def stored_mart(spark: SparkSession, name: str, gold: str = "gold") -> DataFrame:
    """A mart as the last :func:`refresh_marts` left it."""
    return spark.table(f"{gold}.{name}")


def _registry(spark: SparkSession, data_dir: str) -> str:
    """Where the marts of one folder of tables are registered."""
    return registry.registry_of(f"{shared_dir(spark)}/freightlens/marts", data_dir)


def published_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A published mart of these tables, whichever session made it. All marts are refreshed first if there are none, or the landed files have changed."""
    state = registry.files_state(spark, table_path(data_dir, "booking_records"))
    found = registry.find(spark, _registry(spark, data_dir), state)
    if found is None:
        refresh_marts(spark, data_dir)
        found = registry.find(spark, _registry(spark, data_dir))
    return spark.read.parquet(found[name])


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six marts, then read the three ordered quality tables of the dashboards from them: a row for each number shown."""
    refresh_marts(spark, data_dir)
    shown = [reports.report_cells(published_mart(spark, data_dir, name), name) for name in reports.MART_REPORT_ORDER]
    return reduce(DataFrame.unionByName, shown)


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every booking with the time in which it was valid, stored as a table."""
    return write_table(history.booking_history(booking_records(spark, data_dir)), f"{work_dir(spark, 'history')}/booking_history")


def quarantine_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part the landed records by the intake rules: broken ones go to ``quarantine``, the others to ``accepted``.

    Every record is judged once. Returns the broken ones with the rules that they break.
    """
    folder = work_dir(spark, "intake")
    judged = write_table(expectations.judge_records(booking_records(spark, data_dir), read_table(spark, data_dir, "hubs")), f"{folder}/judged")
    write_table(judged.where(F.size("failed_rules") == 0).drop("failed_rules"), f"{folder}/accepted")
    quarantined = write_table(judged.where(F.size("failed_rules") > 0), f"{folder}/quarantine")
    return quarantined.select("booking_id", "source_file", "landed_at", "failed_rules")
