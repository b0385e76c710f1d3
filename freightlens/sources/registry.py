"""Stable names for stored tables, kept as a small table in the shared folder, so that later sessions find them.

Each registration is a new version that names the folders of all its tables, and becomes visible as a whole.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.streaming.versions import newest_version, read_latest, version_path


def registry_of(root: str, source: str) -> str:
    """The registry of the tables that were made from the data at ``source``."""
    return f"{root}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed or rewritten. Contents aren't read."""
    files: DataFrame = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return "-".join(map(str, files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def register(spark: SparkSession, registry: str, folders: dict[str, str], state: str) -> None:
    """Let each name stand for its folder from now on; ``state`` tells what the tables were made from."""
    number = (newest_version(spark, registry) or 0) + 1
    rows = spark.createDataFrame([(name, folder, state) for name, folder in folders.items()], "name string, folder string, state string")
    rows.coalesce(1).write.mode("errorifexists").parquet(version_path(registry, number))


def find(spark: SparkSession, registry: str, state: str | None = None) -> dict[str, str] | None:
    """The folder of each name, or None if there are none or they were made from another ``state``."""
    if newest_version(spark, registry) is None:
        return None
    rows = read_latest(spark, registry).collect()
    return {r.name: r.folder for r in rows} if state in (None, rows[0].state) else None
