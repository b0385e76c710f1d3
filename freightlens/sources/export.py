"""Writing bookings back out: landing-format JSON shards and a CSV preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from freightlens.functions.timestamps import LANDING_TS_OUTPUT, parse_landing_ts
from freightlens.schema import LANDING_COLUMNS, LANDING_SCHEMA
from freightlens.streaming.versions import file_system


def landing_format(silver: DataFrame) -> DataFrame:
    """Silver rows restricted to the 30 landing fields, timestamps as landing text."""
    formatted = {c: F.date_format(c, LANDING_TS_OUTPUT) for c in ("booking_ts", "departure_ts")}
    return silver.select(*LANDING_COLUMNS).withColumns(formatted)


def export_shards(silver: DataFrame, path: str, shards: int = 8, tiebreak: str | None = None, compression: str = "none") -> None:
    """Write time-ordered newline-delimited JSON shards (``part-0000i``) in the landing format.

    Shards are cut at quantiles of the booking time, so every time in shard i is at
    most every time in shard i+1; rows without a time go to the last shard; each shard is sorted
    inside. Many bookings at one time are dealt out over the shards that meet at it, by the booking
    id and ``tiebreak`` (a column unique per record, not written), so even identical copies can be split.
    Rows move once. Quantiles are approximate, so shard sizes are only roughly
    equal. A shard without rows is an empty file. ``compression`` names a codec for the files, such as ``gzip``.
    """
    time = F.unix_micros("booking_ts")
    cuts = silver.agg(F.percentile_approx(time, [i / shards for i in range(1, shards)], 10_000)).first()[0] or []
    first, last = (sum((F.when(at_cut, 1).otherwise(0) for at_cut in side), F.lit(0)) for side in ([time > c for c in cuts], [time >= c for c in cuts]))
    dealt = F.pmod(F.xxhash64("booking_id", *([tiebreak] if tiebreak else [])), last - first + 1)
    shard = F.when(time.isNull(), shards - 1).otherwise(first + dealt).cast("int")
    ranged = silver.repartitionById(shards, shard).sortWithinPartitions(F.col("booking_ts").asc_nulls_last(), F.col("booking_id").asc_nulls_last())
    landing_format(ranged).write.mode("errorifexists").json(path, compression=compression)
    # The writer makes no file for a shard without rows.
    fs, folder = file_system(silver.sparkSession, path)
    written = {status.getPath().getName()[:10] for status in fs.listStatus(folder)}
    for name in {f"part-{i:05d}" for i in range(shards)} - written:
        fs.create(folder.suffix(f"/{name}.json")).close()


def shard_summary(spark, path: str, shards: int = 8) -> DataFrame:
    """Per written shard: rows (0 for an empty one) and the least and greatest booking time, read back from the files."""
    written = spark.read.schema(LANDING_SCHEMA).json(path)
    shard = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    ts = parse_landing_ts("booking_ts")
    found = written.groupBy(shard.alias("shard")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("min_booking_ts"), F.max(ts).alias("max_booking_ts")
    )
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return every.join(found, "shard", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long"))).orderBy("shard")


def preview_schema() -> StructType:
    """The 30 landing fields as typed in silver."""
    fields = []
    for f in LANDING_SCHEMA.fields:
        if f.name in ("booking_ts", "departure_ts"):
            fields.append(StructField(f.name, TimestampType()))
        elif f.name == "amendment_count":
            fields.append(StructField(f.name, IntegerType()))
        else:
            fields.append(f)
    return StructType(fields)


def earliest_bookings(silver: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` earliest bookings with a known time, by time then id, in the 30 landing fields."""
    known = silver.filter(F.col("booking_ts").isNotNull())
    return known.orderBy("booking_ts", "booking_id").limit(n).select(*LANDING_COLUMNS)


def export_preview(silver: DataFrame, path: str, n: int = 200) -> DataFrame:
    """Write the ``n`` earliest bookings as one CSV file with a header; returns the rows read back.

    The preview is bounded by ``n``, so gathering it into one file is safe.
    An empty text is written quoted (``""``) and NULL as nothing, and
    padding and line breaks are kept, so texts read back exactly as they were.
    """
    preview = earliest_bookings(silver, n)
    (
        preview.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", LANDING_TS_OUTPUT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    return (
        silver.sparkSession.read.schema(preview_schema())
        .option("header", True)
        .option("nullValue", None)
        .option("multiLine", True)
        .option("escape", '"')
        .option("timestampFormat", LANDING_TS_OUTPUT)
        .csv(path)
    )
