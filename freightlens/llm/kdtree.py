"""Shards of nearly equal size, alike in their metadata: leaves of a k-d tree over weighted medians.

Equal texts count as one item with the size of all, so they share a shard.

Every node is cut along its widest dimension, where half of its bytes lie on
either side. A whole level is cut together: the bytes of each node are summed
in a few thousand ranges of the dimension, the range that holds the median is
summed in finer ranges, and so on, so no task sorts or holds a node's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import work_dir
from freightlens.sources.tables import write_table

# A place in a dimension has 20 bits of the value and, to split ties, 32 of the text's hash.
VALUE_BITS, TIE_BITS = 20, 32
STEP_BITS = 13
SLOT_ROWS = 20_000


def places(values: list[Column], tie: Column) -> Column:
    """Places of a row in all dimensions, given values from 0 to 1."""
    top = float((1 << VALUE_BITS) - 1)
    return F.array(*[F.shiftleft((F.greatest(F.lit(0.0), F.least(F.lit(1.0), v)) * top).cast("long"), TIE_BITS) + tie for v in values])


def cut_nodes(rows: DataFrame, folder: str) -> DataFrame:
    """For every ``node``, its widest dimension ``dim`` and the place ``cut`` from which rows go to the upper half."""
    count = len(rows.select("places").first()[0])
    spread = F.array(*[F.struct((F.max(F.col("places")[d]) - F.min(F.col("places")[d])).alias("s"), F.lit(-d).alias("d")) for d in range(count)])
    found = rows.groupBy("node").agg(F.array_max(spread)["d"].alias("d"), F.sum("size").alias("bytes"))
    cuts = found.select("node", (-F.col("d")).alias("dim"), F.lit(0).cast("long").alias("cut"), (F.col("bytes") / 2).alias("left"))
    for step, shift in enumerate(range(VALUE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS)):
        cuts = write_table(cuts, f"{folder}/{step}")
        place = F.element_at("places", F.col("dim") + 1)
        within = F.shiftright(place, shift + STEP_BITS) == F.shiftright("cut", shift + STEP_BITS)
        sums = rows.join(F.broadcast(cuts), "node").where(within).groupBy("node", "dim", "left", F.shiftright(place, shift).alias("range"))
        up_to = F.sum("bytes").over(Window.partitionBy("node").orderBy("range"))
        sums = sums.agg(F.sum("size").alias("bytes")).withColumn("before", up_to - F.col("bytes"))
        # The last range that starts at or below the half holds the median.
        holds = sums.where(F.col("before") <= F.col("left")).groupBy("node", "dim").agg(
            F.max_by(F.struct(F.shiftleft("range", shift).alias("cut"), (F.col("left") - F.col("before")).alias("left")), "range").alias("m")
        )
        cuts = holds.select("node", "dim", "m.cut", "m.left")
    return write_table(cuts.select("node", "dim", "cut"), f"{folder}/cuts")


def shard_documents(
    documents: DataFrame, dimensions: list[Column], shards: int | None = None, target_bytes: int = 1 << 30,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Place every row in a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``dimensions`` are metadata values from 0 to 1 (NULL counts as 0). A row's
    ``size`` is the UTF-8 length of its text plus 1. Nodes are halved until
    there are ``shards`` leaves (a power of two), or until leaves hold about
    ``target_bytes``. ``slot``
    numbers a shard's rows from 0 without gaps. Rows with equal texts stay together, NULL counting as
    empty, whatever their metadata: the least of each group decides. So shards differ by the size of such
    a group at most, or little more. An empty table gives no rows.
    """
    folder = work_dir(documents.sparkSession, "shards")
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(body)
    rows = documents.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        key.alias("text_key"), places([F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions], F.shiftrightunsigned(key, 32)).alias("places"),
    )
    rows = write_table(rows, f"{folder}/rows")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    levels = (shards - 1).bit_length() if shards else max(0, -(-total // target_bytes) - 1).bit_length()
    texts = rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.min("places").alias("places"))
    texts = write_table(texts.withColumn("node", F.lit(0).cast("long")), f"{folder}/texts")
    for level in range(levels if n else 0):
        cuts = cut_nodes(texts, f"{folder}/level-{level}")
        upper = F.coalesce(F.element_at("places", F.col("dim") + 1) >= F.col("cut"), F.lit(False))
        # A node whose texts have all gone to the other side has no cut.
        texts = texts.join(F.broadcast(cuts), "node", "left").select("text_key", "size", "places", (F.col("node") * 2 + upper.cast("long")).alias("node"))
    rows = rows.join(texts.select("text_key", "node"), "text_key")
    # Rows are numbered within hashed parts of a shard, and parts after one another.
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(16, n // SLOT_ROWS)))
    placed = write_table(rows.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"), part.alias("part")), f"{folder}/placed")
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    first = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("place", place).join(first, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).cast("long").alias("slot"))
