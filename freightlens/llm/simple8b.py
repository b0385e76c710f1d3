"""Token ids in files of 64-bit words, after Anh and Moffat's Simple-8b.

A word's top four bits select how many ids of how many bits the other 60 hold.
Ids are packed in blocks of :data:`BLOCK`; every block starts a new word, and
its offset is stored, so blocks are packed and unpacked side by side with array
operations. An id of more than 60 bits is an escape: its place holds zero and
its value follows in a list of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.bpe import binary_column, word_table
from freightlens.llm.text import text_slices

BLOCK = 256
# Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block (and the end), and escapes as pairs of position and value."""
    values = values.astype(np.uint64)
    high = np.flatnonzero(values >> np.uint64(60))
    escapes = np.stack([high.astype(np.uint64), values[high]], axis=1)
    n, blocks = len(values), -(-len(values) // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[0], np.uint64)
    padded[:n] = values
    padded[high] = 0
    # Bits of each value, from the exponent of a float; zeros fill each block's end, so that any selector fits there.
    bits = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint8)
    exponent = padded[: blocks * BLOCK].astype(np.float64).view(np.uint64) >> np.uint64(52)
    bits[:, :BLOCK] = np.where(exponent, exponent - np.uint64(1022), 0).reshape(-1, BLOCK)
    best = np.full((blocks, BLOCK), len(COUNTS) - 1, np.int8)
    widest, span = bits, 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        # The most bits within the next COUNTS[selector] values, from overlapping shorter runs.
        while span < COUNTS[selector]:
            step = min(span, COUNTS[selector] - span)
            widest, span = np.maximum(widest[:, :-step], widest[:, step:]), span + step
        best[widest[:, :BLOCK] <= WIDTHS[selector]] = selector
    best = best.ravel()
    at, end = np.arange(blocks) * BLOCK, np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    starts, owner = [], np.arange(blocks)
    while len(at):
        starts.append(at)
        at = at + COUNTS[best[at]]
        open_ = at < end
        at, end = at[open_], end[open_]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    selectors = best[start].astype(np.int64)
    out = selectors.astype(np.uint64) << np.uint64(60)
    stop = np.minimum((start // BLOCK + 1) * BLOCK, n)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            inside = start[mine] + k < stop[mine]
            value = np.where(inside, padded[start[mine] + k], np.uint64(0))
            out[mine] |= value << np.uint64(k * WIDTHS[selector])
    return out, np.searchsorted(start, np.append(owner * BLOCK, blocks * BLOCK)), escapes


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of all blocks, unpacked together."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    size = COUNTS[selectors]
    before = np.cumsum(size) - size
    block = np.repeat(np.arange(len(blocks) - 1), np.diff(blocks))
    start = before - before[blocks[:-1]][block] + block * BLOCK if len(words) else before
    stop = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            inside = start[mine] + k < stop[mine]
            out[start[mine][inside] + k] = words[mine][inside] >> np.uint64(k * WIDTHS[selector]) & mask
    out[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return out


def write_tokens(
    documents: DataFrame, tokenizer: str, path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write the packed ids in ascending order of ``doc_id``.

    Each stored row holds about a megabyte of text: its documents, their
    numbers of ids, the packed words, block offsets and escapes. ``part`` is
    the file's place in the order, ``before`` the ids of earlier rows in the
    same file. A NULL or empty text holds the end id alone. Rows with an equal
    ``doc_id`` stay together, in any order; a NULL ``doc_id`` comes first.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = word_table(definition.value), TaskContext.get().partitionId(), 0
        for rows, data, offsets in text_slices(batches):
            ids, ends = table.encode(data, offsets)
            packed, blocks, escapes = pack(np.insert(ids, ends[1:], end_id))
            docs = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0))
            sizes, n = np.diff(ends) + 1, len(ids) + len(rows)
            coded = [x.tobytes() for x in (sizes.astype("<u4"), packed.astype("<u8"), blocks.astype("<u4"), escapes.astype("<u8"))]
            columns = [pa.array([part], pa.int32()), pa.array([before]), pa.array([n]), docs, *(pa.array([x]) for x in coded)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "before", "n_ids", "docs", "sizes", "words", "blocks", "escapes"])
            before += n

    schema = f"part int, before long, n_ids long, docs array<{kind}>, sizes binary, words binary, blocks binary, escapes binary"
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    in_order = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, 32-bit)."""
    stored = spark.read.parquet(path)
    kind = stored.schema["docs"].dataType.elementType.simpleString()
    # One row for each file, so the running sum over all of them is a small one.
    files = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", F.coalesce(earlier, F.lit(0)).alias("file_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                get = lambda name, kind: np.frombuffer(row.column(name)[0].as_py(), kind)
                sizes = get("sizes", "<u4").astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ids = unpack(get("words", "<u8"), get("blocks", "<u4").astype(np.int64), get("escapes", "<u8").reshape(-1, 2), int(ends[-1]))
                start = pa.array(ends[:-1] + row.column("start")[0].as_py())
                docs = row.column("docs").flatten()
                yield pa.RecordBatch.from_arrays([docs, start, binary_column(ids.astype("<u4"), ends * 4)], ["doc_id", "start", "ids"])

    placed = stored.join(F.broadcast(starts), "part").withColumn("start", F.col("file_start") + F.col("before"))
    return placed.select("start", "docs", "sizes", "words", "blocks", "escapes").mapInArrow(
        run, f"doc_id {kind}, start long, ids binary"
    )
