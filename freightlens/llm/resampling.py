"""Drawing documents that resemble a target: importance weights over hashed words, and a weighted draw without replacement.

A document's weight is the logarithm of how much likelier its words are in the
target than in the corpus. With Gumbel noise on every weight, the highest scores are a
draw in proportion to the weights. Only the scores near the cutoff are sorted: a
quantile sketch gives a bracket, and exact counts outside of it show whether the cutoff lies within.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.text import joined_words, per_row, text_slices
from freightlens.session import work_dir
from freightlens.sources.tables import write_table

# ASCII signs, spaces and control characters part words; digits, letters and all else belong to them.
BETWEEN_WORDS = np.zeros(256, bool)
BETWEEN_WORDS[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
BETWEEN_WORDS[[*range(0x41, 0x5B)]] = False

# CRC-32 of single bytes gives the table with which a checksum grows by a byte.
_CRC = np.zeros(256, np.uint32)
_CRC[255 - np.arange(256)] = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)
_LONG_SPAN = 64


def span_crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span, taken a byte at a time for all spans together; long ones are done one by one."""
    size = end - start
    order = np.argsort(-np.minimum(size, _LONG_SPAN + 1), kind="stable")
    longer = len(size) - np.cumsum(np.bincount(np.minimum(size, _LONG_SPAN + 1), minlength=_LONG_SPAN + 2))
    at, crc = start[order], np.full(len(size), 0xFFFFFFFF, np.uint32)
    for i in range(_LONG_SPAN):
        n = longer[i]
        if not n:
            break
        crc[:n] = _CRC[(crc[:n] ^ data[at[:n] + i]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
    out = np.empty(len(size), np.uint32)
    out[order] = ~crc
    for i in np.flatnonzero(size > _LONG_SPAN):
        out[i] = zlib.crc32(data[start[i] : end[i]])
    return out


def features(data: np.ndarray, offsets: np.ndarray, buckets: int, max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every run of up to ``max_words`` words, and the number of words of every row."""
    joined, start, end, row = joined_words(data, offsets, BETWEEN_WORDS)
    found, rows = [], []
    for n in range(1, max_words + 1):
        first = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :]) if len(row) >= n else np.zeros(0, np.int64)
        found.append(span_crc32(joined, start[first], end[first + n - 1]) % np.uint32(buckets))
        rows.append(row[first])
    return np.concatenate(found), np.concatenate(rows), per_row(row, len(offsets) - 1)


def bucket_counts(texts: DataFrame, text: str, buckets: int, max_words: int) -> np.ndarray:
    """How many features of all texts lie in each bucket. Every task sends one row for each bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, offsets in text_slices(batches):
            total += np.bincount(features(data, offsets, buckets, max_words)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in found.collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight: thousandths of the log ratio of smoothed shares."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Noise in thousandths, fixed by the seed and the id (a NULL id counts as an empty text)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def find_cutoff(scored: DataFrame, count: int, wanted: int, error: float = 0.001) -> int:
    """The score of the row in place ``wanted`` of ``count`` rows, from the highest."""
    while True:
        share = 1 - wanted / count
        low, high = scored.approxQuantile("score", [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        above, within = scored.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < wanted <= above + within:
            break
        # At an error of 0.5 the bracket runs from the least score to the greatest.
        error *= 8
    each = scored.where(F.col("score").between(low, high)).groupBy("score").count()
    up_to = each.select("score", (F.sum("count").over(Window.orderBy(F.desc("score"))) + above).alias("place"))
    return up_to.where(F.col("place") >= wanted).agg(F.max("score")).first()[0]


def numbered(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """The rows with their place in the order, from 1, as ``rank``: sorted in ranges, which follow one another."""
    # The id holds the range in its high bits and the place within it in the low 33.
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id())
    stored = write_table(ranges, folder)
    part = F.shiftright("__place", 33)
    sizes = stored.groupBy(part.alias("__part")).agg(F.count("*").alias("n"))
    before = sizes.select("__part", (F.sum("n").over(Window.orderBy("__part")) - F.col("n")).alias("__before"))
    rank = F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1
    return stored.withColumn("__part", part).join(F.broadcast(before), "__part").select(*rows.columns, rank.alias("rank"))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, buckets: int = 10_000, max_words: int = 1,
    min_words: int = 20, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, likelier the more they resemble the target.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_features`` (runs of
    up to ``max_words`` words), ``weight``, ``score`` (weight and noise) and ``rank``, the
    place in the draw from 1, or NULL where the document isn't drawn. Of equal scores the
    smaller ``doc_id`` comes first, a NULL one last. NULL and empty texts have no features
    and a weight of 0. Repeated rows count and are drawn each. With an empty target every
    share there is the same; an empty table of documents gives no rows.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    gains = bucket_gains(bucket_counts(documents, text, buckets, max_words), bucket_counts(target, target_text, buckets, max_words))
    folder = work_dir(documents.sparkSession, "resampling")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            bucket, row, n_words = features(data, offsets, buckets, max_words)
            # Sums of whole numbers, which doubles hold exactly.
            weight = per_row(row, len(rows), gains[bucket].astype(np.float64)).astype(np.int64)
            columns = [rows.column(0), *(pa.array(x) for x in (per_row(row, len(rows)), weight, n_words))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "n_words"])

    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    weighed = narrow.mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, n_words long")
    scored = write_table(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))), f"{folder}/scored")
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = scored.where(F.col("n_words") >= min_words)
    count = long_enough.count()
    wanted = count * percent // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= min_words) & (F.col("score") >= find_cutoff(long_enough, count, wanted))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("weight")]
    ranked = numbered(scored.where(drawn).select(*columns), order, f"{folder}/drawn")
    # Ties at the cutoff may go beyond the number wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    return ranked.withColumn("rank", rank).union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
