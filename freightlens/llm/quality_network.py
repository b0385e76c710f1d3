"""A text-quality classifier: random-indexing word vectors, pooled, and a two-layer network.

Random indexing gives every word a fixed sparse vector of a few +1 and -1. A
word's context vector is the sum of its neighbours' fixed vectors over the
whole corpus. Words are hashed to a fixed number of rows, so the table has the
same size for any corpus and sums up from every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.quality_rules import labelled_sample
from freightlens.llm.text import SPACE, prefix_hash, rows_of, runs, span_hash, text_slices
from freightlens.session import work_dir
from freightlens.sources.tables import write_table

ROWS = 1 << 13
DIMENSIONS = 32
NONZEROS = 4
WINDOW = 2
# Parts of the table of sums, and shares of the tasks whose sums are merged first.
PARTS, SHARES = 16, 32
THRESHOLD = 0.3

# Letters and digits make words; other printed characters make marks. Bytes over 127 belong to letters.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def index_vectors() -> np.ndarray:
    """The fixed vector of every row: :data:`NONZEROS` places of +1 or -1, from a seeded generator."""
    random, out = np.random.default_rng(1), np.zeros((ROWS, DIMENSIONS), np.float32)
    place = random.permuted(np.tile(np.arange(DIMENSIONS), (ROWS, 1)), axis=1)[:, :NONZEROS]
    np.put_along_axis(out, place, random.choice(np.array([-1, 1], np.float32), (ROWS, NONZEROS)), axis=1)
    return out


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table row and text of every word and every run of marks, in order."""
    word, mark = runs(LETTER[data], offsets), runs(~LETTER[data] & ~SPACE[data], offsets)
    start, end = np.concatenate([word[0], mark[0]]), np.concatenate([word[1], mark[1]])
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    return (span_hash(prefix_hash(data), start, end) & np.uint64(ROWS - 1)).astype(np.int64), rows_of(start, offsets)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Context vectors of unit length, learned from every text of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed, total = index_vectors(), np.zeros(ROWS * DIMENSIONS)
        place = np.argsort(fixed == 0, axis=1, kind="stable")[:, :NONZEROS]
        sign = np.take_along_axis(fixed, place, axis=1)
        for _, data, offsets in text_slices(batches):
            unit, row = units(data, offsets)
            for distance in range(1, WINDOW + 1):
                near = row[:-distance] == row[distance:]
                left, right = unit[:-distance][near], unit[distance:][near]
                for word, neighbour in ((left, right), (right, left)):
                    for k in range(NONZEROS):
                        at = word * DIMENSIONS + place[neighbour, k]
                        total += np.bincount(at, sign[neighbour, k], minlength=len(total))
        parts = [x.tobytes() for x in np.split(total.astype(np.float32), PARTS)]
        share = np.full(PARTS, TaskContext.get().partitionId() % SHARES, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary()), pa.array(share)], ["part", "sums", "share"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_py(), np.float32).astype(np.float64)
        arrays = [pa.array(list(totals), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["part", "sums"])

    schema = "part int, sums binary"
    counted = documents.select("text").mapInArrow(count, f"{schema}, share int")
    # Every task sends sums of one size, so these are merged twice: by share of the tasks first, then as a whole.
    merged = counted.repartition("part", "share").drop("share").mapInArrow(add, schema)
    rows = merged.repartition(PARTS, "part").mapInArrow(add, schema).collect()
    out = np.zeros((PARTS, ROWS // PARTS * DIMENSIONS), np.float32)
    for r in rows:
        out[r.part] = np.frombuffer(r.sums, np.float32)
    out = out.reshape(ROWS, DIMENSIONS)
    return out / (np.linalg.norm(out, axis=1, keepdims=True) + 1e-6) + index_vectors() / NONZEROS**0.5


def pooled(documents: DataFrame, vectors: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the mean and spread of each whole text's word vectors; zeros for an empty or NULL text."""
    kind = documents.schema[doc_id].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            unit, row = units(data, offsets)
            n = np.bincount(row, minlength=len(rows))
            out = np.zeros((len(rows), 2 * DIMENSIONS), np.float32)
            if len(unit):
                filled = np.flatnonzero(n)
                first, size = (np.cumsum(n) - n)[filled], n[filled, None]
                value = sent.value[unit]
                mean = np.add.reduceat(value, first, axis=0) / size
                value *= value
                square = np.add.reduceat(value, first, axis=0) / size
                out[filled] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0))], axis=1)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([x.tobytes() for x in out], pa.binary())], ["doc_id", "pool"])

    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"doc_id {kind}, pool binary")


@dataclass
class Network:
    """Two layers over standardized inputs; the temperature divides the output before the logistic function."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.scale @ self.w1 + self.b1, 0)
        return (hidden @ self.w2 + self.b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, decay: float = 1e-4) -> Network:
    """Train with Adam on three quarters of the rows; the rest picks the temperature of least log loss."""
    random = np.random.default_rng(7)
    held = random.permutation(len(y)) % 4 == 0
    net = Network(
        x.mean(0), x.std(0) + 1e-3,
        random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
        random.normal(0, (1 / hidden) ** 0.5, (hidden, 1)), np.zeros(1),
    )
    z, target = ((x - net.centre) / net.scale)[~held], y[~held, None]
    weights = [net.w1, net.b1, net.w2, net.b2]
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(z)), max(1, len(z) // 128)):
            h = np.maximum(z[rows] @ net.w1 + net.b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -30, 30))) - target[rows]) / max(len(rows), 1)
            back = error @ net.w2.T * (h > 0)
            slopes = [z[rows].T @ back + decay * net.w1, back.sum(0), h.T @ error + decay * net.w2, error.sum(0)]
            step += 1
            for k, (w, g) in enumerate(zip(weights, slopes)):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w -= 0.003 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    logit, sign = net.logit(x[held]), 2 * y[held] - 1
    loss = {t: np.logaddexp(0, -sign * logit / t).mean() for t in np.geomspace(0.25, 8, 41)}
    net.temperature = float(min(loss, key=loss.get)) if len(sign) else 1.0
    return net


def score_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000
) -> DataFrame:
    """Probability that each whole text has label 1: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Documents with crc32(doc_id as text) mod 5 = 0 are held out: their labels
    are never read. The network learns from at most ``max_rows`` of the other labelled
    rows; the word vectors come from the texts of all. ``predicted`` is 1 from
    a score of :data:`THRESHOLD`. Empty and NULL texts are scored as a text without words.
    With labels of one kind only, every score is their share of ones (0.5 without any).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    folder = work_dir(documents.sparkSession, "quality")
    pools = write_table(pooled(documents, word_vectors(documents)), f"{folder}/pools")
    chosen = labelled_sample(labels, label, max_rows, ~held_out)
    sample = pools.join(F.broadcast(chosen), "doc_id").select("label", "pool").collect()
    y = np.array([r.label for r in sample], float)
    x = np.frombuffer(b"".join(r.pool for r in sample), np.float32).reshape(len(y), 2 * DIMENSIONS)
    network = fit_network(x, y) if 0 < y.sum() < len(y) else None
    constant = float(y.mean()) if len(y) else 0.5
    sent = documents.sparkSession.sparkContext.broadcast(network)
    kind = pools.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(len(batch), -1)
            score = sent.value.probability(x) if sent.value else np.full(len(batch), constant)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    scored = pools.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
