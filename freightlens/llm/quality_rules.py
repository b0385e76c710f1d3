"""Counted rules and a learned one that sort out texts of low quality.

The learned rule is a logistic regression on hashed words and character
3-grams, with calibrated probabilities. It is linear in the shares of the
features, so a text's score is the mean weight of its words plus that of its
3-grams, and whole Arrow batches are scored with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.text import SPACE, mix, per_row, prefix_hash, rows_of, runs, span_hash, text_slices, word_hashes, words

BUCKETS = 1 << 11
SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5


def labelled_sample(labels: DataFrame, label: str, most: int, usable: Column) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of at most ``most`` labelled rows, chosen by a hash of ``doc_id``.

    NULL labels are left out; a document labelled twice has its larger label.
    """
    known = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    rows = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def features(data: np.ndarray, start: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every word, then of every 3-gram of bytes."""
    word = (word_hashes(data, start, end) & np.uint64(BUCKETS - 1)).astype(np.int64)
    wide = data.astype(np.uint32)
    gram = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(21)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:-2] == row[2:]
    return [(rows_of(start, offsets), word), (row[:-2][inside], gram[inside].astype(np.int64) + BUCKETS)]


@dataclass
class LinearModel:
    """Weights of the hashed features, and the two numbers that calibrate the score."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        score = np.zeros(n)
        for row, bucket in features(data, start, end, offsets):
            score += per_row(row, n, self.weights[bucket]) / np.maximum(per_row(row, n), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression by accelerated gradient steps, classes weighted alike."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = np.zeros(x.shape[1] + 1)
    ahead, momentum = w.copy(), 1.0
    rate = 4 / (1 + float(weight @ np.einsum("ij,ij->i", x, x)) + 4 * l2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1].astype(x.dtype) + ahead[-1], -30, 30)))
        error = weight * (p - y)
        new = ahead - rate * np.append(error.astype(x.dtype) @ x + l2 * ahead[:-1], error.sum())
        next_momentum = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / next_momentum * (new - w)
        w, momentum = new, next_momentum
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 4000) -> LinearModel:
    """Fit and calibrate the learned rule on at most ``max_rows`` labelled documents.

    Their whole texts become vectors on the executors; the fit itself runs on
    the driver over ``max_rows`` times 4,096 numbers. Rows with crc32(doc_id)
    mod 5 = 0 stay unseen, to measure the rule on. A quarter of the sample fits the
    calibration. Without labels of both kinds every text gets the probability 1.
    """
    chosen = labelled_sample(labels, label, max_rows, F.crc32(F.col("doc_id").cast("string")) % 5 != 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            start, end, _ = words(data, offsets)
            shares = np.zeros((len(rows), 2 * BUCKETS), np.float32)
            for row, bucket in features(data, start, end, offsets):
                counts = np.bincount(row * 2 * BUCKETS + bucket, minlength=shares.size).reshape(shares.shape)
                shares += counts / np.maximum(counts.sum(1, keepdims=True), 1)
            vectors = [x.tobytes() for x in shares.astype(np.float16)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(vectors, pa.binary())], ["label", "vector"])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = sample.mapInArrow(run, "label int, vector binary").collect()
    y = np.array([r.label for r in rows], float)
    if not 0 < y.sum() < len(y):
        return LinearModel(np.zeros(2 * BUCKETS), 0.0, 30.0)
    x = np.frombuffer(b"".join(r.vector for r in rows), np.float16).reshape(len(y), -1).astype(np.float32)
    scale = x.std(0) + 1e-4
    x /= scale
    held = np.arange(len(y)) % 4 == 0 if min(y[::4].sum(), (1 - y[::4]).sum()) > 4 else np.ones(len(y), bool)
    fitted = ~held if not held.all() else held
    w, _ = fit_logistic(x[fitted], y[fitted], 1e-3)
    score = (x[held] @ w)[:, None]
    centre, spread = score.mean(), score.std() + 1e-9
    slope, shift = fit_logistic((score - centre) / spread, y[held], 1e-3)
    # The fit weighs the classes alike; the shift by the log odds brings their true shares back.
    odds = np.log(y.sum() / (len(y) - y.sum()))
    return LinearModel(w / scale, float(slope[0] / spread), float(shift - slope[0] * centre / spread + odds))


def repeated_words(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of three words that its text holds twice or more."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) < 3:
        return covered
    with np.errstate(over="ignore"):
        window = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) + row[2:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    whole = np.flatnonzero(row[:-2] == row[2:])
    _, place, count = np.unique(window[whole], return_inverse=True, return_counts=True)
    again = whole[count[place] > 1]
    for k in range(3):
        covered[again + k] = True
    return covered


def apply_rules(documents: DataFrame, model: LinearModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count each whole text's features and judge it: a row for each row of ``documents``.

    ``base_failed``: under :data:`MIN_WORDS` words, or over half of the words in
    repeated windows. ``kept``: neither that nor a ``probability`` of good
    quality under :data:`MIN_PROBABILITY`. A NULL text counts as empty and fails.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            n = len(rows)
            start, end, row = words(data, offsets)
            ink_before = np.concatenate([[0], np.cumsum(~SPACE[data])])
            chars = np.flatnonzero(~SPACE[data] & (data & 0xC0 != 0x80))
            line_start, line_end = runs(data != 0x0A, offsets)
            worded = ink_before[line_end] > ink_before[line_start]
            line_start, line_end = line_start[worded], line_end[worded]
            line_row = rows_of(line_start, offsets)
            with np.errstate(over="ignore"):
                line = span_hash(prefix_hash(data), line_start, line_end) + line_row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, first = np.unique(line, return_index=True)
            again = repeated_words(word_hashes(data, start, end), row)
            counts = [
                per_row(row, n), per_row(rows_of(chars, offsets), n), per_row(rows_of(np.flatnonzero(SYMBOLS[data]), offsets), n),
                per_row(line_row, n) - per_row(line_row[first], n), per_row(row[again], n),
            ]
            probability = sent.value.probability(data, start, end, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(probability)], ["doc_id", *names, "probability"]
            )

    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counted = narrow.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{x} long' for x in names)}, probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= MIN_PROBABILITY))
