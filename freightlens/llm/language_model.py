"""Scoring texts with a bigram model whose counts lie in a log-frequency Bloom filter.

After Talbot and Osborne (2007): a count is rounded to one of a few hundred levels,
which grow geometrically, and an n-gram goes into the filter once for each
level up to its own. Asking for level after level until one is missing gives the
count back. The filter holds the words and the word pairs; a pair's estimate leans on
its word's own (Dirichlet smoothing).

The filter grows with the corpus, so no worker holds it whole. It is cut into parts by
hash and stored, one row for each part. To be scored, a text asks every part once for the n-grams that
lie there; their counts aren't needed any more, so a stored model scores other texts, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.repeats import gather, send
from freightlens.llm.text import LOWER, mix, per_row, text_slices, word_hashes, words
from freightlens.session import work_dir
from freightlens.sources.tables import write_table

END = np.uint64(0x13198A2E03707344)
# The lowest bit of a key tells words from pairs.
WORD = np.uint64(1)

BITS_PER_ITEM, PROBES = 16, 5
GROWTH = 1.15
# Bytes of text behind each part of the filter, and bytes of text that a task looks up at a time.
PART_BYTES, CHUNK_BYTES = 16 << 20, 4 << 20
# Bits that tell the n-grams of one part apart. Of some millions, one in a hundred thousand shares them with another.
PART_KEY_BITS = 40
# How many sightings of a history the word's own probability weighs as much as.
OWN_WEIGHT = 50.0


def count_levels() -> np.ndarray:
    """The smallest count of each level: every one while they are small, then in steps of 15 percent."""
    levels = [0, 1]
    while levels[-1] < 1 << 50:
        levels.append(max(levels[-1] + 1, int(levels[-1] * GROWTH)))
    return np.array(levels)


LEVELS = count_levels()
# What a level stands for: the middle of its range, on a logarithmic scale.
VALUES = np.append(np.sqrt(LEVELS[:-1].astype(float) * (LEVELS[1:] - 1)), LEVELS[-1])


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a key: equal ranges of its high half."""
    return ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def spare_bits(parts: int) -> np.uint64:
    """How many low bits of a key the filter does without, as the part and the bits above tell n-grams apart."""
    return np.uint64(max(1, 64 - PART_KEY_BITS - (parts - 1).bit_length()))


def ngrams(data: np.ndarray, offsets: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order; the place there of every token, and of its pair with the token before; and its text.

    Tokens are lower-case words, then one end for each text. Before the first word stands the end of another text.
    Words keep all bits of their keys, as they are also counted exactly; pairs have zeros for the spare ones.
    """
    data = LOWER[data]
    start, end, row = words(data, offsets)
    stop = np.searchsorted(row, np.arange(len(offsets) - 1), "right")
    token = np.insert(word_hashes(data, start, end), stop, END)
    row = np.insert(row, stop, np.arange(len(offsets) - 1))
    pair = mix(np.append(END, token[:-1]) * np.uint64(3) + token)
    spare = spare_bits(parts)
    key, place = np.unique(np.concatenate([token | WORD, pair >> spare << spare]), return_inverse=True)
    return key, place[: len(token)], place[len(token) :], row


def probe(key: np.ndarray, level: int | np.ndarray, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of a filter that an n-gram at a level belongs to, and its :data:`PROBES` bits there."""
    with np.errstate(over="ignore"):
        hashed = mix(key + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    bits = np.zeros(len(key), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << (hashed >> np.uint64(6 * i) & np.uint64(63))
    return ((hashed >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)).astype(np.int64), bits


def build_filter(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A Bloom filter of 64-bit words with every n-gram at each level up to that of its count."""
    level = np.searchsorted(LEVELS, count, "right") - 1
    order = np.argsort(-level, kind="stable")
    key, level = key[order], level[order]
    found = np.zeros(int(level.sum()) * BITS_PER_ITEM // 64 + 1, np.uint64)
    for k in range(1, int(level.max(initial=0)) + 1):
        word, bits = probe(key[: np.searchsorted(-level, -k, "right")], k, len(found))
        np.bitwise_or.at(found, word, bits)
    return found


def levels_of(found: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The level of each n-gram's count: how many levels in a row the filter holds."""
    level, open_ = np.zeros(len(key), np.uint8), np.arange(len(key))
    while len(open_):
        word, bits = probe(key[open_], level[open_] + np.uint64(1), len(found))
        open_ = open_[found[word] & bits == bits]
        level[open_] += 1
        open_ = open_[level[open_] < len(LEVELS) - 1]
    return level


def pack(documents: DataFrame) -> DataFrame:
    """Whole texts in compressed chunks, so that both passes over them see the same ones."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for seq, (rows, data, offsets) in enumerate(text_slices(batches, max_bytes=CHUNK_BYTES)):
            docs, held = (pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c)) for c in (0, 2))
            columns = [pa.array([first + seq]), docs, held, pa.array([offsets.tobytes()]), pa.array([zstandard.compress(data.tobytes(), 3)])]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "docs", "held_out", "offsets", "body"])

    return documents.mapInArrow(run, f"chunk long, docs array<{kind}>, held_out array<boolean>, offsets binary, body binary")


def unpack(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a chunk's texts and where each one starts."""
    body = zstandard.decompress(row.column("body")[0].as_py())
    return np.frombuffer(body, np.uint8), np.frombuffer(row.column("offsets")[0].as_py(), np.int64)


def learn(packed: DataFrame, parts: int) -> DataFrame:
    """Count the n-grams of the training texts, and build every part of the filter.

    Returns a row for each ``part`` and ``chunk`` with the exact ``counts`` of the chunk's words there, in the order
    of their keys. One row of each part also holds its ``filter``, and how many ``distinct`` words and
    tokens in ``total`` it counted; these columns and ``parts`` are the model.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = batch.slice(i, 1)
                key, token, pair, row = ngrams(*unpack(chunk), parts)
                seen = ~chunk.column("held_out").flatten().to_numpy(zero_copy_only=False)[row]
                count = np.bincount(np.concatenate([token[seen], pair[seen]]), minlength=len(key))
                yield send(part_of(key, parts), parts, chunk.column("chunk")[0].as_py(), [key, count.astype(np.uint32)])

    def build(rows: pa.Table) -> pa.Table:
        chunks, size, (asked, n) = gather(rows, ["u8", "u4"])
        key, place = np.unique(asked, return_inverse=True)
        count = np.bincount(place, n).astype(np.int64)
        seen, word = count > 0, key & WORD == WORD
        squeeze = zstandard.ZstdCompressor(1).compress
        counts = [squeeze(count[one[word[one]]].tobytes()) for one in np.split(place, np.cumsum(size)[:-1])]
        found, others = build_filter(key[seen] >> spare_bits(parts), count[seen]).tobytes(), len(chunks) - 1
        return pa.table({
            "part": rows.column("shard"), "chunk": chunks, "counts": pa.array(counts, pa.binary()), "filter": pa.array([found] + [None] * others, pa.binary()),
            "distinct": pa.array([(seen & word).sum()] + [None] * others, pa.int64()), "total": pa.array([count[word].sum()] + [None] * others, pa.int64()),
        })

    asked = packed.drop("docs").mapInArrow(ask, "shard int, chunk long, c0 binary, c1 binary")
    learned = asked.groupBy("shard").applyInArrow(build, "part int, chunk long, counts binary, filter binary, distinct long, total long")
    return learned.withColumn("parts", F.lit(parts))


def look_up(packed: DataFrame, model: DataFrame, parts: int) -> DataFrame:
    """What the filter holds of each chunk's n-grams: a row for each ``chunk`` and ``part`` with their ``levels``, in the order of their keys."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = batch.slice(i, 1)
                key = ngrams(*unpack(chunk), parts)[0]
                yield send(part_of(key, parts), parts, chunk.column("chunk")[0].as_py(), [key >> spare_bits(parts)])

    def answer(rows: pa.Table, stored: pa.Table) -> pa.Table:
        levels = []
        if len(rows):
            _, size, (asked,) = gather(rows, ["u8"])
            # A part without training texts has no filter.
            found = np.frombuffer(stored.column("filter")[0].as_py(), np.uint64) if len(stored) else np.zeros(1, np.uint64)
            squeeze = zstandard.ZstdCompressor(1).compress
            levels = [squeeze(one.tobytes()) for one in np.split(levels_of(found, asked), np.cumsum(size)[:-1])]
        return pa.table({"chunk": rows.column("chunk"), "part": rows.column("shard"), "levels": pa.array(levels, pa.binary())})

    asked = packed.select("chunk", "offsets", "body").mapInArrow(ask, "shard int, chunk long, c0 binary")
    filters = model.select("part", "filter")
    return asked.groupBy("shard").cogroup(filters.groupBy("part")).applyInArrow(answer, "chunk long, part int, levels binary")


def add_up(packed: DataFrame, answers: DataFrame, parts: int, scale: float) -> DataFrame:
    """Sums over each text's tokens, from the ``levels`` of its chunk's n-grams and, if there are any, its words' exact ``counts``."""
    kind = packed.schema["docs"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(len(batch)):
                chunk = batch.slice(i, 1)
                docs, held = chunk.column("docs").flatten(), chunk.column("held_out").flatten()
                key, token, pair, row = ngrams(*unpack(chunk), parts)
                found = sorted(chunk.column("answers")[0].as_py(), key=lambda a: a["part"])
                joined = lambda name: b"".join(expand(a[name]) for a in found if a[name] is not None)
                count = VALUES[np.frombuffer(joined("levels"), np.uint8)]
                exact, counts = np.zeros(len(key), np.int64), joined("counts")
                if counts:
                    exact[key & WORD == WORD] = np.frombuffer(counts, np.int64)
                own = (count[token] + 0.1) / scale
                # The last token of all is an end, which also stands before the first.
                history = count[np.roll(token, 1)]
                both = np.minimum(count[pair], history)
                score = np.log10((both + OWN_WEIGHT * own) / (history + OWN_WEIGHT))
                base = np.log10((exact[token] + 0.1) / scale)
                sums = [per_row(row, len(docs), w) for w in (None, exact[token] > 0, base, score)]
                columns = [pa.array(x.astype(t)) for x, t in zip(sums, (np.int64, np.int64, float, float))]
                yield pa.RecordBatch.from_arrays([docs, held, *columns], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    by_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "levels", "counts")).alias("answers"))
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return packed.join(by_chunk, "chunk").mapInArrow(run, schema)


def totals(model: DataFrame) -> tuple[int, int, float]:
    """The number of parts, the tokens learned from, and what add-0.1 word counts are divided by."""
    parts, tokens, distinct = model.agg(F.max("parts"), F.sum("total"), F.sum("distinct")).first()
    return parts or 1, tokens or 0, (tokens or 0) + 0.1 * ((distinct or 0) + 1)


def read_texts(documents: DataFrame, held_out: Column, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))


def train(documents: DataFrame, held_out: Column, folder: str, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store a model of all texts that aren't ``held_out`` in ``folder``; returns it, the texts in chunks, and their words' exact counts."""
    narrow = read_texts(documents, held_out, doc_id, text)
    parts = (narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    packed = write_table(pack(narrow), f"{folder}/chunks")
    learned = write_table(learn(packed, parts), f"{folder}/model")
    return learned.where("filter IS NOT NULL").drop("chunk", "counts"), packed, learned.select("chunk", "part", "counts")


def score_with(model: DataFrame, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and the log10 probability ``score`` of every whole text under a model from :func:`train`. NULL counts as empty."""
    parts, _, scale = totals(model)
    packed = write_table(pack(read_texts(documents, F.lit(True), doc_id, text)), f"{work_dir(documents.sparkSession, 'ngrams')}/chunks")
    answers = look_up(packed, model, parts).withColumn("counts", F.lit(None).cast("binary"))
    return add_up(packed, answers, parts, scale).select("doc_id", "n_tokens", "score")


def score_texts(documents: DataFrame, folds: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model, and under exact add-0.1 word counts.

    Documents with crc32(doc_id as text) mod ``folds`` = 0 are ``held_out``; the model learns
    from all others. Returns a row for each row of ``documents``: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``. A NULL or empty text is one end token; a NULL
    ``doc_id`` isn't held out.
    """
    folder = work_dir(documents.sparkSession, "ngrams")
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
    model, packed, counts = train(documents, held_out, folder, doc_id, text)
    parts, train_tokens, scale = totals(model)
    levels = write_table(look_up(packed, model, parts), f"{folder}/levels")
    scored = add_up(packed, levels.unionByName(counts, allowMissingColumns=True), parts, scale)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
