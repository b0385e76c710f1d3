"""Removing long passages that occurred before, anywhere in the corpus, byte by byte.

A window is a run of ``length`` bytes. Each is named by its anchor: the gram of
:data:`GRAM` bytes in it whose hash is smallest. Equal windows have equal
anchors at equal places, so neighbouring windows with one anchor form a segment,
and only segments whose anchors occur twice can hold a repeat. Of segments with one text the
first settles the others. Where texts around an anchor differ, they are dealt out by anchor, and
each part sorts all their suffixes: windows are equal where neighbours have ``length`` bytes in common.
Texts travel in compressed chunks, hashes in one array for each chunk and shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.bpe import binary_column
from freightlens.llm.suffixes import Grower, SuffixSorter, scratch
from freightlens.llm.text import mix, prefix_hash, rows_of, runs, span_hash, text_slices
from freightlens.session import work_dir
from freightlens.sources.tables import write_table

GRAM = 24
CHUNKS_PER_SHARD = 16
# Text whose suffixes a task sorts, about 20 times as much memory; one anchor's texts stay together and may be more.
PART_BYTES = 4 << 20
_PLACE_BITS = np.uint64(34)


def segments(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor of every segment."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    place = np.arange(len(data) - GRAM + 1)
    # The high bits of the hash decide, then the place: the leftmost of equal grams.
    least = span_hash(prefix, place, place + GRAM) >> _PLACE_BITS << _PLACE_BITS | place.astype(np.uint64)
    span, wanted = 1, length - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchor = (least & np.uint64((1 << 34) - 1)).astype(np.int64)
    row_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    inside = np.arange(n) + length <= row_end
    new = np.flatnonzero(inside & np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append((anchor[1:] != anchor[:-1]) | ~inside[1:], True))
    return new, last, anchor[new]


def send(shard: np.ndarray, shards: int, chunk: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each shard: the chunk, and its part of every column as compressed differences of neighbours."""
    squeeze = zstandard.ZstdCompressor(1).compress
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    full = np.flatnonzero(np.diff(bounds))
    parts = [pa.array([squeeze(np.diff(c[order[bounds[s] : bounds[s + 1]]], prepend=c.dtype.type(0)).tobytes()) for s in full], pa.binary()) for c in columns]
    names = ["shard", "chunk", *(f"c{i}" for i in range(len(columns)))]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.full(len(full), chunk)), *parts], names)


def gather(rows: pa.Table, kinds: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """What :func:`send` cut up, of one shard: chunks, the number of items of each, and the joined columns."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = [
        [np.cumsum(np.frombuffer(expand(x), kind), dtype=kind) for x in rows.column(f"c{i}").to_pylist()] for i, kind in enumerate(kinds)
    ]
    columns = [np.concatenate(x) for x in parts]
    size = np.array([len(x) for x in parts[0]], np.int64)
    return rows.column("chunk").to_numpy(), size, columns


def whole_characters_of(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Marks of removed bytes, spread to all bytes of each UTF-8 character that loses one."""
    start = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, start), np.diff(np.append(start, len(data)))) if len(data) else gone


def remove_repeats(
    documents: DataFrame, length: int = 100, carry: tuple[str, ...] = (), whole_characters: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one; strings
    are judged on the input and never cross documents. Returns a row for each row of
    ``documents``: ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). NULL and empty texts
    keep nothing and lose nothing. ``doc_id`` is an integer; of rows with an equal one, or a
    NULL, which sorts first, one counts as earlier. Columns named in ``carry`` come along
    in a struct ``carried``. With ``whole_characters``, a character that loses a byte goes as a whole, so ``kept`` stays UTF-8.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeats")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for seq, (rows, data, offsets) in enumerate(text_slices(batches)):
            docs, carried = (pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c)) for c in (0, 2))
            columns = [pa.array([first + seq]), docs, carried, pa.array([offsets.tobytes()]), pa.array([zstandard.compress(data.tobytes(), 6)])]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "docs", "carried", "offsets", "body"])

    def unpack(row: pa.RecordBatch) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        value = lambda name: row.column(name)[0].as_py()
        docs = row.column("docs").flatten().fill_null(-(1 << 63)).to_numpy()
        body = np.frombuffer(zstandard.decompress(value("body")), np.uint8)
        return value("chunk"), docs, np.frombuffer(value("offsets"), np.int64), body

    extra = F.struct(*carry) if carry else F.lit(True)
    narrow = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), extra.alias("carried"))
    kind = narrow.schema["carried"].dataType.simpleString()
    packed_schema = f"chunk long, docs array<long>, carried array<{kind}>, offsets binary, body binary"
    packed = write_table(narrow.mapInArrow(pack, packed_schema), f"{folder}/chunks")
    shards = packed.count() // CHUNKS_PER_SHARD + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk, docs, offsets, data = unpack(batch.slice(i, 1))
                prefix = prefix_hash(data)
                first, last, anchor = segments(data, offsets, prefix, length)
                gram = span_hash(prefix, anchor, anchor + GRAM)
                # The place of the anchor belongs to the content: the same text around another gram is another segment.
                content = mix(span_hash(prefix, first, last + length) + (anchor - first).astype(np.uint64))
                shard = (gram >> np.uint64(32)).astype(np.int64) % shards
                yield send(shard, shards, chunk, [gram.astype(np.uint32), content, docs[rows_of(first, offsets)], first.astype(np.uint32)])

    def judge(rows: pa.Table) -> pa.Table:
        """For each segment: 0 no repeat, 1 to be compared window by window, 2 repeated as a whole."""
        chunks, size, (gram, content, doc, place) = gather(rows, ["u4", "u8", "i8", "u4"])
        order = np.lexsort((place, np.repeat(chunks, size), doc, content, gram))
        new_gram = np.append(True, gram[order][1:] != gram[order][:-1])
        new_content = new_gram | np.append(True, content[order][1:] != content[order][:-1])
        group = np.cumsum(new_gram) - 1
        several = np.bincount(group, new_content)[group] > 1
        state = np.zeros(len(gram), np.uint8)
        state[order] = np.where(new_content, several, 2)
        ends = np.cumsum(size)
        return pa.table({"chunk": chunks, "shard": rows.column("shard"), "states": binary_column(state, np.append(0, ends))})

    sent = packed.drop("carried").mapInArrow(anchors, "shard int, chunk long, c0 binary, c1 binary, c2 binary, c3 binary")
    states = sent.groupBy("shard").applyInArrow(judge, "chunk long, shard int, states binary")
    by_chunk = states.groupBy("chunk").agg(F.collect_list(F.struct("shard", "states")).alias("states"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marks of repeated segments (without an anchor), and the texts of those that are still to be compared."""
        names = ["chunk", "anchor", "doc", "place", "body"]
        for batch in batches:
            for i in range(len(batch)):
                chunk, docs, offsets, data = unpack(batch.slice(i, 1))
                prefix = prefix_hash(data)
                first, last, anchor = segments(data, offsets, prefix, length)
                gram = span_hash(prefix, anchor, anchor + GRAM)
                shard = (gram >> np.uint64(32)).astype(np.int64) % shards
                state = np.zeros(len(first), np.uint8)
                found = sorted(batch.column("states")[i].as_py() or [], key=lambda s: s["shard"])
                state[np.argsort(shard, kind="stable")] = np.frombuffer(b"".join(s["states"] for s in found), np.uint8)
                whole, open_ = state == 2, np.flatnonzero(state == 1)
                marks = np.stack([first[whole], last[whole] + length], axis=1).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), *(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([marks.tobytes()])], names)
                first, size = first[open_], last[open_] + length - first[open_]
                ends = np.append(0, np.cumsum(size))
                body = binary_column(data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)], ends)
                columns = np.full(len(open_), chunk), gram[open_].view(np.int64), docs[rows_of(first, offsets)], first
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), body], names)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marks of the windows that occur earlier, among all texts of a part."""
        sorter, fields = SuffixSorter(length), [Grower(np.int64) for _ in range(4)]
        for rows, data, offsets in text_slices(batches, "body"):
            starts = sorter.size + np.arange(len(rows)) + offsets[:-1]
            for field, values in zip(fields, (starts, *(rows.column(c).to_numpy() for c in ("doc", "chunk", "place")))):
                field.add(values)
            sorter.add(data, offsets[1:])
        starts, doc, chunk, place = (field.array() for field in fields)
        again = scratch(sorter.size, bool)
        for suffix, common in sorter.buckets():
            same = common >= length
            equal = np.flatnonzero(same | np.append(same[1:], False))
            suffix, group = suffix[equal], np.cumsum(~same[equal])
            text = np.searchsorted(starts, suffix, "right") - 1
            order = np.lexsort((place[text] + suffix - starts[text], chunk[text], doc[text], group))
            again[suffix[order[1:][group[order][1:] == group[order][:-1]]]] = True
        first, end = runs(again, np.zeros(1, np.int64))
        text = np.searchsorted(starts, first, "right") - 1
        order = np.argsort(chunk[text], kind="stable")
        move, text = (place[text] - starts[text])[order], text[order]
        marks = np.stack([first[order] + move, end[order] - 1 + length + move], axis=1).astype(np.uint32)
        chunks, begin = np.unique(chunk[text], return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(chunks), binary_column(marks, np.append(begin, len(marks)) * 8)], ["chunk", "marks"])

    compared = packed.drop("carried").join(by_chunk, "chunk", "left").mapInArrow(compare, "chunk long, anchor long, doc long, place long, body binary")
    compared = write_table(compared, f"{folder}/compared")
    marks = compared.where("anchor IS NULL").select("chunk", F.col("body").alias("marks"))
    texts = compared.where("anchor IS NOT NULL")
    parts = (texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // PART_BYTES + 1
    marks = marks.union(texts.repartition(parts, "anchor").mapInArrow(later, "chunk long, marks binary"))
    marks = marks.groupBy("chunk").agg(F.collect_list("marks").alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                _, _, offsets, data = unpack(row)
                spans = np.frombuffer(b"".join(batch.column("marks")[i].as_py() or []), np.uint32).reshape(-1, 2)
                depth = np.bincount(spans[:, 0], minlength=len(data) + 1) - np.bincount(spans[:, 1], minlength=len(data) + 1)
                gone = np.cumsum(depth)[: len(data)] > 0
                if whole_characters:
                    gone = whole_characters_of(gone, data)
                removed = np.append(0, np.cumsum(gone))[offsets]
                start, _ = runs(gone, offsets)
                size, n = np.diff(offsets), len(offsets) - 1
                columns = [pa.array(x.astype(np.int64)) for x in (size, np.diff(removed), np.bincount(rows_of(start, offsets), minlength=n))]
                kept = binary_column(data[~gone], offsets - removed)
                yield pa.RecordBatch.from_arrays([row.column("docs").flatten(), kept, *columns, row.column("carried").flatten()], names)

    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "carried"]
    schema = f"doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, carried {kind}"
    out = packed.join(marks, "chunk", "left").mapInArrow(cut, schema)
    return out if carry else out.drop("carried")
