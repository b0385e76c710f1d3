"""Byte-level BPE with the tiktoken library: whole texts to ids, and ids back to raw bytes.

The library splits a text with a pattern and merges the bytes of every match by
the ranks of a local file. Its pattern engine fails on white space that runs
over hundreds of thousands of characters, so long texts are cut beforehand where the
pattern always ends a match: between a character that is no space and one that is.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.bpe import binary_column
from freightlens.llm.text import text_slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts of more characters are cut, and longer runs of white space are encoded on their own.
LONG_TEXT = 1 << 16


def read_ranks(path: str | None = None) -> tuple[bytes, ...]:
    """The bytes that every id stands for, in order of the ids. The default folder is TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, f)}
    return tuple(pieces[i] for i in range(len(pieces)))


@functools.lru_cache(maxsize=1)
def load_encoding(pieces: tuple[bytes, ...], pattern: str) -> tiktoken.Encoding:
    """This Python worker's encoding, kept from one partition to the next."""
    ranks = {piece: i for i, piece in enumerate(pieces)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str, long_text: int = LONG_TEXT) -> list[int]:
    """The ids of one text, however long it is or its runs of white space are."""
    if len(text) <= long_text:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    # A part ends after a word, so the next one starts with white space.
    part = regex.compile(rf"(?s).{{1,{long_text}}}\p{{White_Space}}*+\P{{White_Space}}*+")
    at = 0
    for run in regex.finditer(rf"\p{{White_Space}}{{{long_text + 1},}}+", text):
        # The pattern takes a run as one match, but leaves its last character to a word that follows.
        end = run.end() - (run.end() < len(text))
        for before in part.finditer(text, at, run.start()):
            ids += encoding.encode_ordinary(before[0])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    for rest in part.finditer(text, at):
        ids += encoding.encode_ordinary(rest[0])
    return ids


def encode(
    documents: DataFrame, ranks: tuple[bytes, ...], pattern: str = SPLIT_PATTERN, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ids of every whole text: columns ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``ranks`` come from :func:`read_ranks`. Names of special tokens are ordinary
    text. A NULL or empty text has no ids. Repeated rows are encoded each, and a NULL
    ``doc_id`` stays. Other columns are left out; an empty table gives no rows.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(sent.value, pattern)
        for rows, _, _ in text_slices(batches):
            found = [encode_text(encoding, t or "") for t in rows.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            ids = np.fromiter(itertools.chain.from_iterable(found), "<u4", int(ends[-1]))
            yield pa.RecordBatch.from_arrays([rows.column(0), binary_column(ids, ends * 4)], ["doc_id", "ids"])

    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks: tuple[bytes, ...]) -> DataFrame:
    """The bytes that every row's ``ids`` stand for: columns ``doc_id``, ``ids`` and ``decoded`` (binary).

    A text's ids give its UTF-8 bytes back; ids cut elsewhere may end within a character. No ids give no bytes.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(sent.value, pa.binary())
        size = np.array([len(p) for p in sent.value])
        for rows, data, offsets in text_slices(batches, "ids"):
            ids = data.view("<u4")
            ends = np.append(0, np.cumsum(size[ids]))[offsets // 4]
            joined = np.frombuffer(b"".join(pieces.take(pa.array(ids)).to_pylist()), np.uint8)
            yield pa.RecordBatch.from_arrays([*rows.select(["doc_id", "ids"]).columns, binary_column(joined, ends)], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
