"""Encoding texts to byte-pair-encoding ids and back, with one model call for each distinct word.

Texts are split at ASCII white space, which the tokenizer drops, and between
an ASCII letter and an ASCII sign; no piece crosses either. Every Python worker
keeps a table of the distinct words that its partitions hold; each is encoded
once, and the ids are joined back by the position of its occurrences. Pieces
come back through a join of ids with the vocabulary.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm.text import LOWER, SPACE, text_slices, word_hashes

VOCABULARY_FILE = "word_bpe_49k.json"
# Places of a word table, and the words it holds before it starts afresh. This bounds its memory to about 50 MB.
TABLE_PLACES = 1 << 21
TABLE_WORDS = 1 << 20

# Byte-level BPE writes printable bytes as themselves and the others as the characters from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}

# Classes of bytes: 0 white space, 1 ASCII letters, 2 ASCII signs but the apostrophe, 3 all others.
CLASS = np.full(256, 3, np.uint8)
CLASS[SPACE] = 0
CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
CLASS[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer definition as JSON text, to be sent to the tasks. The default folder is TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case (A-Z), and where its words start and end.

    A text that may hold a special token, such as ``<|endoftext|>``, keeps its
    case and is split at white space only, as these are looked for first.
    """
    kind = CLASS[data]
    if b"<|" in data.tobytes():
        kind[kind > 0] = 3
    else:
        data = LOWER[data]
    change = np.ones(len(data) + 1, bool)
    if len(data):
        before, after = kind[:-1], kind[1:]
        change[1:-1] = (before != after) & ((before == 0) | (after == 0) | (before + after == 3) & (before * after == 2))
    change[offsets] = True
    edge = np.flatnonzero(change)
    start, end = edge[:-1], edge[1:]
    ink = kind[start] > 0
    return data, start[ink], end[ink]


class WordTable:
    """Distinct words and their ids, filled as words are met: an open hash table of arrays."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(TABLE_PLACES, np.uint64)
        self.slots = np.zeros(TABLE_PLACES, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        place, open_ = (hashes & np.uint64(TABLE_PLACES - 1)).astype(np.int64), np.arange(len(hashes))
        while len(open_):
            key = self.keys[place]
            hit = key == hashes[open_]
            out[open_[hit]] = self.slots[place[hit]]
            more = ~hit & (key != 0)
            place, open_ = (place[more] + 1) % TABLE_PLACES, open_[more]
        return out

    def piece_ids(self, word: str) -> list[int]:
        if word.isalpha() and unicodedata.is_normalized("NFC", word) and word == word.lower():
            # One run of letters that normalization leaves alone goes straight to the merges.
            return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def add(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new, distinct words."""
        found = [self.piece_ids(t) for t in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        used, new, slot = int(self.ends[self.size]), int(sizes.sum()), self.size + np.arange(len(found))
        while used + new > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.size + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used : used + new] = np.fromiter((i for ids in found for i in ids), np.uint32, new)
        self.ends[slot + 1] = used + np.cumsum(sizes)
        self.size += len(found)
        place = (hashes & np.uint64(TABLE_PLACES - 1)).astype(np.int64)
        while len(hashes):
            free = self.keys[place] == 0
            self.keys[place[free]] = hashes[free]
            # Of several words that want one place, one has it and the others go on.
            mine = self.keys[place] == hashes
            self.slots[place[mine]] = slot[mine]
            hashes, slot, place = hashes[~mine], slot[~mine], (place[~mine] + 1) % TABLE_PLACES

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the offsets of each text's ids."""
        data, start, end = split_words(data, offsets)
        hashes = np.maximum(word_hashes(data, start, end), np.uint64(1))
        if self.size + len(hashes) > TABLE_WORDS and self.size:
            self.clear()
        slot = self.find(hashes)
        if (slot < 0).any():
            new = np.flatnonzero(slot < 0)
            distinct, first = np.unique(hashes[new], return_index=True)
            raw, first = data.tobytes(), new[first]
            self.add(distinct, [raw[s:e].decode("utf-8", "replace") for s, e in zip(start[first].tolist(), end[first].tolist())])
            slot[new] = self.find(hashes[new])
        size = (self.ends[slot + 1] - self.ends[slot]).astype(np.int64)
        stop = np.cumsum(size)
        ids = self.ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.ends[slot] - stop + size, size)]
        words_before = np.searchsorted(start, offsets)
        return ids, np.concatenate([[0], stop])[words_before]


@functools.lru_cache(maxsize=1)
def word_table(definition: str) -> WordTable:
    """This Python worker's table, kept from one partition to the next."""
    return WordTable(definition)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over one array and the byte offsets of its rows."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of every whole text: columns ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``tokenizer`` is the definition from :func:`read_tokenizer`. A NULL or
    empty text, or one of white space alone, has no ids. Repeated rows are
    encoded each. Other columns are left out.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition.value)
        for rows, data, offsets in text_slices(batches):
            ids, ends = table.encode(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0), binary_column(ids, ends * 4)], ["doc_id", "ids"])

    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The text of every row of ``ids``: columns ``doc_id``, ``ids`` and ``text``.

    Each id is joined with its piece of the vocabulary and the pieces with a
    space, as the tokenizer does, special tokens included. No ids give an empty text.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    vocabulary = load_tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    # The tasks need the pieces alone; they are as many as the vocabulary has, whatever the corpus.
    sent = encoded.sparkSession.sparkContext.broadcast(sorted(vocabulary, key=vocabulary.get))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(sent.value, pa.string())
        for rows, data, offsets in text_slices(batches, "ids"):
            ends = pa.array(offsets // 4, pa.int32())
            found = pa.ListArray.from_arrays(ends, pieces.take(pa.array(data.view("<u4"))))
            text = pc.binary_join(found, " ")
            yield pa.RecordBatch.from_arrays([*rows.select(["doc_id", "ids"]).columns, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")
