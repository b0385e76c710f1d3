"""Finding benchmark passages in a corpus, with a bounded number of typing errors.

The q-gram lemma: a passage of m characters that occurs with at most k edits
shares at least m + 1 - q(k + 1) of its q-grams with the text, and these lie on
at most k + 1 neighbouring diagonals (place in the text minus place in the
passage). Shared q-grams are counted in overlapping bands of diagonals, and
only the bands that reach the bound are aligned. Q-grams that a passage repeats many times
count as shared wherever it might lie, and fewer edits are allowed. Passages with no others, and short ones, are searched for as they are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.text import joined_words, text_slices

Q = 9
# A passage's q-grams that it holds more often than this aren't looked up, as long dotted lines would match everywhere.
REPEATS = 8
# Benchmark text sent to the tasks at a time; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 8 << 20


def lower_accents(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with U+00C0 to U+00DE in lower case; the multiplication sign among them stays."""
    upper = np.zeros(len(data), np.uint8)
    upper[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + upper * np.uint8(0x20)


def grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit value of each run of :data:`Q` (nine) bytes: eight read as one integer, and the last."""
    n = max(len(text) - Q + 1, 0)
    eight = np.ndarray(n, "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    return eight + text[Q - 1 :].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) if n else eight


def exact_search(texts: list[np.ndarray], items: np.ndarray) -> ahocorasick.Automaton | None:
    """Finds the given passages as whole words, all in one go through a text."""
    if not len(items):
        return None
    found: dict[str, list[int]] = {}
    for item in items.tolist():
        found.setdefault(f" {texts[item].tobytes().decode('latin-1')} ", []).append(item)
    automaton = ahocorasick.Automaton()
    for words, same in found.items():
        automaton.add_word(words, (len(words) - 2, same))
    automaton.make_automaton()
    return automaton


class Passages:
    """The q-grams of a block of benchmark passages, with the number of edits allowed for each."""

    def __init__(self, texts: list[str], edit_share: float, min_chars: int):
        raw = [t.encode() for t in texts]
        data, offsets = lower_accents(np.frombuffer(b"".join(raw), np.uint8)), np.cumsum([0, *map(len, raw)])
        joined, start, end, row = joined_words(data, offsets)
        bounds = np.searchsorted(row, np.arange(len(raw) + 1))
        self.texts = [joined[start[a] : end[b - 1]] if b > a else joined[:0] for a, b in zip(bounds, bounds[1:])]
        self.size = np.array([len(t) for t in self.texts], np.int64)
        each = [grams(text) for text in self.texts]
        n = np.array([len(x) for x in each])
        gram = np.concatenate(each)
        item, place = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        order = np.lexsort((item, gram))
        gram, item, place = gram[order], item[order], place[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (item[1:] != item[:-1]))[: len(gram)]
        often = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] > REPEATS if len(gram) else new
        repeated = np.bincount(item[often], minlength=len(n))
        # As many edits as leave a q-gram to be found.
        self.edits = np.maximum(np.minimum((self.size * edit_share).astype(np.int64), (self.size - repeated) // Q - 1), 0)
        self.bound = self.size + 1 - repeated - Q * (self.edits + 1)
        exact = np.flatnonzero((self.size > 0) & ((self.size < min_chars) | (self.bound < 1)))
        self.exact = exact_search(self.texts, exact)
        looked_up = ~often & ~np.isin(item, exact)
        gram, self.items, self.places = gram[looked_up], item[looked_up], place[looked_up]
        self.grams, self.first, self.count = np.unique(gram, return_index=True, return_counts=True)
        # A bit for the high 20 bits of each q-gram's hash turns most of a text away before the search.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.grams >> np.uint64(44)] = True

    def hits(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in the text, passages and places there of all shared q-grams."""
        gram = grams(joined) if len(self.grams) else np.zeros(0, np.uint64)
        place = np.flatnonzero(self.likely[gram >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.grams, gram[place]), max(len(self.grams) - 1, 0))
        known = self.grams[slot] == gram[place] if len(place) else np.zeros(0, bool)
        place, slot = place[known], slot[known]
        n = self.count[slot]
        each = np.repeat(self.first[slot], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(place, n), self.items[each], self.places[each]


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a piece of the text, over diagonals low to high, and where it ends."""
    width = high - low + 1
    padded = np.zeros(len(passage) + width + max(0, -low), np.int16) - 1
    from_, to = max(low, 0), min(len(text), high + len(passage))
    padded[max(0, -low) : max(0, -low) + to - from_] = text[from_:to]
    step, cost = np.arange(width), np.zeros(width, np.int64)
    for i, letter in enumerate(passage):
        new = cost + (padded[i : i + width] != letter)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - step) + step
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(passage)


def search(passages: Passages, joined: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Row, passage, end in the row's text and edits of the best occurrence of each passage in each row."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    if passages.exact is not None:
        # With a space before the text, a match ends at the same place as the passage's last letter, counted from 1.
        for end, (size, items) in passages.exact.iter(" " + joined.tobytes().decode("latin-1")):
            r = int(np.searchsorted(ends, end - 1 - size, "right")) - 1
            if end - 1 < ends[r + 1]:
                for i in items:
                    best.setdefault((r, i), (0, end - 1 - int(ends[r])))
    place, item, at = passages.hits(joined)
    row = np.searchsorted(ends, place, "right") - 1
    inside = place + Q <= ends[row + 1]
    place, item, at, row = place[inside], item[inside], at[inside], row[inside]
    step = passages.edits[item] + 1
    # Counted from a passage's length before the row's start, so no diagonal is negative.
    band = (place - ends[row] - at + passages.size[item]) // step + 1
    # A band is two steps wide, so each hit lies in the band that starts at its step and in the one before.
    keys = np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate([band, band - 1]), np.tile(at, 2)])
    keys = keys[:, np.lexsort(keys[::-1])]
    # A q-gram of the passage counts once in a band, however often the text repeats it.
    keys = keys[:, np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))[: keys.shape[1]]]
    new = np.flatnonzero(np.append(True, (keys[:3, 1:] != keys[:3, :-1]).any(0))[: keys.shape[1]])
    count = np.diff(np.append(new, keys.shape[1]))
    for row_, item_, b in keys[:3, new[count >= passages.bound[keys[1, new]]]].T.tolist():
        step_ = int(passages.edits[item_]) + 1
        low = (b - 1) * step_ - int(passages.size[item_])
        edits, end = align(passages.texts[item_], joined[ends[row_] : ends[row_ + 1]], low, low + 2 * step_ - 1)
        if edits < step_:
            best[row_, item_] = min(best.get((row_, item_), (edits, end)), (edits, end))
    return [(r, i, end, edits) for (r, i), (edits, end) in best.items()]


def find_passages(
    documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.07, min_chars: int = 40,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Each document and benchmark passage found in it: ``doc_id``, ``item_id``, ``end_word``, ``edits``.

    Texts are compared in lower case (A-Z and À-Þ) with one space between words, over
    their whole length; ``edit_share`` of a passage's characters may be added,
    lost or changed. The best occurrence of each passage is returned:
    ``end_word`` is the word of the document (from 0) in which it ends. Clean
    documents, NULL and empty texts have no row; a repeated document has a row each time.
    Passages of under ``min_chars`` bytes, and those that repeat a few signs
    all along, count only where they occur as they are, in whole words. The benchmark goes to the tasks in blocks of bounded size.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    items = items.where(F.length("text") > 0).distinct()
    kinds = documents.schema[doc_id].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def search_block(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = documents.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, texts = sent.value
            if not ids:
                return
            passages = Passages(texts, edit_share, min_chars)
            id_column = pa.array(ids)
            for rows, data, offsets in text_slices(batches):
                joined, start, _, row = joined_words(lower_accents(data), offsets)
                if not len(joined):
                    continue
                first_word = np.searchsorted(row, np.arange(len(rows) + 1))
                ends = np.append(start, len(joined))[first_word]
                found = search(passages, joined, ends)
                if found:
                    r, i, end, edits = np.array(found).T
                    end_word = np.searchsorted(start, ends[r] + end - 1, "right") - 1 - first_word[r]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(r)), id_column.take(pa.array(i)), pa.array(end_word), pa.array(edits)],
                        ["doc_id", "item_id", "end_word", "edits"],
                    )

        return narrow.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, end_word long, edits long")

    return functools.reduce(DataFrame.union, map(search_block, range(blocks)))
