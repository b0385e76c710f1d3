"""Near-duplicate texts by SimHash: 64-bit fingerprints, linked when few of their bits differ.

Links come from a join of the fingerprints' binary trie with itself (see
:func:`linked_fingerprints`), which finds every pair within the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.components import connected_components, spread_join
from freightlens.llm.text import joined_words, text_slices
from freightlens.session import work_dir
from freightlens.sources.tables import write_table

SEED = 42
# Fingerprints that one subtree of the trie should hold on average: few while that gives every core work, then more.
SUBTREE, LARGE_SUBTREE, FEW_LEVELS = 1 << 14, 1 << 20, 5
# A pair of subtrees with more fingerprints than this is cut LEVELS further down.
CROWDED, LEVELS = 1 << 21, 4
# Pairs of nodes visited at a time.
FRONTIER = 1 << 19


def fingerprints(documents: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """SimHash of every whole text: columns ``doc_id`` and ``fingerprint`` (a signed 64-bit integer).

    A bit is 1 if it is set in over half of the XXH64 hashes of the shingles:
    runs of ``shingle`` words in lower case (A-Z), joined by a space, repeats
    included. Fewer words make one shingle; no word (or NULL) gives zero.
    """
    kind = documents.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            joined, start, end, row = joined_words(data, offsets)
            n = np.bincount(row, minlength=len(rows))
            before = np.cumsum(n) - n
            count = np.where(n, np.maximum(n - shingle + 1, 1), 0)
            doc = np.repeat(np.arange(len(rows)), count)
            first = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + before[doc]
            last = np.minimum(first + shingle, before[doc] + n[doc]) - 1
            raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
            hashes = [digest(raw[s:e], SEED) for s, e in zip(start[first].tolist(), end[last].tolist())]
            value = np.zeros(len(rows), np.uint64)
            if hashes:
                bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                filled = np.flatnonzero(count)
                ones = np.add.reduceat(bits, (np.cumsum(count) - count)[filled], axis=0, dtype=np.int32)
                majority = np.packbits(2 * ones > count[filled, None], axis=1, bitorder="little")
                value[filled] = np.ascontiguousarray(majority).view("<u8")[:, 0]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(value.view(np.int64))], ["doc_id", "fingerprint"])

    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def spanning(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer edges that connect the same nodes: from each node to the smallest one of its component."""
    nodes, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    a, b = place[: len(i)], place[len(i) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    far = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[far], nodes[label[far]]


def trie_join(a: np.ndarray, b: np.ndarray, top: int, differ: int, most: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in a, in b) of the fingerprints that differ in at most ``most`` bits.

    ``a`` and ``b`` are sorted and distinct; each is the subtree below one
    prefix, and the two prefixes, down to bit ``top``, differ in ``differ``
    bits. A pair of nodes is a pair of ranges. Pairs go down one bit at a time,
    add up the bits in which they differ, and end where these exceed ``most``.
    """
    todo = [(top, np.array([[0, len(a), 0, len(b), differ]]))]
    while todo:
        bit, nodes = todo.pop()
        if len(nodes) > FRONTIER:
            todo += [(bit, half) for half in np.array_split(nodes, 2)]
            continue
        a0, a1, b0, b1, d = nodes.T
        size = (a1 - a0) * (b1 - b0)
        leaf = (size <= 8) | (bit < 0)
        if leaf.any():
            n = size[leaf]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wide = np.repeat((b1 - b0)[leaf], n)
            i, j = np.repeat(a0[leaf], n) + k // wide, np.repeat(b0[leaf], n) + k % wide
            near = np.bitwise_count(a[i] ^ b[j]) <= most
            near &= (i < j) | (not same)
            yield i[near], j[near]
        if leaf.all():
            continue
        a0, a1, b0, b1, d = nodes[~leaf].T
        one = np.uint64(1 << bit)
        above = ~np.uint64((1 << bit + 1) - 1)
        am, bm = np.searchsorted(a, a[a0] & above | one), np.searchsorted(b, b[b0] & above | one)
        own = (a0 == b0) & same
        below = [(a0, am, b0, bm, d), (am, a1, bm, b1, d), (a0, am, bm, b1, d + 1), (am, a1, b0, bm, d + 1 + own * (most + 1))]
        nodes = np.concatenate([np.stack(x, axis=1) for x in below])
        nodes = nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (nodes[:, 4] <= most)]
        if len(nodes):
            todo.append((bit - 1, nodes))


def cut_deeper(rows: DataFrame, depth: int, levels: int, most: int) -> DataFrame:
    """Cut pairs of subtrees ``levels`` further down, to ``depth``: a row for each pair of parts within the limit.

    ``mask`` marks the bits in which the prefixes of a pair differ. Both sides of a pair get
    the same ``node``, the smaller prefix, and ``upper`` tells them apart.
    """
    near = [[sum(1 << b for b in bits) for k in range(left + 1) for bits in combinations(range(levels), k)] for left in range(most + 1)]
    choices = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in near])
    below = F.explode(F.element_at(choices, F.lit(most + 1) - F.bit_count("mask")))
    # In a shift by 64 - depth, a depth of 0 would shift by nothing at all.
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    other = prefix.bitwiseXOR(F.col("mask"))
    return (
        rows.select("fingerprint", "mask", below.alias("below"))
        .select("fingerprint", F.shiftleft("mask", levels).bitwiseOR(F.col("below")).alias("mask"))
        .select("fingerprint", "mask", F.least(prefix, other).alias("node"), (prefix > other).alias("upper"), F.lit(depth).alias("depth"))
    )


def subtree_pairs(distinct: DataFrame, most: int) -> DataFrame:
    """The fingerprints of every pair of subtrees whose prefixes differ in at most ``most`` bits.

    A pair is named by ``depth``, ``node`` and ``mask`` (see :func:`cut_deeper`). Where
    fingerprints crowd below one prefix, its pairs are cut deeper until each holds
    :data:`CROWDED` at most.
    """
    folder = work_dir(distinct.sparkSession, "subtrees")
    n = distinct.count()
    depth = max(min(FEW_LEVELS, (n // SUBTREE).bit_length()), (n // LARGE_SUBTREE).bit_length())
    pairs = cut_deeper(distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), depth, depth, most)
    done = None
    while True:
        sizes = pairs.groupBy("node", "mask").agg(F.count("*").alias("size"), (F.min("upper") != F.max("upper")).alias("both"))
        # A pair with one side only has no links, so it isn't followed down.
        crowded = sizes.where(F.col("size") > CROWDED).select("node", "mask", (F.col("both") | (F.col("mask") == 0)).alias("open"))
        crowded = write_table(crowded, f"{folder}/crowded-{depth}")
        if not crowded.head(1):
            return pairs if done is None else done.unionByName(pairs)
        marked = spread_join(pairs, crowded, ["node", "mask"], "fingerprint", "left")
        small = marked.where("open IS NULL").select(*pairs.columns)
        done = small if done is None else done.unionByName(small)
        depth += LEVELS
        pairs = write_table(cut_deeper(marked.where("open"), depth, LEVELS, most), f"{folder}/{depth}")


def linked_fingerprints(distinct: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that connect all pairs differing in at most ``most`` bits.

    ``distinct`` has distinct ``fingerprint`` values. The top levels of their
    trie are cut off. Every pair of subtrees whose prefixes lie within the limit
    is one group (see :func:`subtree_pairs`), joined by :func:`trie_join`; of the
    pairs found, a spanning set is kept, so a dense group gives no more links
    than fingerprints.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        depth, _, mask = (part.as_py() for part in key)
        value = table.column("fingerprint").to_numpy().view(np.uint64)
        upper = table.column("upper").to_numpy()
        a = np.sort(value[~upper])
        b = np.sort(value[upper]) if mask else a
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64),) * 2]
        if len(a) and len(b):
            kept = 0
            for i, j in trie_join(a, b, 63 - depth, mask.bit_count(), most, not mask):
                found.append((a[i], b[j]))
                kept += len(i)
                if kept > 4 * (len(a) + len(b)) + FRONTIER:
                    found = [spanning(*map(np.concatenate, zip(*found)))]
                    kept = len(found[0][0])
        x, y = spanning(*map(np.concatenate, zip(*found)))
        return pa.table({"a": x.view(np.int64), "b": y.view(np.int64)})

    return subtree_pairs(distinct, most).groupBy("depth", "node", "mask").applyInArrow(run, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle: int = 3, most: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Documents link when their fingerprints differ in at most ``most`` bits;
    equal texts have equal fingerprints, and texts without a word link to each
    other. One row comes out for each row that goes in, repeats included. Links
    are sought between distinct fingerprints only, so a large group of copies
    costs no more than one text. ``doc_id`` is an integer; rows where it is NULL keep a NULL
    component unless another document shares their group.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "simhash")
    marked = write_table(fingerprints(documents, shingle, doc_id, text), f"{folder}/fingerprints")
    distinct = write_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), f"{folder}/distinct")
    links = write_table(linked_fingerprints(distinct.select("fingerprint"), most), f"{folder}/links")
    groups = connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "group"})
    joined = write_table(groups.join(distinct, "fingerprint"), f"{folder}/groups")
    smallest = joined.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    linked = spread_join(joined, smallest, ["group"], "fingerprint").select("fingerprint", "component_id")
    reached = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_doc").alias("component_id")
    )
    return spread_join(marked, reached, ["fingerprint"], "doc_id").select("doc_id", "fingerprint", "component_id")
