from __future__ import annotations

import re

import numpy as np
import xxhash

from freightlens.llm import decontaminate, repeats, simhash
from freightlens.llm.components import connected_components
from tests.llm.conftest import prose


def test_near_copies_equal_a_comparison_of_all_pairs(documents, texts, empty):
    value = {}
    for i, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        value[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in value}
    for _ in value:
        group = {i: min(group[j] for j in value if (value[i] ^ value[j]).bit_count() <= 2) for i in value}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (value[i], group[i]) for i in value}
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_join_finds_every_pair():
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 60, dtype=np.uint64)
    near = base ^ np.uint64(1) << random.integers(0, 60, 60, dtype=np.uint64)
    values = np.unique(np.concatenate([base, near, near ^ np.uint64(5)]))
    pairs = {(i, j) for part in simhash.trie_join(values, values, 63, 0, 2, True) for i, j in zip(*map(np.ndarray.tolist, part))}
    assert pairs == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 2}


def smallest_reachable(nodes, linked):
    """Every node's component, by a walk from the smallest nodes."""
    group = {}
    for first in sorted(nodes):
        todo = [] if first in group else [first]
        while todo:
            node = todo.pop()
            if node not in group:
                group[node] = first
                todo += linked(node)
    return group


def test_crowded_subtrees_are_cut_deeper_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 100)
    random = np.random.default_rng(5)
    crowd = (0x2BCDEF0123 << 24) + random.choice(1 << 13, 600, replace=False).astype(np.int64) * 1021
    values = sorted({int(v) - (1 << 63) * (k % 2) for k, v in enumerate([*crowd, *crowd[:50] ^ 6, *random.integers(0, 2**62, 80), 0, 1])})
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    pairs = simhash.subtree_pairs(distinct, 2)
    assert pairs.groupBy("depth", "node", "mask").count().agg({"count": "max"}).first()[0] <= 100
    near = lambda v: [w for w in values if ((v ^ w) % 2**64).bit_count() <= 2]
    expected = smallest_reachable(values, near)
    found = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(distinct)).collect()}
    assert found == {v: c for v, c in expected.items() if len(near(v)) > 1}
    assert len(found) > 100


def test_components_of_a_hub_and_a_path(spark):
    edges = [(500, k) for k in range(501, 1500)] + [(k, k + 1) for k in range(2000, 2040)] + [(1499, 3), (2040, 2040), (7, 7), (3, 500), (500, 3)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    expected = smallest_reachable(nodes, lambda n: [b if a == n else a for a, b in edges if n in (a, b)])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_strings_are_cut_as_by_a_scan_in_order(documents, texts, empty):
    seen, expected = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(raw[p : p + 100])
        spans = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
        expected[i] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), int(gone.sum()), spans, i)
    rows = repeats.remove_repeats(documents, carry=("n_words",)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans, r.carried.n_words) for r in rows} == expected
    assert sum(r.n_removed for r in rows) > 5000
    assert repeats.remove_repeats(empty).count() == 0


def test_benchmark_passages_are_found_despite_typing_errors(spark, documents, empty):
    passage = prose(500, 40)
    typo = passage[:50] + "#" + passage[51:120] + passage[122:]
    leaks = [(1, f"{prose(1, 50)}\n{passage} {prose(2, 9)}"), (2, prose(3, 30) + " " + typo), (3, passage[:60] + prose(4, 90)), (4, None)]
    docs = spark.createDataFrame(leaks, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "shorter")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.edits) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {1: (7, 0), 2: (7, 3)}
    assert decontaminate.find_passages(documents, benchmark).count() == 0
    assert decontaminate.find_passages(empty, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into the piece of the text that is nearest, from a full table."""
    cost = [0] * (len(text) + 1)
    for i, letter in enumerate(passage):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(cost[j] + (letter != other), cost[j + 1] + 1, new[j] + 1))
        cost = new
    return min(cost)


def test_leaks_equal_a_search_of_every_passage(spark):
    dots, passages = "." * 60, {i: prose(900 + i, 12) for i in range(12)}
    passages |= {20: "xy twelve 12", 21: "abc", 22: "." * 200, 23: f"name {dots} date {dots} sign here today", 24: passages[0], 25: prose(950, 3_000)}
    lower = lambda t: " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), t).split())
    texts = [f"{prose(70 + i, 9)} {p[:40]}{p[41 + i % 3:]} {prose(80 + i, 5)}" for i, p in passages.items() if i < 12]
    texts += ["an xy Twelve 12 here", "taxy twelve 12", "abc", "cab abcd", "abc abc", "." * 40_000, "a " + "." * 200 + " b", f"x {passages[23]} y", f"name {dots}. date {dots} sign her today"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, f"so {passages[3]} {passages[25]}", None, "", texts[0]])], "doc_id long, text string")
    found = decontaminate.find_passages(docs.coalesce(1), spark.createDataFrame(list(passages.items()), "item_id long, text string"))
    expected = set()
    for i, text in enumerate([*texts, "", None, "", texts[0]]):
        for k, p in passages.items():
            a, b = lower(p), lower(text or "")
            whole = f" {a} " in f" {b} "
            if whole or (k < 20 or k == 24) and len(b) < 10_000 and fewest_edits(a, b) <= max(min(int(len(a.encode()) * 0.07), len(a.encode()) // 9 - 1), 0):
                expected.add((i, k))
            if k == 23 and not whole and b.startswith("name") and fewest_edits(a, b) <= int(len(a) * 0.07):
                expected.add((i, k))
    long = len(texts)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected | {(long, 3), (long, 25)}
