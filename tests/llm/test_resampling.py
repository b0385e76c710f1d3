from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from freightlens.llm import resampling


def buckets_of(text: str | None, max_words: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw_equals_a_full_sort(spark, documents, texts, empty, max_words):
    target = [texts[31], texts[74], None, ""]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found_in = {i: buckets_of(t, max_words) for i, t in texts.items()}
    s = Counter(b for _, found in found_in.values() for b in found)
    t = Counter(b for x in target for b in buckets_of(x, max_words)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = {}
    for i, (_, found) in found_in.items():
        weight, h = sum(map(gain, found)), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    fit = sorted((i for i in texts if found_in[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    place = {i: k + 1 for k, i in enumerate(fit[: 30 * len(fit) // 100])}
    rows = resampling.resample(documents, items, percent=30, max_words=max_words).collect()
    assert {r.doc_id: list(r)[1:] for r in rows} == {i: [*expected[i], place.get(i)] for i in texts}
    assert len(rows) == len(texts) and place
    assert resampling.resample(empty, items).count() == 0
    assert resampling.resample(documents, items.limit(0), percent=0).where("rank is null").count() == len(texts)


def test_cutoff_and_places_with_ties(spark, tmp_path):
    scores = np.random.default_rng(1).integers(0, 40, 3000).tolist()
    table = spark.createDataFrame([(i, x) for i, x in enumerate(scores)], "doc_id long, score long").repartition(5)
    for wanted in (1, 2, 700, 2999, 3000):
        for error in (1e-3, 0.2):
            assert resampling.find_cutoff(table, 3000, wanted, error) == sorted(scores, reverse=True)[wanted - 1]
    from pyspark.sql import functions as F

    ranked = resampling.numbered(table, [F.desc("score"), F.asc("doc_id")], str(tmp_path / "ranked")).collect()
    order = sorted(range(3000), key=lambda i: (-scores[i], i))
    assert {r.doc_id: r["rank"] for r in ranked} == {i: k + 1 for k, i in enumerate(order)}


def test_repeated_rows_and_missing_ids_are_drawn_no_more_than_wanted(spark):
    text = "word " * 25
    rows = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 4, "doc_id long, text string")
    found = resampling.resample(rows, rows, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 10


def test_checksums_of_spans():
    data = np.frombuffer("añb".encode() * 100, np.uint8)
    start = np.arange(200)
    end = start + np.arange(200) % 90
    assert resampling.span_crc32(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
