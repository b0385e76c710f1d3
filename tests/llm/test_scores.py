from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.llm import language_model, quality_network, quality_rules
from freightlens.session import work_dir
from tests.conftest import data_root


@pytest.fixture(scope="module")
def corpus(spark):
    """Labelled documents with a known share of poor ones."""
    read = lambda name: spark.read.parquet(f"{data_root()}/sf0.01/{name}.parquet")
    return read("documents"), read("labels")


def accuracy(scored, labels) -> float:
    held = scored.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).join(labels, "doc_id")
    return held.agg(F.avg((F.col("verdict") == F.col("quality")).cast("double"))).first()[0]


def test_network_tells_quality_on_unseen_documents(corpus, documents, empty):
    scored = quality_network.score_quality(*corpus)
    assert accuracy(scored.withColumnRenamed("predicted", "verdict"), corpus[1]) > 0.9
    odd = quality_network.score_quality(documents, corpus[1]).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_network.score_quality(empty, corpus[1]).count() == 0


def test_word_vectors_do_not_depend_on_the_number_of_tasks(documents):
    one, many = (quality_network.word_vectors(documents.repartition(n)) for n in (1, 40))
    assert np.array_equal(one, many) and np.isfinite(one).all()


def test_rules_count_exactly_and_tell_quality(corpus, documents, texts, empty):
    model = quality_rules.train(*corpus)
    verdict = F.col("kept").cast("int").alias("verdict")
    judged = quality_rules.apply_rules(corpus[0], model).where("n_words >= 50").select("doc_id", verdict)
    assert accuracy(judged, corpus[1]) > 0.9
    for r in quality_rules.apply_rules(documents, model).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert not (r.base_failed and r.kept)
    assert quality_rules.apply_rules(empty, model).count() == 0


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 2000])
def test_language_model_beats_exact_word_counts(documents, texts, empty, chunk_bytes, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(language_model, "PART_BYTES", 20_000)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = sum(count.values())
    rows = {r.doc_id: r for r in language_model.score_texts(documents).collect()}
    assert set(rows) == set(texts)
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert language_model.score_texts(empty).count() == 0


def test_language_model_foretells_unseen_documents_better_than_word_counts(corpus):
    held = language_model.score_texts(corpus[0]).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_stored_language_model_scores_other_texts_alike(spark, documents, empty):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model, _, _ = language_model.train(documents, held_out, work_dir(spark, "model"))
    expected = {r.doc_id: r.score for r in language_model.score_texts(documents).collect()}
    some = documents.where("doc_id % 3 = 0").coalesce(1)
    found = {r.doc_id: r.score for r in language_model.score_with(model, some).collect()}
    assert len(found) == some.count() and all(math.isclose(s, expected[i], rel_tol=1e-9) for i, s in found.items())
    assert language_model.score_with(model, empty).count() == 0
    assert set(model.columns) == {"part", "parts", "filter", "distinct", "total"}


def test_filter_gives_counts_back_to_their_level():
    key = np.random.default_rng(0).integers(0, 2**63, 3000, dtype=np.uint64)
    count = np.arange(1, 3001)
    found = language_model.build_filter(key, count)
    kept = language_model.VALUES[language_model.levels_of(found, key)]
    assert (kept >= count / 1.16).all() and (np.abs(kept / count - 1) < 0.16).mean() > 0.97
    assert (language_model.levels_of(found, key + np.uint64(1)) > 0).mean() < 0.02
