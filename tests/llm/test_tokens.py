from __future__ import annotations

import numpy as np
import pytest

from freightlens.llm import bpe, simple8b
from freightlens.session import work_dir


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = bpe.load_tokenizer(bpe.read_tokenizer())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    return {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in ids.items()}


def test_ids_and_texts_equal_the_library(documents, expected, empty):
    definition = bpe.read_tokenizer()
    rows = bpe.decode(bpe.encode(documents, definition), definition).collect()
    assert {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in rows} == expected
    assert bpe.decode(bpe.encode(empty, definition), definition).count() == 0


def test_packed_files_hold_all_ids_in_order(spark, documents, expected, empty):
    path = work_dir(spark, "packed")
    simple8b.write_tokens(documents, bpe.read_tokenizer(), path)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in simple8b.read_tokens(spark, path).collect()}
    start = 0
    for i in sorted(expected):
        ids = [*expected[i][0], 1]
        assert found.pop(i) == (start, ids)
        start += len(ids)
    assert not found
    nothing = work_dir(spark, "packed")
    simple8b.write_tokens(empty, bpe.read_tokenizer(), nothing)
    assert simple8b.read_tokens(spark, nothing).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_packing_keeps_values_of_any_width(n):
    random = np.random.default_rng(n)
    values = random.integers(0, 2**63, n, dtype=np.uint64) >> random.integers(0, 64, n, dtype=np.uint64)
    assert (simple8b.unpack(*simple8b.pack(values), n) == values).all()
