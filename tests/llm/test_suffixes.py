from __future__ import annotations

import random

import numpy as np
import pytest

from freightlens.llm import suffixes


@pytest.mark.parametrize("memory, block", [(64 << 20, 1 << 16), (50, 7), (0, 1)])
@pytest.mark.parametrize("letters, bound", [(1, 9), (2, 5), (3, 100), (200, 8)])
def test_suffixes_come_in_order_with_their_common_prefixes(monkeypatch, memory, block, letters, bound):
    monkeypatch.setattr(suffixes, "MEMORY_BYTES", memory)
    monkeypatch.setattr(suffixes, "BLOCK", block)
    pick = random.Random(letters)
    texts = [bytes(pick.choices(range(50, 50 + letters), k=pick.choice([1, 2, 9, 30]))) for _ in range(40)]
    texts += texts[:6] + [texts[3] + texts[0], b"\x00\x00\xfe", bytes([50]) * 25]
    sorter = suffixes.SuffixSorter(bound)
    for part in (texts[:20], texts[20:]):
        sorter.add(np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part]))
    whole = [t[i:] for t in texts for i in range(len(t) + 1)]
    seen = []
    for place, common in sorter.buckets():
        found = [whole[p] for p in place]
        assert len({t[0] for t in found}) == 1 and len(common) == len(place)
        for a, b, n in zip(found, found[1:], common[1:]):
            assert a[:bound] <= b[:bound]
            assert n == next((i for i, (x, y) in enumerate(zip(a[:bound], b[:bound])) if x != y), min(len(a), len(b), bound)), (a, b)
        seen += place.tolist()
    assert sorted(seen) == [i for i, t in enumerate(whole) if t]


def test_no_texts():
    assert list(suffixes.SuffixSorter(100).buckets()) == []
