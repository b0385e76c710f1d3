from __future__ import annotations

import numpy as np

from freightlens.llm import byte_bpe


def test_ids_equal_the_library_and_give_all_bytes_back(documents, texts, empty):
    ranks = byte_bpe.read_ranks()
    encoding = byte_bpe.load_encoding(ranks, byte_bpe.SPLIT_PATTERN)
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        assert np.frombuffer(found[i].ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0


def test_cutting_long_texts_changes_no_id(texts):
    encoding = byte_bpe.load_encoding(byte_bpe.read_ranks(), byte_bpe.SPLIT_PATTERN)
    odd = ["it's  \n\n  we'll　　x \x1c \x85 y", " " * 40, "\n" * 30 + "a", "a" + " " * 30 + "b" + "\t" * 31, "字" * 50 + " 1,000!! ", "'s 's\r\n's"]
    for text in [*odd, *map("".join, zip(odd, odd[1:])), *(t for t in texts.values() if t and len(t) < 5000)]:
        for long_text in (1, 2, 7, 20):
            assert byte_bpe.encode_text(encoding, text, long_text) == encoding.encode_ordinary(text), (text, long_text)


def test_endless_white_space_is_encoded():
    encoding = byte_bpe.load_encoding(byte_bpe.read_ranks(), byte_bpe.SPLIT_PATTERN)
    text = "a" + " " * 2_000_000 + "b\n"
    ids = byte_bpe.encode_text(encoding, text)
    assert encoding.decode_bytes(ids) == text.encode()
    assert ids[-2:] == encoding.encode_ordinary(" b\n")
