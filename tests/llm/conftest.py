"""Small documents, made up for these tests, with the odd rows that a corpus holds."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "ri", "to", "ken", "é", "ß", "mo", "LU", "x1"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    passage = prose(99, 60)
    out = {i: prose(i, 5 * i + 1) for i in range(40)}
    out |= {50: None, 51: "", 52: " \t\n ", 53: "one", 54: "a" * 3000, 55: "it's <|endoftext|> NOW <|ENDOFTEXT|> don't"}
    out |= {60 + i: f"{prose(200 + i, 30)}\n{passage}\n{prose(300 + i, 20)}" for i in range(5)}
    out |= {70: out[30], 71: out[30], 72: out[30] + " end", 73: "no no no " * 200, 74: prose(7, 9000)}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)
