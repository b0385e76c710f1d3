from __future__ import annotations

import functools
import hashlib
import random

import pytest

from freightlens.llm import conversations
from freightlens.llm.conversations import Costs, repair_conversations

# Invented chat turns, broken on purpose.
TEXTS = ["Hello there.", "What now?", "and then it", "", " \n ", "Fine!  ", "Hello there."]
ROLES = ["user", "assistant", "system", "tool", None, "user", "assistant"]


def made_up_rows() -> list[tuple]:
    pick, rows = random.Random(5), []
    for conv in range(150):
        for i in range(pick.randint(1, 9)):
            text = pick.choice([*TEXTS, f"Answer {i}.", f"Number {i}?", None])
            rows.append((conv, pick.choice([i, i, i + 1, i + 5, None]), pick.choice(ROLES), text))
    long = [(1000, i, ["user", "assistant"][i % 7 % 2], f"Turn {i}" + "." * (i % 5 > 0)) for i in range(230)]
    return rows + long + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (7, 3, "user", "Twice."), (7, 3, "user", "Twice.")]


def brute_force(rows: list[tuple], costs: Costs) -> tuple:
    """The least of all repairs by cost, then letters, looking for the rest of each from the end."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        body = text.strip(" \t\n\v\f\r")
        repeated = (role, text) in [r[1:] for r in rows[:i]]
        faults.append("blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else "")
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @functools.cache
    def rest(i: int, last: str, inserts: int) -> tuple:
        found = []
        if i == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if inserts < 2:
            for role in follows[last].replace("s", ""):
                c, a, out = rest(i, role, inserts + 1)
                found.append((c + costs.insert, "I" + a, (f"{names[role]}:", *out)))
        if i < len(rows):
            c, a, out = rest(i + 1, last, 0)
            found.append((c + costs.delete, "D" + a, out))
            if faults[i] not in ("blank", "duplicate"):
                stays = costs.truncated * (faults[i] == "truncated")
                for role in follows[last]:
                    c, a, out = rest(i + 1, role, 0)
                    if rows[i][1][:1] == role:
                        found.append((c + stays, "K" + a, (f"{rows[i][1]}:{rows[i][2]}", *out)))
                    if role != "s":
                        found.append((c + stays + costs.rerole, "R" + a, (f"{names[role]}:{rows[i][2]}", *out)))
        return min(found, default=(10**9, "", ()))

    cost, audit, out = rest(0, "", 0)
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=2, delete=3, insert=1, truncated=1), Costs(1, 1, 1, 0)])
def test_repairs_equal_the_least_of_all(spark, costs, monkeypatch):
    monkeypatch.setattr(conversations, "SPILL_BYTES", 400)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, repeated string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table.repartition(3), costs).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(found) == {r[0] for r in rows}
    for conv in found:
        assert found[conv] == brute_force([r for r in rows if r[0] == conv], costs), conv


def test_a_text_as_id_and_no_rows(spark):
    rows = [("b", None, "system", "Be kind."), ("b", None, "user", "Why?"), ("b", None, "assistant", "So.")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = repair_conversations(table).collect()
    # Rows without a turn are in order of their roles.
    assert [(r.conv_id, r.gaps, r.illegal, r.cost, r.audit) for r in found] == [("b", 0, 1, 4, "DRR")]
    assert repair_conversations(table.limit(0)).count() == 0
