"""Repairing the structure of conversations with the fewest edits: system first if at all, then user and assistant in turn.

Rows are dealt out by conversation and sorted by turn, so a task meets every
conversation as one stream. What it carries from row to row, and from one batch to the next, is the
cheapest repair so far for each of four states. Which state each came from is
kept in four bytes a row, which go to disk in long conversations, and spells out the edits at the end.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
# What a repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The only state that may follow by a user's or an assistant's row.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Ways to treat a row: insert another one before it or not, then delete, keep or rerole it.
EDITS = ("D", "K", "R", "IK", "IR")
# Rows' edits of one conversation that are held in memory.
SPILL_BYTES = 16 << 20


class Costs(NamedTuple):
    """Price of every edit, and of a row that stays although its text breaks off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Path(NamedTuple):
    """The cheapest repair that leads to a state: its cost, and its place among all states' repairs in order of their letters."""

    cost: int
    place: int


def edits_of(state: int, initial: str, bad: bool, truncated: bool, costs: Costs) -> Iterator[tuple[int, int, str]]:
    """Next state, cost and letters of every way to treat a row."""
    yield state, costs.delete, "D"
    if bad:
        return
    stays = costs.truncated * truncated
    for before, price, letters in ((state, stays, ""), (NEXT[state], stays + costs.insert, "I")):
        kept = INITIALS.get(initial)
        if kept == NEXT[before] or (kept == SYSTEM and before == NOTHING):
            yield kept, price, letters + "K"
        yield NEXT[before], price + costs.rerole, letters + "R"


@functools.lru_cache(maxsize=1 << 16)
def step(paths: tuple[Path | None, ...], initial: str, bad: bool, truncated: bool, costs: Costs) -> tuple[int, tuple, bytes]:
    """The paths after a row, less their least cost, which comes first, and the move to each state.

    Repairs are compared by cost, then letters. All of them have treated the same rows, so none is the beginning of
    another, and their order stays whatever follows. A move is the state before and the edit, in one byte.
    """
    best: dict[int, tuple] = {}
    for state, path in enumerate(paths):
        if path is not None:
            for after, cost, letters in edits_of(state, initial, bad, truncated, costs):
                found = path.cost + cost, path.place, letters, state
                best[after] = min(best.get(after, found), found)
    least = min(found[0] for found in best.values())
    order = sorted(best, key=lambda after: best[after][1:])
    new = tuple(Path(best[q][0] - least, order.index(q)) if q in best else None for q in range(4))
    moves = bytes(best[q][3] | EDITS.index(best[q][2]) << 2 if q in best else 0 for q in range(4))
    return least, new, moves


class Conversation:
    """The state of one conversation while its rows pass by in order of their turns."""

    def __init__(self, conv_id: str | None, costs: Costs):
        self.conv_id, self.costs = conv_id, costs
        self.offset, self.paths = 0, (Path(0, 0), None, None, None)
        # The digest of every state's repaired rows.
        self.digests = [hashlib.sha256(), None, None, None]
        self.moves, self.spilled = bytearray(), None
        self.first_turn = self.last_turn = self.initial = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: str | None, role: str, text: str, repeated: bool) -> None:
        body, initial = text.strip(SPACE), role[:1]
        blank, truncated = not body, body[-1:] not in (".", "!", "?")
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated and not blank and not repeated
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = self.first_turn or turn, turn, self.turns + 1
        least, self.paths, moves = step(self.paths, initial, blank or repeated, truncated, self.costs)
        self.offset += least
        old, self.digests = self.digests, [None] * 4
        for state, path in enumerate(self.paths):
            if path is not None:
                before, letters = moves[state] & 3, EDITS[moves[state] >> 2]
                self.digests[state] = old[before]
                if letters[0] == "I":
                    self.digests[state] = self.extended(self.digests[state], before, ROLES[NEXT[before]], "")
                    before = NEXT[before]
                if letters[-1] != "D":
                    self.digests[state] = self.extended(self.digests[state], before, role if letters[-1] == "K" else ROLES[state], text)
        self.moves += moves
        if len(self.moves) >= SPILL_BYTES:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            self.spilled.write(self.moves)
            self.moves.clear()

    @staticmethod
    def extended(digest, before: int, role: str, text: str):
        out = digest.copy()
        out.update(f"{'' if before == NOTHING else chr(10)}{role}:{text}".encode())
        return out

    def blocks(self) -> Iterator[bytes]:
        """The moves of all rows, the last ones first."""
        yield bytes(self.moves)
        for at in range(self.spilled.tell() - SPILL_BYTES if self.spilled else -1, -1, -SPILL_BYTES):
            self.spilled.seek(at)
            yield self.spilled.read(SPILL_BYTES)

    def result(self) -> tuple:
        """The finished row: faults, the cheapest repair that ends with an assistant or holds nothing, and its digest."""
        endings = []
        for state, path in enumerate(self.paths):
            if path is not None:
                inserted, end = "", state
                while end not in (NOTHING, ASSISTANT):
                    inserted, end = inserted + "I", NEXT[end]
                endings.append((path.cost + len(inserted) * self.costs.insert, path.place, inserted, state))
        cost, _, inserted, state = min(endings)
        digest, end = self.digests[state], state
        for _ in inserted:
            digest, end = self.extended(digest, end, ROLES[NEXT[end]], ""), NEXT[end]
        letters = [inserted]
        for moves in self.blocks():
            for at in range(len(moves) - 4, -1, -4):
                move = moves[at + state]
                letters.append(EDITS[move >> 2])
                state = move & 3
        if self.spilled:
            self.spilled.close()
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        faults = gaps, self.blank, self.duplicate, self.truncated, self.illegal
        return self.conv_id, *faults, self.offset + cost, "".join(reversed(letters)), digest.hexdigest()


def repair_conversations(
    conversations: DataFrame, costs: Costs = Costs(), conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Find each conversation's faults and the cheapest edits after which its roles read system (or not), user, assistant, and so on.

    Returns a row for each ``conv_id``: ``gaps`` (turns missing between the first and the last), the number of rows by
    first fault (``blank``, ``duplicate`` of an earlier role and text, ``truncated`` before a full stop, question or
    exclamation mark), ``illegal`` neighbours, the ``cost`` of the repair, its edits as letters in ``audit`` (keep, rerole,
    delete, insert; of equally cheap ones the first in ASCII order), and ``repaired_sha256`` of the lines
    ``role:text``. Blank and duplicate rows are always deleted. Roles are told by their first letter.

    Turns are whole numbers. Rows without one come first; those of one turn are in order of role and text. NULL roles
    and texts count as empty. Rows with a NULL ``conv_id`` are one conversation. An empty table gives no rows.
    """
    kind = conversations.schema[conv_id].dataType.simpleString()
    rows = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    # The numbering uses the same partitions, so rows move once. It spills, where a set of all texts seen would not.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    dealt = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    # Ids and turns go as text: pandas makes fractions of whole numbers beside NULLs.
    stream = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "repeated"
    )
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            columns = [batch[c].astype(object).where(batch[c].notna(), None) for c in ("conv_id", "turn")]
            for conversation, turn, *row in zip(*columns, batch["role"], batch["text"], batch["repeated"]):
                if current is None or conversation != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Conversation(conversation, costs)
                current.add(turn, *row)
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([current.result()], columns=names)

    numbers = ", ".join(f"{name} long" for name in names[1:7])
    found = stream.mapInPandas(run, f"conv_id string, {numbers}, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
