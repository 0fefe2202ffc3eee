"""Repair of conversations whose turns were lost, emptied, repeated or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that make one sound come from dynamic programming over the
turns, last one first. Only every so many turns are the costs kept; walking
forward, each stretch between two kept places is worked out again, so the memory for costs grows with the
square root of a conversation's length.

Turns stand in the order of ``turn`` (NULL first), ties by role and text. They stream through
a task in that order and are never held as a whole; per turn a task keeps one letter and, to notice
repeats, one digest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a turn may cost: another role, its removal, a new empty turn, a kept turn without an end.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Where a conversation stands: at its start, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where each place goes on the user or assistant turn that may come next, and where on a kept role.
FORWARD = (USER, USER, ASSISTANT, USER)
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = frozenset({"su", "ua", "au"})

# Letter of a turn that must go; the others have their role's first letter, upper case if cut off.
GONE = "-"

BLANKS = " \t\n\x0b\f\r"


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs from each place when new turns may come first."""
    user, assistant = min(costs[USER], costs[ASSISTANT] + INSERT), min(costs[ASSISTANT], costs[USER] + INSERT)
    return [min(costs[START], user + INSERT), min(costs[SYSTEM], user + INSERT), user, assistant]


# Nothing left to do at the start and after an assistant turn.
AT_END = _with_inserts([0, math.inf, math.inf, 0])


def _moves(turn: str, place: int) -> Iterator[tuple[str, float, int]]:
    """Edits of one turn in the order of their letters: letter, cost, place afterwards."""
    yield "D", DELETE, place
    if turn != GONE:
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() in KEPT[place]:
            yield "K", extra, KEPT[place][turn.lower()]
        yield "R", REROLE + extra, FORWARD[place]


def _before(turn: str, after: list[float]) -> list[float]:
    """Cheapest costs from each place before ``turn``, given those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _moves(turn, place)) for place in range(4)])


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: Delete, Insert, Keep, Rerole; the first in ASCII order among equals."""
    stretch = math.isqrt(len(turns)) + 1
    kept, costs = {}, AT_END
    for at in range(len(turns), 0, -1):
        if at % stretch == 0 or at == len(turns):
            kept[at] = costs
        costs = _before(turns[at - 1], costs)
    total, place, edits = costs[START], START, []
    for first in range(0, len(turns), stretch):
        last = min(first + stretch, len(turns))
        rows = [kept[last]]
        for at in range(last, first, -1):
            rows.append(_before(turns[at - 1], rows[-1]))
        for at in range(first, last):
            here, after = rows[last - at], rows[last - at - 1]
            while True:
                fits = [(letter, to) for letter, cost, to in _moves(turns[at], place) if cost + after[to] == here[place]]
                if here[FORWARD[place]] + INSERT == here[place]:
                    fits.append(("I", FORWARD[place]))
                letter, place = min(fits)
                edits.append(letter)
                if letter != "I":
                    break
    while AT_END[place]:
        edits.append("I")
        place = FORWARD[place]
    return int(total), "".join(edits)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _known(turns: DataFrame) -> DataFrame:
    named = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *named)


class _Findings:
    """What is found in one conversation, turn by turn."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.role = ""

    def add(self, turn: int | None, role: str, end: str, digest: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.illegal += bool(self.turns) and self.role + role not in SOUND_PAIRS
        self.role = role
        letter = role if role in ("s", "u", "a") else "o"
        if not end:
            self.blank, letter = self.blank + 1, GONE
        elif digest in self.seen:
            self.duplicate, letter = self.duplicate + 1, GONE
        elif end not in ".!?":
            self.truncated, letter = self.truncated + 1, letter.upper()
        self.seen.add(digest)
        self.turns.append(letter)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits("".join(self.turns)))


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audited(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns (conv_id, turn, role, text)``.

    ``gaps`` counts the numbers missing between the first and the last ``turn``. Every turn has at most one fault:
    ``blank``, ``duplicate`` (role and text stood before) or ``truncated`` (no closing mark at its end).
    ``illegal`` counts neighbours whose roles may not follow each other, ``audit`` has one letter per
    edit. NULL roles and texts count as empty; rows without ``conv_id`` are left out. An empty table gives no rows.
    """
    visible = F.rtrim("text", F.lit(BLANKS))
    digest = F.unhex(F.md5(F.concat_ws("\n", F.octet_length("role").cast("string"), "role", "text")))
    narrow = _in_order(_known(turns)).select(
        "conv_id", F.col("turn").cast("string").alias("turn"), F.left("role", F.lit(1)).alias("role"), F.right(visible, F.lit(1)).alias("end"), digest.alias("digest")
    )

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in AUDIT.split(", ")]
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, *rest in batch.itertuples(index=False, name=None):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Findings(conv_id)
                current.add(None if turn is None else int(turn), *rest)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    return narrow.mapInPandas(found, AUDIT)


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations as ``conv_id, place, edit, role, text``.

    ``audits (conv_id, audit)`` are the edits that :func:`audited` found for the same turns. Inserted turns are
    empty. The turns of a conversation follow each other in one partition, in order.
    """
    first = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("part"))
    rows = _in_order(first.union(_known(turns).withColumn("part", F.lit(1))), "part").select("conv_id", "part", "role", "text")

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, at, place, count = "", 0, START, 0
        for batch in batches:
            made = []
            for conv_id, part, role, text in batch.itertuples(index=False, name=None):
                if not part:
                    edits, at, place, count = text, 0, START, 0
                waiting = part == 1
                # New turns go in as soon as the edits name them, so the last ones need no further row.
                while at < len(edits) and (edits[at] == "I" or waiting):
                    edit, at = edits[at], at + 1
                    waiting = waiting and edit == "I"
                    if edit == "D":
                        continue
                    place = KEPT[place][role[0]] if edit == "K" else FORWARD[place]
                    count += 1
                    made.append((conv_id, count, edit, role if edit == "K" else ROLES[place], "" if edit == "I" else text))
            yield pd.DataFrame(made, columns=["conv_id", "place", "edit", "role", "text"])

    return rows.mapInPandas(edited, "conv_id long, place long, edit string, role string, text string")


def spoken(role: Column | str, text: Column | str) -> Column:
    """A turn as one line of a transcript."""
    return F.concat(role, F.lit(":"), text)
