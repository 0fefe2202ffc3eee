"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

from pyspark.sql import functions as F

from marquee.llm import conversation_repair as repair
from marquee.llm.shared import joined_digests

TURNS = "conv_id long, turn int, role string, text string, place string, sha256 string"


def best_edits(turns):
    """Cheapest edits, first in ASCII order, by trying every edit with up to 12 new turns."""
    sound = re.compile("(s?(ua)+)?")

    @functools.cache
    def search(at, made, inserts):
        found = []
        if at == len(turns) and sound.fullmatch(made):
            found.append((0, ""))
        # Only the end of what is made matters, and whether it is a lone system turn.
        end = made if len(made) < 3 else made[-2:] if made[-1] == "a" else "ua" + made[-1]
        def then(letter, cost, to, new, left):
            if re.fullmatch("s?(ua)*u?", new):
                rest = search(to, new if len(new) < 4 else new[-4:] if new[-1] == "a" else "ua" + new[-1], left)
                if rest:
                    found.append((cost + rest[0], letter + rest[1]))
        for role in "ua":
            if inserts:
                then("I", 2, at, end + role, inserts - 1)
            if at < len(turns) and turns[at] != "-":
                then("R", 2 + turns[at].isupper(), at + 1, end + role, inserts)
        if at < len(turns):
            then("D", 3, at + 1, end, inserts)
            if turns[at] != "-":
                then("K", int(turns[at].isupper()), at + 1, end + turns[at].lower(), inserts)
        return min(found, default=None)

    return search(0, "", 12)


def test_edits_equal_a_search_over_all_edits():
    rng = random.Random(1)
    for size in range(9):
        for _ in range(40):
            turns = "".join(rng.choice("uasUAS-o") for _ in range(size))
            assert repair.cheapest_edits(turns) == best_edits(turns), turns


def test_long_conversations_keep_few_costs_and_stay_cheap():
    assert repair.cheapest_edits("ua" * 30_000) == (0, "K" * 60_000)


def conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "Well."), (2, 3, "user", "Well."), (2, 6, "user", "and then"), (2, None, "assistant", "First."),
        (3, None, None, None), (3, None, "user", " \t"), (4, 1, "tool", "x" * 200_000 + "."), (None, 1, "user", "Lost."),
    ]
    return spark.createDataFrame([(*r, "p", "s") for r in rows], TURNS)


def test_faults_and_repairs_of_odd_conversations(spark):
    turns = conversations(spark)
    audits = repair.audited(turns)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 8, "IKKDR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 3, "D"),
    }
    rows = {}
    for r in repair.repaired(turns, audits).collect():
        rows.setdefault(r.conv_id, []).append((r.place, r.edit, r.role, r.text))
    assert rows == {
        1: [(1, "K", "system", "Be brief."), (2, "K", "user", "Hello."), (3, "K", "assistant", "Hello!")],
        2: [(1, "I", "user", ""), (2, "K", "assistant", "First."), (3, "K", "user", "Well."), (4, "R", "assistant", "and then")],
    }


def test_empty_table(spark):
    turns = conversations(spark).limit(0)
    audits = repair.audited(turns)
    assert audits.count() == 0 and repair.repaired(turns, audits).count() == 0


def test_digests_join_the_pieces_of_each_group(spark):
    rows = spark.range(30_000).select((F.col("id") % 3).alias("k"), "id").repartition("k").sortWithinPartitions("k", "id")
    got = {r.k: r.sha256 for r in joined_digests(rows, ["k"], F.col("id").cast("string"), ",").collect()}
    assert got == {k: hashlib.sha256(",".join(map(str, range(k, 30_000, 3))).encode()).hexdigest() for k in range(3)}
