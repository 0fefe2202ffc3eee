"""The tree of conversation beginnings against a plain dictionary. All turns are made up for the tests."""

from __future__ import annotations

import collections
import random

from marquee.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, path long, depth int, a long"


def expected(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = {}
    for start, own in members.items():
        below = [k for k in members if k[: len(start)] == start]
        children = [k for k in below if len(k) == len(start) + 1]
        leaves = [k for k in below if not any(o[: len(k)] == k and len(o) > len(k) for o in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        parent = min(members[start[:-1]]) if start else None
        nodes[min(own), len(start)] = (parent, len(own), len(children), len(leaves), saved)
    return nodes, {c: (min(members[tuple(turns)]), len(turns)) for c, turns in conversations.items()}


def check(spark, conversations):
    rows = [(c, t, role, text, 0, 1, 2) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree, members = conversation_trie(spark.createDataFrame(rows, TURNS), ids)
    got = [tuple(r) for r in tree.collect()]
    nodes, ends = expected(conversations)
    assert {r[:2]: r[2:] for r in got} == nodes and len(got) == len(nodes)
    assert {r.member: (r.conv_id, r.depth) for r in members.collect()} == ends


def test_random_conversations_with_copies_and_beginnings_of_others(spark):
    rng = random.Random(3)
    conversations = {}
    for conv_id in range(1, 160):
        base = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.9 else []
        more = [("user", rng.choice(["a", "bb", "ccc", ""])) for _ in range(rng.choice([0, 0, 1, 2, 9]))]
        conversations[conv_id] = base[: rng.randrange(len(base) + 1)] + more
    conversations[-5] = []
    check(spark, conversations)


def test_a_common_first_turn_a_very_long_conversation_and_many_copies(spark):
    first = ("user", "Hello.")
    conversations = {c: [first, ("assistant", "x" * (c % 40))] for c in range(300)}
    conversations[900] = [first] + [("user", str(k)) for k in range(120)]
    conversations[901] = conversations[900][:77] + [("user", "é" * 50_000)]
    check(spark, conversations)


def test_null_values_and_an_empty_table(spark):
    rows = [(1, None, None, None, 0, 1, 2), (1, 0, "user", "a", 0, 1, 2), (2, 5, "", "", 0, 1, 2), (None, 1, "user", "a", 0, 1, 2)]
    turns = spark.createDataFrame(rows, TURNS)
    tree, _ = conversation_trie(turns)
    assert {tuple(r) for r in tree.collect()} == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0)}
    tree, members = conversation_trie(turns.limit(0))
    assert tree.count() == members.count() == 0
