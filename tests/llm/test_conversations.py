"""Tries and repairs of small conversations, all made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerchef.llm.conversation_repair import apply_edits, cheapest_edits, repair, repair_conversations
from offerchef.llm.conversation_trie import prefix_trie, shortest_splitter

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def nodes_of(conversations):
    """(smallest member, depth): (parent, members, children, leaves, saved bytes), for every prefix."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(sums[c][0] for c in children[node]) or 1, saved + sum(sums[c][1] for c in children[node]))
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), len(children[n]), *sums[n]) for n, m in members.items()}


@pytest.mark.parametrize("shard_turns", [10, 60, 10**6])
def test_trie_is_the_same_however_many_shards(spark, shard_turns):
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(7))] for c in range(3000)}
    conversations |= {c: [("user", "same"), ("assistant", "again")] for c in range(3000, 5000)}
    rows = [(c, i, r, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_turns).drop("ends_sha256").collect()
    want = nodes_of(conversations)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == want and len(found) == len(want)


def test_trie_of_nothing(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    only_unnamed = spark.createDataFrame([(None, 1, "user", "x", "y")], SCHEMA)
    assert prefix_trie(only_unnamed).isEmpty()


def test_splitter_keeps_the_turns_that_differ():
    a, b, c = (bytes([x]) * 16 for x in b"abc")
    assert shortest_splitter(a + b, a + c + a) == a + c
    assert shortest_splitter(a, a + b + c) == a + b


@pytest.mark.parametrize("initials, faults, want", [
    ("", [], (0, "")),
    ("sua", [0, 0, 0], (0, "KKK")),
    ("s", [0], (2, "D")),
    ("uu", [0, 0], (1, "KR")),
    ("au", [0, 0], (2, "RR")),
    ("u", [0], (2, "D")),
    ("ua", [0, 3], (4, "DD")),
    ("uaua", [0, 0, 1, 0], (4, "KDDK")),
    ("uuaa", [0, 2, 0, 0], (4, "KDDK")),
])
def test_cheapest_edits(initials, faults, want):
    assert cheapest_edits(tuple(zip(initials, faults))) == want


def test_long_conversations_are_read_in_linear_time():
    turns = ("s", 0), *(("u", 0), ("a", 0)) * 50_000, ("u", 0)
    cost, audit = cheapest_edits(turns)
    assert cost == 2 and len(audit) == len(turns) and audit.count("D") == 1


def test_edits_give_roles():
    rows = [("system", "x"), ("tool", "y"), ("assistant", "z")]
    assert apply_edits(rows, "KRK") == [{"role": "system", "text": "x"}, {"role": "user", "text": "y"}, {"role": "assistant", "text": "z"}]
    assert [t["role"] for t in apply_edits(rows[:1], "KII")] == ["system", "user", "assistant"]


def test_faults_are_counted_once():
    rows = [(None, "user", "Hi."), (1, "user", "Hi."), (4, "", "\t "), (4, "assistant", "Yes, and")]
    assert repair(7, rows)[:6] == (7, 2, 1, 1, 1, 3)


def test_repair_of_odd_rows(spark):
    rows = [(1, 2, "assistant", "Fine.", "x"), (1, 1, "user", "How?", "x"), (2, 1, None, None, "x"), (None, 1, "user", "lost.", "x")]
    ids = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert found.keys() == {1, 2, 3}
    assert [t["text"] for t in found[1]["turns"]] == ["How?", "Fine."] and found[1]["audit"] == "KK"
    assert found[2]["audit"] == "D" and found[2]["turns"] == []
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(spark.createDataFrame(rows, SCHEMA).where(F.lit(False))).isEmpty()
