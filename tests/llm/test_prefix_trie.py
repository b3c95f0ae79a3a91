"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from farebox.llm.prefix_trie import prefix_trie
from farebox.llm.queries import openings

TURNS = "conv_id long, turn int, role string, text string, key string"


def _brute(conversations):
    """All nodes of the trie, from whole conversations: ``{id: [(role, text), ...]}``."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("most_bits", [25, 9])
def test_nodes_as_by_brute_force(spark, most_bits):
    """Also with a sketch so small that it takes most openings for shared."""
    rng = random.Random(5)
    talks = {}
    for i in range(400):
        base = talks[rng.choice(list(talks))] if talks and rng.random() < 0.7 else []
        own = [(rng.choice(["user", "assistant"]), rng.choice("abcdefgh") * rng.randrange(4)) for _ in range(rng.randrange(5))]
        talks[3 * i - 50] = base[: rng.randrange(len(base) + 1)] + own
    rows = [(i, n if n else None, role or None, text or None, "own") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "own")], TURNS).repartition(5)
    trie = prefix_trie(turns, spark.createDataFrame([(i,) for i in [*talks, None]], "conv_id long"), most_bits)
    assert sorted(map(tuple, openings(trie).collect()), key=str) == _brute(talks)
    assert {r.conv_id: r.depth for r in trie.ends.collect()} == {i: len(turns) for i, turns in talks.items()}


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(7, 1, "user", "hello", None), (7, 1, "user", "hello", None)], TURNS)
    assert sorted(map(tuple, openings(prefix_trie(one)).collect()), key=str) == _brute({7: [("user", "hello")] * 2})
    assert openings(prefix_trie(one.limit(0))).count() == 0
