"""The prefix trie against one built turn by turn; the chat turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from wardflow.llm import prefix_trie as trie
from wardflow.llm.prefix_trie import RESULT, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, id int, range string, depth int"  # the last three clash


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    expected = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        expected.add((min(convs), len(prefix), parent, len(convs), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return expected


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    result = prefix_trie(turns, ids).select(*RESULT).collect()
    assert len(result) == len(set(result))
    return {tuple(r) for r in result}


@pytest.mark.parametrize("seed, range_size", [(1, 2_000), (2, 7), (3, 1)])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, seed, range_size):
    monkeypatch.setattr(trie, "SMALLEST_RANGE", range_size)
    monkeypatch.setattr(trie, "isqrt", lambda n: 1)
    rng = random.Random(seed)
    conversations = {}
    for conv in range(-3, 90):
        size = rng.choice([0, 1, 2, 2, 3, 4, 9])
        conversations[conv] = tuple((rng.choice(["user", "bot"]), rng.choice(["", "é", "hello"])) for _ in range(size))
        if rng.random() < 0.3:
            conversations[conv] = (("user", "hello"), ("bot", "hi"))
    rows = [(c, k, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert found(spark, rows, conversations) == plain_trie(conversations)


def test_order_of_turns_and_missing_values(spark):
    rows = [(1, None, "user", "first"), (1, 2, None, None), (1, 1, "", "x"), (2, 5, "user", "first"), (None, 1, "user", "y")]
    conversations = {1: (("user", "first"), ("", "x"), ("", "")), 2: (("user", "first"),)}
    assert found(spark, rows) == plain_trie(conversations)


def test_empty_table_and_conversations_without_turns(spark):
    assert found(spark, []) == set()
    assert found(spark, [], [4, 3]) == plain_trie({3: (), 4: ()})
