"""The trie of conversation prefixes against one built from Python dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridcast.llm.prefix_trie import RESULT, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [a for a in below if not any(len(b) == len(a) + 1 and b[:-1] == a for b in below)]
        saved = sum((len(members[a]) - 1) * len(a[-1][1].split()) for a in below if a)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_turns", [1, 7, 1 << 18])
def test_trie_equals_brute_force(spark, block_turns):
    rng = random.Random(3)
    rows, conversations = [], {}
    for conv in range(90):  # made-up chats; a third of them are the same
        size = 2 if conv % 3 == 0 else rng.randrange(0, 6)
        turns = [("user", "hi")] * 2 if conv % 3 == 0 else [
            (rng.choice(["user", None]), rng.choice(["hi", "hi there", "", None])) for _ in range(size)]
        order = [None, *range(1, size)] if size else []
        rows += [(conv, turn, *t, "x") for turn, t in zip(order, turns)]
        conversations[conv] = [(role or "", text or "") for role, text in turns]
    rows.append((None, 0, "user", "in no conversation", "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c, 1) for c in conversations], "conv_id long, turn int")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, block_turns)
    assert found.columns == RESULT
    assert sorted((tuple(r) for r in found.collect()), key=str) == _brute_force(conversations)


def test_repeated_turns_have_one_order(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", ""), (2, 0, "user", "b", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert [r["n_convs"] for r in found.collect()] == [2, 2, 2]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
