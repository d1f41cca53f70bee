"""Tries of conversations against plain prefix counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    leaves, saved, children = Counter(), Counter(), Counter()
    for node in members:
        children[node[:-1]] += bool(node)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return Counter((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node],
                    leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
                   for node, inside in members.items())


@pytest.mark.parametrize("most", [3, 40, 10_000])
def test_nodes_are_the_shared_beginnings(spark, most):
    rng = random.Random(most)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "so?"])) for _ in range(rng.randint(0, 5))]
                     for c in range(60)}
    conversations |= {c: [("user", "the same")] * 30 for c in range(100, 130)}
    conversations |= {c: [("user", "the same")] * 12 + [("user", str(c))] for c in range(130, 140)}
    rows = [(c, t, role, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in [*conversations, 0]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), every, most)
    assert Counter(map(tuple, found.collect())) == plain(conversations)


def test_odd_conversations(spark):
    turns = spark.createDataFrame([(1, None, None, None, 0), (1, 2, "a", "b", 0), (None, 1, "ab", "", 0)], SCHEMA)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    assert found == {(1, 0): 2, (1, 1): 1, (1, 2): 1, (None, 1): 1}
    assert prefix_trie(turns.limit(0)).count() == 0
