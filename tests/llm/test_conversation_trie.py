import hashlib
from collections import defaultdict

import numpy as np

from urbanflow.llm import conversation_trie

SCHEMA = "conv bigint, position int, role string, text string, x int"


def plain_trie(conversations):
    """The same nodes from a dictionary of all prefixes."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


def found(spark, conversations):
    rows = [(c, at + 1, *turn, 0) for c, turns in conversations.items() for at, turn in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv bigint")
    nodes = conversation_trie.conversation_trie(everyone, spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


def test_equals_a_dictionary_of_prefixes(spark, rng):
    # made-up turns, few enough for many shared openings
    some = {c: [(rng.choice("ua"), rng.choice(["", "a", "bcd", "é😀"])) for _ in range(rng.randint(0, 6))] for c in rng.sample(range(100_000), 300)}
    some |= {c: [("u", "same")] * 5 for c in range(200_000, 200_080)}
    some |= {300_000 - k: [("u", "nested")] * k for k in range(12)}
    some |= {c: [("u", str(k)) for k in range(600)] for c in (400_001, 400_002)}
    assert found(spark, some) == plain_trie(some)


def test_a_full_sketch_changes_no_node(spark, rng, monkeypatch):
    some = {c: [("u", rng.choice("abc")) for _ in range(rng.randint(0, 5))] + [("a", str(c))] * 3 for c in range(60)}
    monkeypatch.setattr(conversation_trie, "repeated_cells", lambda rows: np.full((2, conversation_trie.CELLS // 8), 255, np.uint8))
    assert found(spark, some) == plain_trie(some)


def test_one_conversation_and_none(spark):
    assert found(spark, {7: []}) == plain_trie({7: []})
    assert found(spark, {7: [("u", "a"), ("a", "b")]}) == plain_trie({7: [("u", "a"), ("a", "b")]})
    assert found(spark, {}) == []
