import hashlib
import random

import pytest
from brute_text import words
from pyspark.sql import functions as F

from creditpulse.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _trie(conversations):
    """The definition: every sequence of first turns with its members."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                  sum((len(members[n]) - 1) * len(words(n[-1][1])) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_nodes_match_the_definition(spark, monkeypatch, block_turns):
    monkeypatch.setattr(ct, "IDS_IN_CHUNK", 3)
    rng = random.Random(block_turns)  # the turns below are made up for this test
    conversations = {}
    for conv in rng.sample(range(-5, 200), 70):
        known = rng.choice(list(conversations.values())) if conversations and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "go on", "", "one two  three"])) for _ in range(rng.randint(0, 6))]
        conversations[conv] = known[:rng.randint(0, len(known))] + own
    conversations |= {300 + k: conversations[min(conversations)] for k in range(20)}
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = ct.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, block_turns)
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "", ""), (2, 5, "user", "b"), (None, 1, "user", "x"),
            (3, 1, "user", "long " * 100_000)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"node": F.lit("x"), "depth": F.lit(1), "words": F.lit(None)})
    alike = [("", ""), ("user", "b")]
    expected = _trie({1: [*alike, ("user", "b")], 2: alike, 3: [("user", "long " * 100_000)]})
    assert {tuple(r) for r in ct.conversation_trie(turns).collect()} == expected
    assert ct.conversation_trie(turns.limit(0)).count() == 0
