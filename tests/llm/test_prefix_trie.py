"""The prefix trie against one built from nested dictionaries, with blocks of several sizes."""

import hashlib
import random

import pytest

from grist.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(conversations):
    members = {}
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c in convs if conversations[c] == path))
        parent = min(members[path[:-1]]) if path else None
        nodes[path] = (min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(map(str, nodes.values()))


def _conversations(seed):
    """Made-up conversations of few different turns; many begin alike, end early or repeat."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "é日"), ("assistant", "yes"), ("u", "serhi"), ("", "")]
    said = {c: tuple(rng.choices(turns, [9, 3, 2, 1, 1], k=rng.choice([0, 1, 2, 3, 4, 7]))) for c in rng.sample(range(1000), 150)}
    return said | {2000 + i: turns[0:1] * 40 for i in range(3)} | {2004: tuple(turns[0:1] * 39 + turns[1:2])}


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_trie_matches_nested_search(spark, block):
    conversations = {c: tuple(said) for c, said in _conversations(block).items()}
    rows = [(c, n or None, role or None, text or None, "x") for c, said in conversations.items() for n, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(str(tuple(r)) for r in prefix_trie(turns, ids, block).collect()) == _expected(conversations)


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    assert [r.n_convs for r in prefix_trie(none, spark.createDataFrame([(4,), (None,)], "conv_id long")).collect()] == [1]
    rows = [(1, None, "user", "a", ""), (1, 0, None, "b", ""), (1, 0, None, "b", ""), (None, 0, "user", "a", "")]
    assert sorted(r.depth for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 1, 2, 3]
