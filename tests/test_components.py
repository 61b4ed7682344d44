"""Connected components against a union-find over small graphs."""

import random

from grist.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        x, y = sorted((find(a), find(b)))
        parent[y] = x
    return {x: find(x) for x in parent}


def test_paths_stars_loops_and_repeats(spark):
    rng = random.Random(5)
    path = list(range(100, 140))
    rng.shuffle(path)
    edges = list(zip(path, path[1:], strict=False)) + [(7, i) for i in range(8, 60)] + [(3, 3), (1, 2), (2, 1), (1, 2)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    df = spark.createDataFrame([*edges, (None, 5), (5, None)], "a long, b long")
    assert dict(map(tuple, connected_components(df).collect())) == _expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
