"""Vantage-point search: factor 1 is exact, the default finds nearly all."""

import os

import numpy as np

from grist.llm.vector_search import distances, nearest_embeddings, nearest_vectors


def _exact(vectors, queries, k):
    out = set()
    ids = np.array(sorted(vectors))
    values = np.array([vectors[i] for i in ids])
    for q in queries:
        away = distances(np.array([vectors[q]]), values)[0]
        order = [i for i in np.lexsort((ids, away)) if ids[i] != q][:k]
        out |= {(q, r + 1, int(ids[i]), float(away[i])) for r, i in enumerate(order)}
    return out


def test_factor_one_is_exact_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    values = np.round(rng.normal(size=(900, 6)), 1)
    values[rng.choice(900, 300, replace=False)] = values[0]
    vectors = {i: v.tolist() for i, v in enumerate(values) if v.any()}
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [1.0, None] * 3), (2003, [float("nan")] * 6), (None, [1.0] * 6), (2004, [])]
    other = {3000: [1.0, 2.0], 3001: [1.0, 3.0]}
    rows = [*vectors.items(), *list(vectors.items())[:9], *odd, *other.items()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    asked = df.where("vec_id % 50 = 0 or vec_id > 1999")
    got = {tuple(r) for r in nearest_vectors(df, asked, k=10, factor=1.0, shard_vectors=300).collect()}
    queries = [q for q in vectors if q % 50 == 0]
    assert got == _exact(vectors, queries, 10) | _exact(other, other, 10)
    assert nearest_vectors(df.limit(0), asked).collect() == []


def test_recall_of_the_default_factor(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
    got = {(r.query_id, r.vec_id) for r in nearest_embeddings(spark, folder).collect()}
    true = {(q, v) for q, _, v, _ in _exact(vectors, [q for q in vectors if q % 100 == 0], 10)}
    assert len(got) == len(true)
    assert len(got & true) >= 0.95 * len(true)
