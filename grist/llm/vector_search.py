"""Nearest vectors by vantage-point trees, one for each shard of the vectors.

A node of a tree splits its vectors by their distance from one of them, the
vantage point, into a near and a far half. The triangle inequality bounds how
close a query can come to either half; a half whose bound, times a factor,
exceeds the distance of the k-th vector found so far is left out. Factor 1
gives exact results, larger ones look at less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a shard on average; a task holds one shard and one block of queries.
SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
LEAF = 128
#: Finds well over nine in ten of the true neighbours of 64-dimensional vectors.
FACTOR = 1.25


class VantagePointTree:
    """All given vectors by distance from vantage points; equal vectors share a place."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        self.ids, self.first = ids, np.append(np.flatnonzero(new), len(ids))
        self.vectors = vectors[new]
        self.root = self._split(np.arange(len(self.vectors)))

    def _split(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        # The vector farthest from an arbitrary one lies at the rim and splits best.
        start = distances(self.vectors[members[:1]], self.vectors[members])[0]
        point = self.vectors[members[int(start.argmax())]]
        away = distances(point[None], self.vectors[members])[0]
        order = np.argsort(away, kind="stable")
        half = len(order) // 2
        near, far = order[:half], order[half:]
        return point, away[near[-1]], away[far[0]], self._split(members[near]), self._split(members[far])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of each query's ``k`` nearest, without those of its own id; ties go to smaller ids."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # Of equal vectors only the k + 1 smallest ids can be among the k nearest others.
        copies = np.minimum(np.diff(self.first), k + 1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                n = copies[node]
                at = np.repeat(self.first[node] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                away = np.repeat(distances(queries[active], self.vectors[node]), n, axis=1)
                ids = np.broadcast_to(self.ids[at], away.shape)
                away = np.where(ids == own[active, None], np.inf, away)
                away, ids = np.hstack([best[active], away]), np.hstack([found[active], ids])
                order = np.lexsort((ids, away), axis=1)[:, :k]
                best[active] = np.take_along_axis(away, order, axis=1)
                found[active] = np.take_along_axis(ids, order, axis=1)
                return
            point, inner, outer, near, far = node
            away = distances(queries[active], point[None])[:, 0]
            near_first = away - inner <= outer - away
            for first, second, chosen, bound in (
                (near, far, near_first, outer - away), (far, near, ~near_first, away - inner)
            ):
                visit(first, active[chosen])
                rest, bound = active[chosen], bound[chosen]
                # The margin covers rounding, so that factor 1 stays exact.
                visit(second, rest[factor * (bound - 1e-9 * np.abs(away[chosen])) <= best[rest, -1]])

        visit(self.root, np.arange(len(queries)))
        return best, np.where(np.isinf(best), np.iinfo(np.int64).max, found)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` from each of ``b``, from the differences themselves."""
    out = np.empty((len(a), len(b)))
    step = max(1, 4_000_000 // max(1, b.size))
    for i in range(0, len(a), step):
        out[i : i + step] = np.sqrt(np.square(a[i : i + step, None] - b[None]).sum(axis=2))
    return out


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (distance).

    Both tables have ``vec_id`` and ``embedding``; a query isn't its own
    neighbour. Rows without an id and vectors that are null, empty, zero or
    hold null or non-finite components take no part, and vectors are compared
    with those of their own length. A row that repeats counts once; of a query
    id with several vectors the smallest is used.
    """
    clean = _usable(vectors).distinct()
    shards = max(1, -(-clean.count() // shard_vectors))
    asked = _usable(queries).groupBy("vec_id", F.size("vector").alias("size")).agg(F.min("vector").alias("vector"))
    asked = asked.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    held = clean.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    rows = held.withColumn("query", F.lit(False)).unionByName(asked.withColumn("query", F.lit(True)))
    rows = rows.withColumn("size", F.size("vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree = None, None
        points: list[tuple[np.ndarray, np.ndarray]] = []
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def answer() -> Iterator[pa.RecordBatch]:
            nonlocal tree
            if waiting and points:
                tree = tree or VantagePointTree(*map(np.concatenate, zip(*points, strict=True)))
                own, asking = map(np.concatenate, zip(*waiting, strict=True))
                best, found = tree.search(own, asking, k, factor)
                some = np.isfinite(best)
                columns = [np.broadcast_to(own[:, None], best.shape)[some], found[some], best[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
            waiting.clear()

        for batch in batches:
            size, shard, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "shard", "query"))
            cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(shard) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(size)], strict=True):
                if a == b:
                    continue
                if current != (size[a], shard[a]):
                    yield from answer()
                    current, tree = (size[a], shard[a]), None
                    points.clear()
                part = batch.slice(a, b - a)
                values = part.column("vector").flatten().to_numpy().reshape(b - a, size[a])
                ids = part.column("vec_id").to_numpy()
                if not query[a]:
                    points.append((ids, values))
                    continue
                for at in range(0, b - a, QUERY_BLOCK):
                    waiting.append((ids[at : at + QUERY_BLOCK], values[at : at + QUERY_BLOCK]))
                    if sum(len(w[0]) for w in waiting) >= QUERY_BLOCK:
                        yield from answer()
        yield from answer()

    tasks = max(shards, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_shard = rows.repartition(tasks, "size", "shard").sortWithinPartitions("size", "shard", "query")
    found = by_shard.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(
        """vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
