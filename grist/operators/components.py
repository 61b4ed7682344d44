"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is the smallest node reachable.

    Each round links every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of them, until each
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path, the edges never outnumber the
    given ones, and a node with very many edges is only ever reduced to a
    minimum or joined, never gathered. Rows with a null end are ignored.
    """
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    loops = links.where("u = v").select("u")
    links = cut_lineage(_downward(links))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _downward(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(_downward(small.unionByName(least.select("u", F.col("m").alias("v")))))
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if now == seen:
            break
        seen = now
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component"))
    every = found.unionByName(centres).unionByName(alone)
    return every.groupBy("node").agg(F.min("component").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    ends = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return ends.distinct()
