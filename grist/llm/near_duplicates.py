"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

A document's signature holds 40 MinHash values of 12 bits each in 8 chunks of
5 values. Two signatures that differ in at most 15 values differ in at most
one value of some chunk (pigeonhole), so each chunk is looked up with every
single value left out: 40 keys a document find all such pairs.

An odd sketch of the whole set (for each of 1024 bins, whether it holds an odd
number of shingles) goes with it. Two sketches differ in no more bits than the
sets do in shingles, so it rules out pairs without losing any. What is left is
confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import wordhash
from grist.operators.components import connected_components
from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

CHUNKS, VALUES, BITS = 8, 5, 12
BINS = 1024
#: Keys find all pairs up to this signature distance, and nearly all beyond it.
GUARANTEED_DISTANCE = 2 * CHUNKS - 1
#: Pairs further apart are not confirmed; at a similarity of 0.8 that is fewer than one pair in 100,000.
MOST_DISTANCE = 20
#: Least similarity that the signature covers: of pairs at 80 %, fewer than 1 in 10,000 are lost, at 60 % about a tenth.
LEAST_PERCENT = 80

_rng = np.random.default_rng(20240607)
_FLIPS = _rng.integers(0, 1 << 63, CHUNKS * VALUES, dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 63, CHUNKS * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.in_slices(batches, "text"):
            sets = wordhash.shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            sums = np.zeros((2, len(sets)), np.uint64)
            chunks = np.zeros((len(sets), CHUNKS), np.uint64)
            odd = np.zeros((len(sets), BINS), bool)
            if len(some):
                every = np.concatenate([sets[i] for i in some])
                starts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
                sums[0, some] = np.add.reduceat(every, starts)
                sums[1, some] = np.add.reduceat(wordhash.mix(every), starts)
                bins = np.repeat(some, sizes[some]) * BINS + (every >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
                odd = (np.bincount(bins, minlength=odd.size) % 2 == 1).reshape(odd.shape)
                for i in range(CHUNKS * VALUES):
                    least = np.minimum.reduceat((every ^ _FLIPS[i]) * _FACTORS[i], starts)
                    value = wordhash.mix(least) >> np.uint64(64 - BITS)
                    chunks[some, i // VALUES] |= value << np.uint64(BITS * (i % VALUES))
            lists = [chunks.reshape(-1), np.packbits(odd, axis=1).reshape(-1).view(np.uint64)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    _signed(sums[0]),
                    _signed(sums[1]),
                    *(
                        pa.ListArray.from_arrays(pa.array(np.linspace(0, len(x), len(sets) + 1).astype(np.int32)), _signed(x))
                        for x in lists
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "chunks", "odd"],
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.in_slices(batches, "text"):
            sets = wordhash.shingle_sets(batch.column("text"), width)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate(sets)))],
                ["doc_id", "shingles"],
            )

    return run


def _keys(chunks: str) -> Column:
    """Every chunk with each of its values left out, marked with the chunk's number."""
    masks = [((1 << BITS * VALUES) - 1) & ~(((1 << BITS) - 1) << BITS * i) for i in range(VALUES)]
    left_out = ", ".join(f"{m}L" for m in masks)
    return F.expr(
        f"flatten(transform({chunks}, (c, i) -> transform(array({left_out}), m -> (c & m) | shiftleft(cast(i as long), 60))))"
    )


def _distance(a: str, b: str) -> Column:
    """Number of differing values of two signatures: each value's bits are folded onto its lowest one."""
    ones = sum(1 << BITS * i for i in range(VALUES))
    parts = []
    for i in range(CHUNKS):
        x = f"({a}[{i}] ^ {b}[{i}])"
        x6 = f"({x} | shiftrightunsigned({x}, 6))"
        x3 = f"({x6} | shiftrightunsigned({x6}, 3))"
        parts.append(f"bit_count(({x3} | shiftrightunsigned({x3}, 1) | shiftrightunsigned({x3}, 2)) & {ones}L)")
    return F.expr(" + ".join(parts))


def _possible(percent: int) -> Column:
    """Whether two classes (columns ending in 1 and 2) can be similar enough, cheapest tests first."""
    sizes = F.expr(f"100 * least(n1, n2) >= {percent} * greatest(n1, n2)")
    differing = " + ".join(f"bit_count(odd1[{i}] ^ odd2[{i}])" for i in range(BINS // 64))
    # Sets of n1 and n2 shingles with d in only one of them have similarity (n1 + n2 - d) / (n1 + n2 + d).
    odd = F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (n1 + n2)")
    return sizes & odd & (_distance("chunks1", "chunks2") <= MOST_DISTANCE)


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable over links) and ``kept``
    (whether that is the row's own). Words are runs of bytes other than ASCII
    white space, with A-Z lower-cased. Null, empty and blank texts have no
    shingles and no links. A repeated id is linked by each of its texts; a
    null id takes no part in links and stays. Other columns are ignored.

    Equal sets are one class from the start, so exact copies cost no
    comparison. Within a key, classes are first compared only with the one
    that shares its keys with most others, which is the likely original of a
    group of edited copies. Then those in other components are compared, so a
    large group of near copies doesn't meet all against all. Keys find every
    pair up to a signature distance of 15; of the links at exactly 80 %, fewer
    than 1 in 10,000 are further apart and may be lost.

    Raises ``ValueError`` for a ``similarity_percent`` under 80, where the
    signature would miss links.
    """
    if similarity_percent < LEAST_PERCENT:
        raise ValueError(f"similarity_percent must be at least {LEAST_PERCENT}, as signatures miss links below it; got {similarity_percent}")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(
        rows.mapInArrow(
            _signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, chunks array<long>, odd array<long>"
        )
    )
    classes = cut_lineage(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.min("chunks").alias("chunks"), F.min("odd").alias("odd"))
    )
    sketches = classes.select("node", F.col("n_shingles").alias("n"), "chunks", "odd")
    keyed = classes.select("node", F.explode(_keys("chunks")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    in_key = cut_lineage(keyed.join(shared, "key"))
    known = in_key.groupBy("node").agg(F.sum("n").alias("known"))
    lead = in_key.join(known, "node").groupBy("key").agg(F.max(F.struct("known", (-F.col("node")).alias("node"))).alias("lead"))
    led = in_key.join(lead.select("key", (-F.col("lead.node")).alias("a")), "key")
    possible = _with_sketches(_with_sketches(_pairs(led).distinct(), sketches, "a", "1"), sketches, "b", "2")
    tried = cut_lineage(possible.where(_possible(similarity_percent)).select("a", "b").distinct())
    links = _confirmed(rows, tried, width, similarity_percent)
    part = cut_lineage(connected_components(links))

    placed = in_key.select("key", "node").join(part.withColumnRenamed("component", "c"), "node", "left")
    placed = placed.withColumn("c", F.coalesce("c", "node"))
    mixed = placed.groupBy("key", "c").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    mixed = mixed.agg(F.max(F.struct("n", "c")).alias("most"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    placed = cut_lineage(placed.join(mixed.select("key", F.col("most.c").alias("most")), "key").join(sketches, "node"))
    # Only what isn't in a key's largest component looks for others there.
    named = ("node", "c", "n", "odd", "chunks")
    left = placed.where("c <> most").select("key", *[F.col(x).alias(f"{x}1") for x in named])
    right = placed.select("key", "most", *[F.col(x).alias(f"{x}2") for x in named])
    apart = (left.key == right.key) & F.expr("c1 < c2 or c2 = most")
    rest = left.join(right, apart & _possible(similarity_percent)).select(F.col("node1").alias("a"), F.col("node2").alias("node"))
    rest = cut_lineage(_pairs(rest).distinct().join(tried, ["a", "b"], "left_anti"))
    more = _confirmed(rows, rest, width, similarity_percent)
    if not more.isEmpty():
        part = cut_lineage(connected_components(links.unionByName(more)))

    ids = (
        classes.select("set_a", "set_b", F.col("n_shingles").alias("n"), "node")
        .join(part, "node", "left")
        .select("set_a", "set_b", "n", F.coalesce("component", "node").alias("component_id"))
    )
    same = (signed.set_a == ids.set_a) & (signed.set_b == ids.set_b) & (signed.n_shingles == ids.n)
    return (
        signed.join(ids, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def _with_sketches(pairs: DataFrame, sketches: DataFrame, end: str, mark: str) -> DataFrame:
    named = {c: f"{c}{mark}" for c in ("n", "chunks", "odd")} | {"node": end}
    return pairs.join(sketches.withColumnsRenamed(named), end)


def _pairs(df: DataFrame) -> DataFrame:
    return df.where("a <> node").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))


def _confirmed(rows: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough, written once."""
    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = cut_lineage(
        rows.join(broadcast_if_bounded(named), "doc_id", "left_semi").mapInArrow(
            _sets(width), "doc_id long, shingles array<long>"
        )
    )
    both = pairs.join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "of_b"}), "b").join(
        sets.withColumnsRenamed({"doc_id": "a", "shingles": "of_a"}), "a"
    )
    common = both.withColumn("common", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    enough = F.expr(f"100 * common >= {percent} * (size(of_a) + size(of_b) - common)")
    return cut_lineage(common.where(enough).select("a", "b").distinct())


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest id."""
    groups = near_duplicate_groups(docs, width, similarity_percent)
    extra = groups.where(~F.col("kept")).select(F.col("doc_id")).distinct()
    return docs.join(broadcast_if_bounded(extra), "doc_id", "left_anti").select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text; rows with a null id stay."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    again = cut_lineage(ids)
    if again.isEmpty():
        return docs
    again = broadcast_if_bounded(again, materialised=True)
    once = docs.join(again, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def documents_by_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, over two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)
