"""Sorted output at any size: range partitioning, positions, bucketed files.

A total order is built with ``repartitionByRange`` plus
``sortWithinPartitions``: every task sorts one contiguous key range, so no
task ever holds the whole data set, and part files read in name order give
the total order. Positions (1-based row numbers in that order) come from
``monotonically_increasing_id`` - partition index and row index inside the
partition - plus per-partition offsets from a small count table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def sort_in_ranges(
    df: DataFrame,
    order: Sequence[Column | str],
    num_partitions: int | None = None,
    split_ties: bool = True,
) -> DataFrame:
    """Range-partition on ``order`` and sort each partition, giving a total order.

    With ``split_ties`` a row id taken before the shuffle is appended to the
    range key, so even a single value repeated across a large share of the
    rows is spread over several tasks; rows equal in ``order`` may then come
    out in any order among themselves.
    """
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keys = list(order)
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys.append(F.col("_tie"))
    ranged = df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
    return ranged.drop("_tie") if split_ties else ranged


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` within ``group``.

    ``group`` columns lead the sort, so each group's rows are contiguous.
    Null is a group of its own. The sorted, numbered data is written once to
    the session's checkpoint folder, because range boundaries are sampled anew
    when a plan runs again; positions are then offsets from a table with one
    row per (partition, group). That table is broadcast - directly when
    ``max_groups`` bounds the number of groups, after a size check otherwise.
    """
    keys = [F.col(g) for g in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = sort_in_ranges(df, keys, num_partitions)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    numbered = cut_lineage(numbered)

    counts = numbered.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_pid", *group, "_offset", "_first"
    )
    # One offset row per (partition, group): with a known number of groups the
    # table is provably small; otherwise its size is checked first.
    offsets = offsets.select("_offset", "_first", *[F.col(c).alias(f"_o{i}") for i, c in enumerate(["_pid", *group])])
    small = F.broadcast(offsets) if max_groups is not None else broadcast_if_bounded(offsets)
    same = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(["_pid", *group])]
    joined = numbered.join(small, reduce(and_, same))
    pos = F.col("_offset") + (F.col("_local") - F.col("_first")) + 1
    own = ["_mid", "_pid", "_local", "_offset", "_first", *[f"_o{i}" for i in range(len(same))]]
    return joined.withColumn(name, pos.cast("bigint")).drop(*own)
