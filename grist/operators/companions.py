"""Which items stand together most often in the same groups, counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

#: Items of a group that one task pairs with as many others.
BLOCK = 500
#: Largest groups that are counted without pairing their items.
UNPAIRED = 8


def _ranked(pairs: DataFrame, of: str, top: int) -> DataFrame:
    best_first = Window.partitionBy(of).orderBy(F.col("groups").desc(), "other")
    return pairs.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)


def top_companions(members: DataFrame, top: int = 10, block: int = BLOCK, unpaired: int = UNPAIRED) -> DataFrame:
    """For each ``item``, the ``top`` others that share most groups with it: ``item, rank, other, groups``.

    ``members`` has a ``group`` and an ``item``, neither null; repeated rows
    count once. Ties go to the smaller item. Items without company are absent.

    The items of a group are paired in blocks, which spreads a large group over
    many tasks. The few largest groups aren't paired at all: each item gets a
    bit for each of them, and common bits count as common groups. An item's
    best company within these groups alone depends on its bits only, so it is
    found once for each combination of bits; no other item without a further
    common group can be among the best.
    """
    members = cut_lineage(members.select("group", "item").distinct())
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    sizes = cut_lineage(sizes)
    largest = [r["group"] for r in sizes.orderBy(F.col("n").desc(), "group").limit(unpaired).collect()]
    in_largest = F.col("group").isin(largest) if largest else F.lit(False)

    blocks = sizes.select("group", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    rest = members.where(~in_largest).join(broadcast_if_bounded(blocks, materialised=True), "group", "left")
    rest = rest.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    left = rest.select("group", F.col("item").alias("a"), own.alias("i"), F.explode(F.sequence(own, F.col("blocks") - 1)).alias("j"))
    right = rest.select("group", F.col("item").alias("b"), own.alias("j"), F.explode(F.sequence(F.lit(0), own)).alias("i"))
    pairs = left.join(right, ["group", "i", "j"]).where("i < j or a < b")
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("groups"))
    ways = [F.struct(F.col(x).alias("item"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    pairs = pairs.select(F.explode(F.array(*ways)).alias("pair"), "groups").select("pair.*", "groups")
    if not largest:
        return _ranked(pairs, "item", top).select("item", "rank", "other", "groups")

    bit = F.coalesce(*[F.when(F.col("group") == g, F.lit(1 << i)) for i, g in enumerate(largest)])
    bits = cut_lineage(members.where(in_largest).groupBy("item").agg(F.bit_or(bit).alias("bits")))
    known = broadcast_if_bounded(bits, materialised=True)
    pairs = pairs.join(known, "item", "left").join(known.withColumnsRenamed({"item": "other", "bits": "other_bits"}), "other", "left")
    common = F.coalesce(F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))), F.lit(0))
    pairs = pairs.select("item", "other", (F.col("groups") + common).alias("groups"))

    # At most 2 ** unpaired combinations, each with its first items.
    first = bits.select(F.col("bits").alias("other_bits"), F.col("item").alias("other"), F.lit(0).alias("groups"))
    first = _ranked(first, "other_bits", top + 1).drop("rank", "groups")
    combinations = bits.select("bits").distinct()
    shared = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    company = first.join(F.broadcast(combinations), shared > 0).select("bits", "other", shared.alias("groups"))
    company = _ranked(company, "bits", top + 1).drop("rank")
    alone = bits.join(F.broadcast(company), "bits").where("item <> other").select("item", "other", "groups")
    every = pairs.unionByName(alone).groupBy("item", "other").agg(F.max("groups").cast("long").alias("groups"))
    return _ranked(every, "item", top).select("item", "rank", "other", "groups")
