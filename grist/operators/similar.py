"""Pairs of texts within a small edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

_GRAM = 3
#: Texts of up to this many characters, divided by the distance, are looked up by what remains of them.
_SHORT = 64


def _shortened(texts: DataFrame, times: int) -> DataFrame:
    """``text, rest``: each text beside all that it becomes without up to ``times`` of its characters."""
    found = texts.select("text", F.col("text").alias("rest"), F.lit(1).alias("place"))
    for _ in range(times):
        # The place behind the last character takes nothing away.
        found = found.select("text", "rest", F.explode(F.sequence("place", F.char_length("rest") + 1)).alias("place"))
        found = found.withColumn("rest", F.overlay("rest", F.lit(""), "place", F.lit(1)))
    return found.select("text", "rest")


def _rarest_pieces(texts: DataFrame, most: int) -> DataFrame:
    """``text, piece``: the ``most`` three-character pieces of each text that fewest texts have."""
    ends = F.lit("\x00" * (_GRAM - 1))
    padded = F.concat(ends, "text", ends)
    pieces = F.transform(F.sequence(F.lit(1), F.char_length("text") + _GRAM - 1), lambda i: F.substring(padded, i, F.lit(_GRAM)))
    placed = texts.select("text", F.posexplode(pieces).alias("place", "piece"))
    rarity = placed.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("text").orderBy("n", "piece", "place")
    ranked = placed.join(broadcast_if_bounded(rarity), "piece").withColumn("rank", F.row_number().over(rarest))
    return ranked.where(F.col("rank") <= most).select("text", "piece")


def shared_keys(values: DataFrame, distance: int) -> DataFrame:
    """``text, key`` for different values of ``text``: two within ``distance`` edits have a key in common.

    Keys that only one text has are left out. Keys are hashes, so texts that
    aren't similar may share one too.
    """
    spoilt = _GRAM * distance
    longest = max(spoilt, _SHORT // max(1, distance))
    length = F.char_length("text")
    rests = _shortened(values.where(length <= longest), distance).select("text", F.hash("rest").alias("key"))
    # A longer text may be similar to one that is just short enough, so that one needs its pieces as well.
    pieces = _rarest_pieces(values.where(length > longest - distance), spoilt + 1)
    keyed = rests.unionByName(pieces.select("text", F.hash(F.lit("piece"), "piece").alias("key")))
    texts = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return keyed.withColumn("texts", texts).where("texts > 1").select("text", "key").distinct()


def similar_pairs(texts: DataFrame, column: str, distance: int = 2) -> DataFrame:
    """All pairs of different values within ``distance`` edits: ``a, b, distance``, with ``a < b`` in byte order.

    An edit inserts, deletes or replaces one character, so two similar texts
    become equal when up to ``distance`` characters are taken out of each. Only
    texts that have such a remainder in common are compared. Hardly any others
    do, so the work grows with the number of texts and of similar pairs.

    Long texts would leave too many remainders. There an edit spoils at most
    three of a text's three-character pieces, so of the ``3 * distance + 1``
    rarest pieces of two similar texts at least one is the same, and texts that
    share one of these are compared. So no pair is missed. Nulls have no
    partner; repeated values count once.
    """
    # Each text has about a hundred keys, so even a small table of texts is dealt out to many tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = cut_lineage(texts.select(F.col(column).alias("text")).where("text is not null").distinct().repartition(tasks, "text"))
    keyed = cut_lineage(shared_keys(values, distance))

    edits = F.levenshtein("a", "b", distance)
    near = keyed.withColumnRenamed("text", "a").join(keyed.withColumnRenamed("text", "b"), "key").where((F.col("a") < F.col("b")) & (edits >= 0))
    return near.select("a", "b").distinct().select("a", "b", edits.alias("distance"))
