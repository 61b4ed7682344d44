"""Shards of equal row counts that each hold every source in its share of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators.ordering import with_positions

SHARDS = 16


def mixture_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Spread documents over shards by proportional stratified interleaving.

    Rows are shuffled by the seed within each source and ranked there; sorted
    by that rank as a fraction of the source, all sources advance together, so
    any stretch of the order holds them in proportion. The order is cut into
    shards whose row counts differ by one at most.

    Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0) for
    every row, repeated ones included. A null source is a source of its own;
    a null text counts as empty. Texts aren't moved, only these narrow rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    ranked = with_positions(narrow, [shuffled, "doc_id", "text_crc32"], group=["source"], name="rank")
    counts = ranked.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("source", "of")
    share = (F.col("rank") - F.lit(0.5)) / F.col("n")
    shared = ranked.join(counts, F.col("source").eqNullSafe(F.col("of"))).select(*narrow.columns, share.alias("share"))
    order = ["share", F.xxhash64("source", F.lit(seed)), "doc_id", "text_crc32"]
    placed = with_positions(shared, order, name="place", max_groups=1)
    total, place = ranked.count(), F.col("place") - 1
    return (
        placed.withColumn("shard", F.expr(f"cast((place - 1) * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", place - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .select(*narrow.columns, "shard", "slot")
    )


def documents_in_mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the law that holds is that of equal row counts."""
    placed = mixture_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "source")
