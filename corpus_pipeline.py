"""From raw documents to training batches.

Toxic documents go, then later copies of repeated line runs, then all but one
of each group of near duplicates, then documents that hold test items; what is
left is put into batches. Each stage is written and the next one reads it, so
a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import batching, decontamination, line_runs, near_duplicates, tokens, toxicity
from grist.llm.storage import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the toxicity labels doesn't reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of line runs; one that was nothing but copies goes."""
    cut = line_runs.without_repeated_lines(docs)
    edited = F.col("removed_lines") > 0
    left = cut.where(~edited | (F.trim(F.coalesce("text", F.lit(""))) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(edited, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document.

    A changed word spoils as many shingles as they are long, so two words are
    compared: a copy with one word in thirty changed is still found.
    """
    return near_duplicates.without_repeated_rows(near_duplicates.without_near_duplicates(docs, width=2, similarity_percent=80))


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batch and slot of every document that is left."""
    return batching.length_batches(batching.token_counts(docs, tokens.vocabulary_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table; returns the batches."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        folder = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder.uri)
        docs = spark.read.parquet(folder.uri)
        if before:
            before.remove()
        before = folder
    return docs
