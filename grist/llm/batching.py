"""Length buckets that waste the least padding, and token-budget batches inside them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import tokens, wordhash
from grist.operators.ordering import with_positions
from grist.session import cut_lineage

BUCKETS = 16
#: Padded tokens of a batch at most, unless one document alone is longer.
BATCH_TOKENS = 65_536


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text, an end token included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_encoder(vocabulary)
        for batch in wordhash.in_slices(batches, "text"):
            texts = encoder.encode(batch.column("text").cast(pa.large_binary()).to_pylist())
            sizes = pa.array([len(x) // 4 + 1 for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes], ["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_tokens long")


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Ends of the length ranges (indexes of their last bins) with the least padded total.

    ``longest`` holds each bin's greatest length, ascending. The cost of a
    range is its number of documents times its greatest length; what the
    documents hold themselves is the same for every choice.
    """
    n = len(longest)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = longest * before[1:]
    choices = []
    for _ in range(min(buckets, n) - 1):
        choice, best = np.zeros(n, np.int64), cost.copy()
        for j in range(1, n):
            total = cost[:j] + longest[j] * (before[j + 1] - before[1 : j + 1])
            i = int(total.argmin())
            if total[i] < best[j]:
                choice[j], best[j] = i + 1, total[i]
        choices.append(choice)
        cost = best
    ends, j = [n - 1], n - 1
    for choice in reversed(choices):
        if choice[j]:
            j = int(choice[j]) - 1
            ends.append(j)
    return ends[::-1]


def length_batches(
    lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Put every row of ``lengths`` (``doc_id``, ``n_tokens`` of 1 or more) into a batch.

    The histogram of all lengths keeps 9 leading bits of each, so it has a few
    thousand bins at any corpus size. Returned are ``doc_id``, ``n_tokens``,
    ``bucket``, ``padded_tokens`` (the bucket's greatest length), ``batch``
    (numbered over all buckets) and ``slot`` in the batch. Only the last batch
    of a bucket may hold fewer documents. Documents come in an order set by
    the seed; repeated and null ids take a place for each row.
    """
    lengths = cut_lineage(lengths.select("doc_id", "n_tokens"))
    shift = "greatest(0, length(bin(n_tokens)) - 9)"
    step = F.expr(f"shiftleft(shiftright(n_tokens - 1, {shift}), {shift})")
    bins = lengths.groupBy(step.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.max("n_tokens").alias("longest"))
    found = sorted((r["longest"], r["n"]) for r in bins.collect())
    if not found:
        return lengths.selectExpr(
            "doc_id", "n_tokens", "0 as bucket", "n_tokens as padded_tokens", "n_tokens as batch", "n_tokens as slot"
        )
    longest, counts = (np.array(x, np.int64) for x in zip(*found, strict=True))
    bucket = padded = rows = first = None
    at = batches = 0
    for i, end in enumerate(best_boundaries(longest, counts, buckets)):
        top, inside = int(longest[end]), int(counts[at : end + 1].sum())
        each = max(1, batch_tokens // top)
        fits = F.col("n_tokens") <= top
        values = [F.lit(i), F.lit(top).cast("long"), F.lit(each).cast("long"), F.lit(batches).cast("long")]
        if bucket is None:
            bucket, padded, rows, first = (F.when(fits, v) for v in values)
        else:
            bucket, padded, rows, first = (
                c.when(fits, v) for c, v in zip((bucket, padded, rows, first), values, strict=True)
            )
        batches += -(-inside // each)
        at = end + 1
    placed = with_positions(
        lengths.withColumn("bucket", bucket),
        [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "n_tokens"],
        group=["bucket"],
        max_groups=buckets,
    )
    place = F.col("position") - 1
    return placed.select(
        "doc_id",
        "n_tokens",
        "bucket",
        padded.alias("padded_tokens"),
        (first + F.floor(place / rows)).cast("long").alias("batch"),
        (place % rows).alias("slot"),
    )


def documents_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and slot of every document for training on padded batches."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_batches(token_counts(docs, tokens.vocabulary_path()))
