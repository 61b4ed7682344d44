"""Running word counts and page-view counts over line streams.

Each micro-batch is aggregated on its own, added to the stored result, and the
new result takes the old one's place. No streaming state grows with the
vocabulary, and a replayed batch changes nothing. Progress (which files each
batch holds) lives in the stream's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grist.plans.text import count_space_words
from grist.plans.weblog import validate_lines
from grist.streaming.common import job_folder, run_until_caught_up, start_batches, table_stream
from grist.streaming.parts import PartTable

WORD_SCHEMA = "word string, n bigint"
VIEW_SCHEMA = "reason string, province_id int, n bigint"


def _add_counts(table: PartTable, counts: DataFrame, batch_id: int) -> None:
    """Add a batch's counts (``n`` per all other columns) to the stored ones."""
    keys = [c for c in counts.columns if c != "n"]
    both = table.read(counts.sparkSession, before=batch_id).unionByName(counts)
    table.replace(both.groupBy(*keys).agg(F.sum("n").alias("n")), F.lit("all"), ["all"], batch_id)


def start_word_count(
    lines: DataFrame, result: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Stream ``lines`` (a ``line`` column) into the space-word counts stored at ``result``."""
    table = PartTable(result, WORD_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _add_counts(table, count_space_words(batch.select("line")), batch_id)

    return start_batches(lines, per_batch, checkpoint, available_now, "word_count_stream")


def read_word_counts(spark: SparkSession, result: str) -> DataFrame:
    """The running word counts: ``word, n``."""
    return PartTable(result, WORD_SCHEMA).read(spark)


def start_page_views(
    log_lines: DataFrame, result: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Stream log lines into the counts by (reason, province_id) stored at ``result``."""
    table = PartTable(result, VIEW_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch.select("line"))
        _add_counts(table, validated.groupBy("reason", "province_id").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return start_batches(log_lines, per_batch, checkpoint, available_now, "page_view_stream")


def read_page_views(spark: SparkSession, result: str) -> DataFrame:
    """The running page views per province: ``province_id, views``."""
    counts = PartTable(result, VIEW_SCHEMA).read(spark)
    return counts.where(F.col("reason").isNull()).select("province_id", F.col("n").alias("views"))


def read_reject_counts(spark: SparkSession, result: str) -> DataFrame:
    """The running reject counters beside the page views: ``reason, n``."""
    return PartTable(result, VIEW_SCHEMA).read(spark).where(F.col("reason").isNotNull()).select("reason", "n")


def word_count_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``corpus_lines`` as a stream up to its current end; return the running counts."""
    folder = job_folder(spark, "word_count_stream", os.path.join(data_dir, "corpus_lines.parquet"))
    stream = table_stream(spark, data_dir, "corpus_lines")
    result = os.path.join(folder, "result")
    run_until_caught_up(start_word_count(stream, result, os.path.join(folder, "progress"), True))
    return read_word_counts(spark, result)


def page_views_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``access_log`` as a stream up to its current end; return views per province."""
    folder = job_folder(spark, "page_view_stream", os.path.join(data_dir, "access_log.parquet"))
    stream = table_stream(spark, data_dir, "access_log")
    result = os.path.join(folder, "result")
    run_until_caught_up(start_page_views(stream, result, os.path.join(folder, "progress"), True))
    return read_page_views(spark, result)
