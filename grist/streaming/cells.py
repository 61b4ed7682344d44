"""A cell store kept current while mutation requests stream in.

The store is kept in buckets of row keys. Every micro-batch of mutations is
applied, in ``(batch_id, mutation_id)`` order, to the buckets that it touches;
the others stay as they are. A micro-batch replayed after a restart changes
nothing, so no mutation is applied twice and none is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grist.operators.cells import CELL_COLUMNS, CELL_SCHEMA, apply_mutations
from grist.streaming.common import job_folder, run_until_caught_up, start_batches, table_stream
from grist.streaming.parts import PartTable

#: Buckets of a store. A store keeps the number that it was started with.
BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("table_name", "row_key"), F.lit(buckets)).cast("string")


def current_store(spark: SparkSession, initial: DataFrame, store: str) -> DataFrame:
    """The store after the last increment, or ``initial`` before the first."""
    table = PartTable(store, CELL_SCHEMA)
    return table.read(spark) if table.increments(spark) else initial.select(*CELL_COLUMNS)


def start_cell_mutations(
    mutations: DataFrame,
    initial: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = False,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Apply each micro-batch of ``mutations`` to the store, which starts as ``initial``."""
    table = PartTable(store, CELL_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        if any(n < batch_id for n in table.increments(spark)):
            touched = [r["b"] for r in batch.select(_bucket(buckets).alias("b")).distinct().collect()]
            base = table.read(spark, touched, before=batch_id)
        else:
            touched, base = [], initial.select(*CELL_COLUMNS)
        table.replace(apply_mutations(base, batch), _bucket(buckets), touched, batch_id)
        batch.unpersist()

    return start_batches(mutations, per_batch, checkpoint, available_now, "cell_mutation_stream")


def cell_mutations_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``cell_mutations`` as a stream over ``cells``; return the current store."""
    folder = job_folder(
        spark, "cell_mutation_stream", os.path.join(data_dir, "cell_mutations.parquet"), os.path.join(data_dir, "cells.parquet")
    )
    store, progress = os.path.join(folder, "store"), os.path.join(folder, "progress")
    initial = spark.read.parquet(os.path.join(data_dir, "cells.parquet"))
    stream = table_stream(spark, data_dir, "cell_mutations")
    run_until_caught_up(start_cell_mutations(stream, initial, store, progress, available_now=True))
    return current_store(spark, initial, store)
