"""History of cells: what wrote each version and what removed it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.cells import COORDINATE, VERSION, effective_ts
from grist.operators.ordering import with_positions

HISTORY_SCHEMA = (
    "family string, qualifier string, ts bigint, value string, written_by bigint, batch_id bigint, "
    "ended_by bigint, ended_op string"
)


def row_history(cells: DataFrame, mutations: DataFrame, table_name: str, row_key: str) -> DataFrame:
    """Every version one row ever held, numbered in time order, with its writer and its end.

    Both filters reach the scans. Each cell's mutations take effect one after
    another, because what a delete removes depends on the puts before it;
    different cells are replayed by different tasks.
    """
    here = (F.col("table_name") == table_name) & (F.col("row_key") == row_key)
    stored = cells.where(here).select(*VERSION, "value").distinct()
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("op", "string"), ("batch_id", "long"), ("mutation_id", "long"))]
    changes = mutations.where(here).select(
        *COORDINATE, effective_ts().alias("ts"), "value", "op",
        F.col("batch_id").cast("long").alias("batch_id"), F.col("mutation_id").cast("long").alias("mutation_id"),
    )
    events = stored.select("*", *nothing).unionByName(changes).drop("table_name", "row_key")
    in_order = events.repartition("family", "qualifier").sortWithinPartitions(
        "family", "qualifier", F.col("batch_id").asc_nulls_first(), F.col("mutation_id").asc_nulls_first()
    )
    versions = in_order.mapInArrow(_replay, HISTORY_SCHEMA)
    order = ["ts", "family", "qualifier", F.col("batch_id").asc_nulls_first(), F.col("written_by").asc_nulls_first()]
    return with_positions(versions, order, max_groups=1).select(
        "position", "family", "qualifier", "ts", "value", "written_by", "ended_by", "ended_op"
    )


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each cell through its ordered events; a version leaves as soon as it has ended."""
    import heapq

    schema = pa.schema(
        [
            ("family", pa.string()), ("qualifier", pa.string()), ("ts", pa.int64()), ("value", pa.string()),
            ("written_by", pa.int64()), ("batch_id", pa.int64()), ("ended_by", pa.int64()), ("ended_op", pa.string()),
        ]
    )
    cell, live, newest = None, {}, []
    for batch in batches:
        done = []
        for e in batch.to_pylist():
            if (e["family"], e["qualifier"]) != cell:
                done.extend(live.values())
                cell, live, newest = (e["family"], e["qualifier"]), {}, []
            ts, by = e["ts"], e["mutation_id"]
            if e["op"] == "delete":
                if not newest:
                    continue
                ts = -heapq.heappop(newest)
            elif ts not in live:
                heapq.heappush(newest, -ts)
            if ts in live:
                done.append(live.pop(ts) | {"ended_by": by, "ended_op": e["op"]})
            if e["op"] != "delete":
                live[ts] = {
                    "family": e["family"], "qualifier": e["qualifier"], "ts": ts, "value": e["value"],
                    "written_by": by, "batch_id": e["batch_id"], "ended_by": None, "ended_op": None,
                }
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist(list(live.values()), schema)
