"""Visits handed on as soon as they have ended, while the log still arrives.

Lines arrive in ``received_at`` order, which is the stream's clock. A line is
late, and left out, when it was received more than ``lateness`` after its event
time. So once the clock is further past a visit's last line than that and the
longest gap within a visit, no line can join it any more, and it is final.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grist.operators.records import keep_rows
from grist.plans.visitors import SESSION_GAP_MINUTES, join_pieces, visit_pieces, visits_of
from grist.plans.weblog import validate_lines
from grist.session import cut_lineage
from grist.streaming.common import job_folder, run_until_caught_up, start_batches, table_stream
from grist.streaming.parts import PartTable

VISIT_SCHEMA = "guid string, visit_start timestamp_ntz, visit_end timestamp_ntz, views bigint, exit_url string"
_LINE = "struct<at: timestamp_ntz, line_id: bigint, url: string>"
OPEN_SCHEMA = f"guid string, first {_LINE}, last {_LINE}, n bigint"


def on_time(log_lines: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Visitors' lines that were received in time."""
    lines = visits_of(validate_lines(log_lines.select("line_id", "received_at", "line")), "received_at")
    latest = F.col("at") + F.expr(f"interval {lateness_hours} hours")
    return keep_rows(lines, F.col("received_at").cast("timestamp_ntz") <= latest)


def _as_visits(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "guid",
        F.col("first.at").alias("visit_start"),
        F.col("last.at").alias("visit_end"),
        F.col("n").alias("views"),
        F.col("last.url").alias("exit_url"),
    )


def start_visits(
    log_lines: DataFrame, folder: str, checkpoint: str, available_now: bool = False, lateness_hours: int = 2
) -> StreamingQuery:
    """Add visits to the ended ones at ``folder`` as they end.

    Only open visits are carried from one micro-batch to the next, each as one
    row, so a batch costs what its lines and the open visits do. Ended visits
    are written once, in a part of their own for each batch.
    """
    still_open = PartTable(os.path.join(folder, "open"), OPEN_SCHEMA)
    ended = PartTable(os.path.join(folder, "ended"), VISIT_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clock = batch.agg(F.max(F.col("received_at").cast("timestamp_ntz"))).first()[0]
        if clock is None:
            return
        new = visit_pieces(on_time(batch, lateness_hours))
        both = still_open.read(batch.sparkSession, before=batch_id).unionByName(new)
        visits = cut_lineage(join_pieces(both).select("guid", "first", "last", "n"))
        wait = F.expr(f"interval {60 * lateness_hours + SESSION_GAP_MINUTES} minutes")
        is_over = F.col("last.at") + wait < F.lit(clock).cast("timestamp_ntz")
        part = str(batch_id)
        # The open visits go last: until they are replaced, a restart can do the whole batch again.
        ended.replace(_as_visits(visits.where(is_over)), F.lit(part), [part], batch_id)
        still_open.replace(visits.where(~is_over), F.lit("all"), ["all"], batch_id)

    return start_batches(log_lines, per_batch, checkpoint, available_now, "visits")


def read_visits(spark: SparkSession, folder: str, include_open: bool = False) -> DataFrame:
    """Ended visits, which never change, and on request the open ones as they are so far."""
    visits = PartTable(os.path.join(folder, "ended"), VISIT_SCHEMA).read(spark)
    if include_open:
        visits = visits.unionByName(_as_visits(PartTable(os.path.join(folder, "open"), OPEN_SCHEMA).read(spark)))
    return visits.select("guid", "visit_start", "visit_end", "views", "exit_url")


def visits_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``access_log`` as a stream; return all visits, as the end of the input ends the open ones."""
    folder = job_folder(spark, "visits", os.path.join(data_dir, "access_log.parquet"))
    stream = table_stream(spark, data_dir, "access_log")
    run_until_caught_up(start_visits(stream, folder, os.path.join(folder, "progress"), available_now=True))
    return read_visits(spark, folder, include_open=True)
