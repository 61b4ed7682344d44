"""Hourly page views per province by event time, each hour closed after a lateness allowance.

A valid line with a readable event time belongs to the hour containing it.
It is late, and left out, when it was received more than ``lateness`` after
its hour ended; that rule depends on the line alone, so the result does not
depend on how the stream is cut into increments. Lines arrive in
``received_at`` order, which is the stream's clock: once it has passed an
hour's end plus the allowance, no line can be added to that hour, and the hour
moves from the open hours to the closed ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grist.functions.timeparse import parse_event_time
from grist.operators.records import field, keep_rows
from grist.plans.weblog import EVENT_TIME_AT, validate_lines
from grist.session import cut_lineage
from grist.streaming.common import as_instant, job_folder, run_until_caught_up, start_batches, table_stream
from grist.streaming.parts import PartTable

CLOSED_SCHEMA = "window_start timestamp_ntz, province_id int, views bigint"
OPEN_SCHEMA = "window_start timestamp_ntz, province_id int, deadline_ms bigint, views bigint"


def countable_lines(log_lines: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Valid, timed, on-time lines: ``window_start, province_id, received, deadline_ms``.

    Rows are selected with ``keep_rows`` so that the split and the event-time
    parsing are computed once per line rather than inlined into each filter.
    """
    validated = validate_lines(log_lines.select("received_at", "line"))
    event_time = parse_event_time(field("_f", EVENT_TIME_AT))
    window_start = F.date_trunc("hour", event_time).cast("timestamp_ntz")
    rows = keep_rows(validated, F.col("reason").isNull()).select(
        window_start.alias("window_start"),
        "province_id",
        F.col("received_at").cast("timestamp_ntz").alias("received_ntz"),
    )
    rows = rows.withColumn("deadline", F.col("window_start") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS"))
    kept = keep_rows(rows, F.col("window_start").isNotNull() & (F.col("received_ntz") <= F.col("deadline")))
    return kept.select(
        "window_start",
        "province_id",
        (F.unix_micros(as_instant("deadline")) / 1000).cast("bigint").alias("deadline_ms"),
    )


def start_hourly_views(
    log_lines: DataFrame, folder: str, checkpoint: str, available_now: bool = False, lateness_hours: int = 2
) -> StreamingQuery:
    """Keep the hourly views at ``folder`` current while log lines arrive.

    Each micro-batch adds its counts to the open hours, and those whose
    deadline the latest ``received_at`` has passed join the closed hours, kept
    in one part for each day. So the cost of a batch follows its lines and the
    open hours, not the batches before it.
    """
    still_open = PartTable(os.path.join(folder, "open"), OPEN_SCHEMA)
    closed = PartTable(os.path.join(folder, "closed"), CLOSED_SCHEMA)
    hour = ["window_start", "province_id"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        received = as_instant(F.col("received_at").cast("timestamp_ntz"))
        clock = batch.agg(F.max(F.unix_micros(received))).first()[0]
        if clock is None:
            return
        new = countable_lines(batch, lateness_hours).groupBy(*hour, "deadline_ms").agg(F.count(F.lit(1)).alias("views"))
        both = still_open.read(spark, before=batch_id).unionByName(new)
        sums = cut_lineage(both.groupBy(*hour, "deadline_ms").agg(F.sum("views").alias("views")))
        is_over = F.col("deadline_ms") * 1000 < clock

        day = F.to_date("window_start")
        over = sums.where(is_over).select(*hour, "views")
        days = [str(r["day"]) for r in over.select(day.alias("day")).distinct().collect()]
        total = closed.read(spark, days, before=batch_id).unionByName(over).groupBy(*hour).agg(F.sum("views").alias("views"))
        # The open hours go last: until they are replaced, a restart can do the whole batch again.
        closed.replace(total, day, days, batch_id)
        still_open.replace(sums.where(~is_over), F.lit("all"), ["all"], batch_id)

    return start_batches(log_lines, per_batch, checkpoint, available_now, "hourly_page_views")


def read_hourly_views(spark: SparkSession, folder: str, include_open: bool = True) -> DataFrame:
    """Closed hours, which are final, plus (optionally) the open ones with their counts so far."""
    hours = PartTable(os.path.join(folder, "closed"), CLOSED_SCHEMA).read(spark)
    if not include_open:
        return hours
    still_open = PartTable(os.path.join(folder, "open"), OPEN_SCHEMA).read(spark)
    both = hours.unionByName(still_open.drop("deadline_ms"))
    return both.groupBy("window_start", "province_id").agg(F.sum("views").alias("views"))


def hourly_page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``access_log`` as a stream; return every hour counted so far.

    Hours whose allowance has not yet passed at the end of the available input
    are included with their counts so far, so the result covers all input
    consumed.
    """
    folder = job_folder(spark, "hourly_page_views", os.path.join(data_dir, "access_log.parquet"))
    stream = table_stream(spark, data_dir, "access_log")
    run_until_caught_up(start_hourly_views(stream, folder, os.path.join(folder, "progress"), available_now=True))
    return read_hourly_views(spark, folder)
