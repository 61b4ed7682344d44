"""Incremental loads of the tracking log into the typed page-view table.

Each run takes the lines received after the previous run's high-water mark
``(received_at, line_id)``, loads the valid ones as typed rows (partitioned by
event day) and quarantines the rejected ones with their reason. A run writes
into folders of its own and becomes visible only when its run record - which
names those folders and the new high-water mark - is committed. A run that
fails before that leaves nothing visible, and the next run starts again from
the last committed mark, so no line is loaded twice or missed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators.records import keep_rows
from grist.plans.weblog import validate_lines, typed_lines
from grist.session import cut_lineage
from grist.streaming.common import job_folder, list_committed

RUN_PREFIX = "run="
RUN_SCHEMA = "run bigint, mark_received_at timestamp_ntz, mark_line_id bigint, data string, quarantine string, rows bigint"
TABLE_SCHEMA = (
    "line_id bigint, received_at timestamp_ntz, url string, guid string, ip string, "
    "province_id int, city_id int, event_time timestamp_ntz, event_date date"
)
QUARANTINE_SCHEMA = "line_id bigint, file_name string, received_at timestamp_ntz, line string, reason string"


def committed_runs(spark: SparkSession, table: str) -> DataFrame | None:
    """The committed run records of the table at ``table``, or None before the first run."""
    runs = list_committed(spark, os.path.join(table, "_runs"), RUN_PREFIX)
    if not runs:
        return None
    return spark.read.schema(RUN_SCHEMA).parquet(*[p for _, p in runs])


def ingest_run(spark: SparkSession, log: DataFrame, table: str, until=None) -> int:
    """Load the lines received after the high-water mark (and not after ``until``).

    Returns the number of lines the run consumed (0 when nothing was new).
    """
    runs = committed_runs(spark, table)
    new = log.select("line_id", "file_name", "received_at", "line")
    number = 0
    if runs is not None:
        last = runs.orderBy(F.col("run").desc()).first()
        number = last["run"] + 1
        mark_at = F.lit(str(last["mark_received_at"])).cast("timestamp_ntz")
        mark_id = F.lit(last["mark_line_id"]).cast("bigint")
        after = (F.col("received_at") > mark_at) | (
            (F.col("received_at") == mark_at) & (F.col("line_id") > mark_id)
        )
        new = new.where(after)
    if until is not None:
        new = new.where(F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
    # One snapshot of the slice feeds the mark and both outputs, so lines that
    # arrive while the run is writing cannot slip between them. It is taken of
    # parsed lines, so each is split once; only rejected ones keep their text.
    rejected = F.col("reason").isNotNull()
    texts = [F.when(rejected, F.col(name)).alias(name) for name in ("file_name", "line")]
    new = cut_lineage(typed_lines(validate_lines(new), "reason", *texts, rejected=True))
    high = new.agg(F.max(F.struct("received_at", "line_id")).alias("m"), F.count(F.lit(1)).alias("n")).first()
    if high["n"] == 0:
        return 0
    tag = f"{number:06d}-{uuid.uuid4().hex[:8]}"
    data = os.path.join(table, "data", f"load={tag}")
    quarantine = os.path.join(table, "quarantine", tag)
    # Rebalancing gives a small day one file and splits a large one over several tasks.
    typed = keep_rows(new, ~rejected).drop("reason", "file_name", "line")
    typed.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(data)
    keep_rows(new, rejected).select(
        "line_id", "file_name", "received_at", "line", "reason"
    ).write.mode("errorifexists").parquet(quarantine)
    record = spark.createDataFrame(
        [(number, high["m"]["received_at"], high["m"]["line_id"], data, quarantine, high["n"])], RUN_SCHEMA
    )
    record.coalesce(1).write.mode("errorifexists").parquet(os.path.join(table, "_runs", f"{RUN_PREFIX}{number}"))
    return int(high["n"])


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The typed page-view table as committed runs left it."""
    runs = committed_runs(spark, table)
    if runs is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    paths = [r["data"] for r in runs.select("data").collect()]
    loads = spark.read.schema(TABLE_SCHEMA).option("basePath", os.path.join(table, "data")).parquet(*paths)
    return loads.drop("load")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines of all committed runs, with their reason."""
    runs = committed_runs(spark, table)
    if runs is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    paths = [r["quarantine"] for r in runs.select("quarantine").collect()]
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)


def log_ingest_incremental(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """Load ``access_log`` in ``runs`` arrival slices (by received day); return the table.

    Calling it again resumes from the last committed mark and loads only
    lines that arrived since.
    """
    source = os.path.join(data_dir, "access_log.parquet")
    table = job_folder(spark, "log_ingest", source)
    log = spark.read.parquet(source)
    days = [
        r["d"]
        for r in log.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()
    ]
    step = max(1, len(days) // runs)
    for day in days[step - 1 :: step][: runs - 1]:
        ingest_run(spark, log, table, until=f"{day} 23:59:59.999999")
    ingest_run(spark, log, table)
    return read_loaded(spark, table)
