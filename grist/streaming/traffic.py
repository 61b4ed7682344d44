"""A stored daily traffic report that late lines correct.

Views are kept per day, province and visitor, in one part for each day; an
increment rewrites the days that its lines belong to, in these counts and in
the report drawn from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grist.functions.text import is_blank
from grist.functions.timeparse import parse_event_time
from grist.operators.records import field, keep_rows
from grist.plans.weblog import EVENT_TIME_AT, GUID_AT, validate_lines
from grist.session import cut_lineage
from grist.streaming.common import job_folder, run_until_caught_up, start_batches, table_stream
from grist.streaming.parts import PartTable

VISITOR_SCHEMA = "day date, province_id int, guid string, views bigint"
REPORT_SCHEMA = "day date, province_id int, views bigint, visitors bigint"


def visitor_days(log_lines: DataFrame) -> DataFrame:
    """Views per day, province and visitor (null where the guid is blank) of valid lines with an event time."""
    timed = validate_lines(log_lines.select("line")).select(
        "reason",
        parse_event_time(field("_f", EVENT_TIME_AT)).cast("date").alias("day"),
        "province_id",
        F.when(~is_blank(field("_f", GUID_AT)), field("_f", GUID_AT)).alias("guid"),
    )
    counted = keep_rows(timed, F.col("reason").isNull() & F.col("day").isNotNull())
    return counted.groupBy("day", "province_id", "guid").agg(F.count(F.lit(1)).alias("views"))


def daily_report(visitors: DataFrame) -> DataFrame:
    """Views and distinct visitors per day and province."""
    return visitors.groupBy("day", "province_id").agg(F.sum("views").alias("views"), F.count("guid").alias("visitors"))


def start_daily_traffic(log_lines: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the report at ``folder`` current while log lines arrive."""
    visitors = PartTable(os.path.join(folder, "visitors"), VISITOR_SCHEMA)
    report = PartTable(os.path.join(folder, "report"), REPORT_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = cut_lineage(visitor_days(batch))
        days = [str(r["day"]) for r in new.select("day").distinct().collect()]
        both = visitors.read(spark, days, before=batch_id).unionByName(new)
        merged = both.groupBy("day", "province_id", "guid").agg(F.sum("views").alias("views"))
        visitors.replace(merged, F.col("day"), days, batch_id)
        report.replace(daily_report(visitors.read(spark, days)), F.col("day"), days, batch_id)

    return start_batches(log_lines, per_batch, checkpoint, available_now, "daily_traffic")


def read_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The report after the last increment: ``day, province_id, views, visitors``."""
    return PartTable(os.path.join(folder, "report"), REPORT_SCHEMA).read(spark)


def daily_traffic_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``access_log`` as a stream up to its current end; return the daily report."""
    folder = job_folder(spark, "daily_traffic", os.path.join(data_dir, "access_log.parquet"))
    stream = table_stream(spark, data_dir, "access_log")
    run_until_caught_up(start_daily_traffic(stream, folder, os.path.join(folder, "progress"), True))
    return read_daily_traffic(spark, folder)
