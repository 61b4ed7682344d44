"""Traffic reports over the tracking log: unusual hours, shared audiences, important pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.functions.text import is_blank
from grist.functions.timeparse import parse_event_time
from grist.operators.importance import link_importance
from grist.operators.records import field, keep_rows
from grist.plans import sqlbits as q
from grist.plans.visitors import visits_of
from grist.plans.weblog import EVENT_TIME_AT, LOG_TABLE, REFERER_AT, URL_AT, VALIDATED_SQL, validate_lines
from grist.session import cut_lineage
from grist.sources.tables import read_table

#: Hours that an hour is measured against, and how many spreads it may differ.
USUAL_HOURS = 168
MOST_SPREADS = 5
FIRST_PERIOD = (date(2026, 3, 1), date(2026, 3, 7))
SECOND_PERIOD = (date(2026, 3, 8), date(2026, 3, 14))
#: Entries of a visitor summary as a power of two; 2 ** 14 give a standard error of 0.8 %.
SUMMARY_SIZE = 14


def hourly_views(validated: DataFrame) -> DataFrame:
    """Valid lines with a readable event time per province and clock hour."""
    timed = validated.select("reason", "province_id", parse_event_time(field("_f", EVENT_TIME_AT)).alias("at"))
    counted = keep_rows(timed, F.col("reason").isNull() & F.col("at").isNotNull())
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")
    return counted.groupBy("province_id", hour).agg(F.count(F.lit(1)).alias("views"))


def unusual_hours(hourly: DataFrame, usual_hours: int = USUAL_HOURS, most_spreads: float = MOST_SPREADS) -> DataFrame:
    """Hours whose views differ from the median of the hours before by over ``most_spreads`` median deviations.

    Each province's series runs without gaps from its own first hour to the
    last hour of all. An hour with too few hours before it isn't judged. The
    series of a province grows with time, not with its traffic.
    """
    hourly = cut_lineage(hourly)
    end = F.lit(hourly.agg(F.max("hour")).first()[0]).cast("timestamp_ntz")
    series = hourly.groupBy("province_id").agg(F.min("hour").alias("first"))
    series = series.select("province_id", F.explode(F.sequence("first", end, F.expr("interval 1 hour"))).alias("hour"))
    series = series.join(hourly, ["province_id", "hour"], "left").withColumn("views", F.coalesce("views", F.lit(0)).cast("long"))
    before = Window.partitionBy("province_id").orderBy("hour").rowsBetween(-usual_hours, -1)

    def median(values):
        values = F.sort_array(values)
        return (F.get(values, F.lit((usual_hours - 1) // 2)) + F.get(values, F.lit(usual_hours // 2))) / 2.0

    known = series.withColumn("before", F.collect_list("views").over(before)).where(F.size("before") == usual_hours)
    known = known.withColumn("usual", median(F.col("before")))
    known = known.withColumn("spread", median(F.transform("before", lambda v: F.abs(v - F.col("usual")))))
    unusual = F.abs(F.col("views") - F.col("usual")) > most_spreads * F.greatest("spread", F.lit(1.0))
    return known.where(unusual).select("province_id", "hour", "views", "usual", "spread")


def visitor_summaries(visits: DataFrame) -> DataFrame:
    """One summary of the visitors of each day and province: ``day, province_id, visitors``.

    Summaries are sketches of a bounded size that can be united and
    intersected, so questions about periods need no look at the log.
    """
    return visits.groupBy(F.to_date("at").alias("day"), "province_id").agg(F.theta_sketch_agg("guid", SUMMARY_SIZE).alias("visitors"))


def shared_audience(summaries: DataFrame, first: tuple[date, date], second: tuple[date, date]) -> DataFrame:
    """Visitors of each province in two periods of whole days (ends included), in either and in both.

    A province without visitors in both periods is absent. The periods may
    overlap. Numbers are estimates, exact while a province has few visitors.
    """

    def within(period: tuple[date, date]) -> F.Column:
        return F.col("day").between(*map(F.lit, period))

    def united(period: tuple[date, date]) -> F.Column:
        return F.theta_union_agg(F.when(within(period), F.col("visitors")), SUMMARY_SIZE)

    seen = summaries.where(within(first) | within(second)).groupBy("province_id").agg(united(first).alias("a"), united(second).alias("b"))
    return seen.select(
        "province_id",
        F.theta_sketch_estimate("a").alias("first_visitors"),
        F.theta_sketch_estimate("b").alias("second_visitors"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SUMMARY_SIZE)).alias("either_visitors"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both_visitors"),
    )


def importance_of_pages(validated: DataFrame) -> DataFrame:
    """Every page with its importance by followed links, and how many led to it: ``page, importance, links_in``.

    A valid line with a referer is one followed link. Pages are the exact
    texts of urls and referers.
    """
    referer = field("_f", REFERER_AT)
    lines = keep_rows(validated, F.col("reason").isNull()).select(
        F.when(~is_blank(referer), referer).alias("source"), field("_f", URL_AT).alias("target")
    )
    lines = cut_lineage(lines.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    links = lines.where("source is not null")
    linked = links.groupBy(F.col("target").alias("page")).agg(F.sum("n").alias("links_in"))
    alone = lines.select(F.col("target").alias("page")).distinct()
    found = link_importance(links, pages=alone)
    return found.join(linked, "page", "left").select("page", "importance", F.coalesce("links_in", F.lit(0)).alias("links_in"))


def _validated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return validate_lines(read_table(spark, data_dir, LOG_TABLE).select(*columns))


def unusual_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a province's traffic broke off or surged, measured against its own last week."""
    return unusual_hours(hourly_views(_validated(spark, data_dir, "line")))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors that two weeks share, for each province, from stored daily summaries."""
    stored = cut_lineage(visitor_summaries(visits_of(_validated(spark, data_dir, "line_id", "line"))))
    return shared_audience(stored, FIRST_PERIOD, SECOND_PERIOD)


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages ranked by the links that visitors followed."""
    return importance_of_pages(_validated(spark, data_dir, "line"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``access_log`` view.

UNUSUAL_TRAFFIC_HOURS_SQL = VALIDATED_SQL + f"""
, e AS (
  SELECT province_id, date_trunc('hour', {q.event_time(q.field('f', EVENT_TIME_AT))}) AS hour FROM v
), h AS (
  SELECT province_id, hour, count(*) AS views FROM e WHERE hour IS NOT NULL GROUP BY ALL
), series AS (
  SELECT province_id, unnest(generate_series(min(hour), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour
  FROM h GROUP BY province_id
), filled AS (
  SELECT s.province_id, s.hour, coalesce(views, 0) AS views FROM series s LEFT JOIN h USING (province_id, hour)
), judged AS (
  SELECT *, list(views) OVER w AS before, median(views) OVER w AS usual FROM filled
  WINDOW w AS (PARTITION BY province_id ORDER BY hour ROWS BETWEEN {USUAL_HOURS} PRECEDING AND 1 PRECEDING)
), spread AS (
  SELECT *, list_aggregate(list_transform(before, lambda x: abs(x - usual)), 'median') AS spread
  FROM judged WHERE len(before) = {USUAL_HOURS}
)
SELECT province_id, hour, views, usual, spread FROM spread
WHERE abs(views - usual) > {MOST_SPREADS} * greatest(spread, 1)
"""
