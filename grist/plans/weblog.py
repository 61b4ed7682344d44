"""Tracking-log jobs: page views per province with reject counters, and the
reports built on the same validated lines.

Each log line is a tab-separated record with a fixed positional layout and no
header. A line is valid when it has at least 30 fields, its url (field 1) is
not blank, and its province (field 23) is a non-blank 32-bit integer. The
first rule a line fails names its reject counter. Every line is validated once,
so page views plus rejects equal the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.functions.text import is_blank, parse_int32
from grist.functions.timeparse import parse_event_time
from grist.operators.aggregates import approx_heavy_hitters, hll_distinct
from grist.operators.joins import broadcast_if_bounded
from grist.operators.records import field, first_failure, keep_rows, with_fields
from grist.plans import sqlbits as q
from grist.sources.tables import read_table

LOG_TABLE = "access_log"
SEP = "\t"
MIN_FIELDS = 30

# Positions (0-based) of the named fields of a log line.
URL_AT = 1
REFERER_AT = 2
GUID_AT = 5
IP_AT = 13
EVENT_TIME_AT = 17
PROVINCE_AT = 23
CITY_AT = 24

# Reject counter names, in rule order.
LENGTH_LT_30 = "LENGTH_LT_30_COUNTER"
URL_BLANK = "URL_BLANK_COUNTER"
PROVINCE_BLANK = "PROVINCEVALUE_BLANK_COUNTER"
PROVINCE_NOT_INT = "PROVINCEID_VALUEOF_COUNTER"


def validate_lines(log: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_f`` (fields), ``reason`` (first failed rule, null when valid) and
    ``province_id`` (the integer of field 23 for valid lines, else null)."""
    df = with_fields(log, SEP, line, "_f")
    f = F.col("_f")
    rules = [
        (LENGTH_LT_30, F.size(f) < MIN_FIELDS),
        (URL_BLANK, is_blank(field(f, URL_AT))),
        (PROVINCE_BLANK, is_blank(field(f, PROVINCE_AT))),
        (PROVINCE_NOT_INT, parse_int32(field(f, PROVINCE_AT)).isNull()),
    ]
    reason = first_failure(rules)
    return df.withColumn("reason", reason).withColumn(
        "province_id", F.when(F.col("reason").isNull(), parse_int32(field(f, PROVINCE_AT)))
    )


def _valid() -> Column:
    return F.col("reason").isNull()


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE).select(*cols)


def page_views(validated: DataFrame) -> DataFrame:
    """Valid lines per province.

    Counting valid lines inside the aggregate (and dropping empty groups
    afterwards) keeps the line split in one place of the plan; a filter
    before the aggregate would be pushed into the scan projection and split
    every line a second time.
    """
    return (
        validated.groupBy("province_id")
        .agg(F.count_if(_valid()).alias("views"))
        .where(F.col("views") > 0)
    )


def reject_counts(validated: DataFrame) -> DataFrame:
    """Rejected lines per reason; a reason that never fires is absent."""
    return (
        validated.groupBy("reason")
        .agg(F.count_if(~_valid()).alias("n"))
        .where(F.col("n") > 0)
    )


def page_views_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tracking-log lines per numeric province id: ``province_id, views``."""
    return page_views(validate_lines(_log(spark, data_dir, "line")))


def page_view_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected tracking-log lines per first failed rule: ``reason, n``."""
    return reject_counts(validate_lines(_log(spark, data_dir, "line")))


def log_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line tagged with its first failed rule (null when valid) and province id."""
    validated = validate_lines(_log(spark, data_dir, "line_id", "line"))
    return validated.select("line_id", "reason", "province_id")


def log_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines exactly as read, with file and reason, for later inspection."""
    validated = validate_lines(_log(spark, data_dir, "line_id", "file_name", "line"))
    return keep_rows(validated, ~_valid()).select("line_id", "file_name", "line", "reason")


def log_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional fields of every line: count and the named raw fields (null when absent)."""
    df = with_fields(_log(spark, data_dir, "line_id", "line"), SEP, "line", "_f")
    f = F.col("_f")
    return df.select(
        "line_id",
        F.size(f).alias("field_count"),
        field(f, URL_AT).alias("url"),
        field(f, REFERER_AT).alias("referer"),
        field(f, GUID_AT).alias("guid"),
        field(f, EVENT_TIME_AT).alias("event_time_raw"),
        field(f, PROVINCE_AT).alias("province_raw"),
    )


def typed_lines(validated: DataFrame, *also: Column | str, rejected: bool = False) -> DataFrame:
    """Valid validated lines as typed rows of the page-view table, with the columns ``also``.

    ``rejected`` keeps the other lines too, for a job that stores both and
    should split each line once. Their typed columns mean nothing.
    """
    f = F.col("_f")
    event_time = parse_event_time(field(f, EVENT_TIME_AT))
    return (validated if rejected else keep_rows(validated, _valid())).select(
        "line_id",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        field(f, URL_AT).alias("url"),
        field(f, GUID_AT).alias("guid"),
        field(f, IP_AT).alias("ip"),
        F.col("province_id"),
        parse_int32(field(f, CITY_AT)).alias("city_id"),
        event_time.alias("event_time"),
        F.to_date(event_time).alias("event_date"),
        *also,
    )


def access_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the page-view table: one per valid line, keyed by ``line_id``."""
    validated = validate_lines(_log(spark, data_dir, "line_id", "received_at", "line"))
    return typed_lines(validated)


def page_views_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per province and UTC event day; lines without a readable time are left out."""
    validated = validate_lines(_log(spark, data_dir, "line"))
    day = F.to_date(parse_event_time(field("_f", EVENT_TIME_AT)))
    counted = validated.select("province_id", day.alias("day"), _valid().alias("_ok"))
    return (
        counted.groupBy("province_id", "day")
        .agg(F.count_if(F.col("_ok") & F.col("day").isNotNull()).alias("views"))
        .where(F.col("views") > 0)
    )


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per url, the untouched text of field 1."""
    validated = validate_lines(_log(spark, data_dir, "line"))
    urls = validated.select(F.when(_valid(), field("_f", URL_AT)).alias("url"), _valid().alias("_ok"))
    return urls.groupBy("url").agg(F.count_if("_ok").alias("views")).where(F.col("views") > 0)


def top_urls(validated: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed urls of each province, ties by url in byte order.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a large province sends only its local top rows to the final ranking.
    """
    pairs = validated.select("province_id", field("_f", URL_AT).alias("url"), _valid().alias("_ok"))
    counts = (
        pairs.groupBy("province_id", "url")
        .agg(F.count_if("_ok").alias("views"))
        .where(F.col("views") > 0)
    )
    order = Window.partitionBy("province_id").orderBy(F.col("views").desc(), F.col("url").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("province_id", "rank", "url", "views")


def top_urls_per_province(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten most viewed urls in each province: ``province_id, rank, url, views``."""
    return top_urls(validate_lines(_log(spark, data_dir, "line")), top)


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines arrived, valid and rejected."""
    validated = validate_lines(_log(spark, data_dir, "file_name", "line"))
    return (
        validated.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(_valid()).alias("valid"))
        .withColumn("rejected", F.col("lines") - F.col("valid"))
    )


def _visitor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with a non-blank guid: ``province_id, guid``."""
    validated = validate_lines(_log(spark, data_dir, "line"))
    guid = field("_f", GUID_AT)
    return keep_rows(validated, _valid() & ~is_blank(guid)).select("province_id", guid.alias("guid"))


def log_rejects_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per received hour and reason, to see when a collector broke."""
    validated = validate_lines(_log(spark, data_dir, "received_at", "line"))
    hour = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
    rejected = validated.select(hour.alias("received_hour"), "reason")
    return (
        rejected.groupBy("received_hour", "reason")
        .agg(F.count_if(F.col("reason").isNotNull()).alias("n"))
        .where(F.col("n") > 0)
    )


def distinct_visitors_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct guids and their line count per province.

    Counted in two aggregation steps - lines per (province, guid), then per
    province - so a province holding a large share of all lines is reduced
    by the first, evenly keyed, step.
    """
    lines = _visitor_lines(spark, data_dir)
    per_guid = lines.groupBy("province_id", "guid").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_guid.groupBy("province_id")
        .agg(F.count(F.lit(1)).alias("visitors"), F.sum("_n").cast("bigint").alias("views"))
    )


def url_visitors_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and views per url within each province.

    Lines are first reduced per (province, url, guid), evenly keyed, so a
    heavy url or province is aggregated partially before its final count.
    """
    validated = validate_lines(_log(spark, data_dir, "line"))
    guid = field("_f", GUID_AT)
    lines = keep_rows(validated, _valid() & ~is_blank(guid)).select(
        "province_id", field("_f", URL_AT).alias("url"), guid.alias("guid")
    )
    per_guid = lines.groupBy("province_id", "url", "guid").agg(F.count(F.lit(1)).alias("_n"))
    return per_guid.groupBy("province_id", "url").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("_n").cast("bigint").alias("views")
    )


def approx_distinct_visitors_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct guids per province from mergeable HyperLogLog sketches."""
    lines = _visitor_lines(spark, data_dir)
    return lines.groupBy("province_id").agg(
        hll_distinct("guid").cast("bigint").alias("visitors_estimate")
    )


def approx_top_urls(spark: SparkSession, data_dir: str, share: float = 0.0045) -> DataFrame:
    """Urls holding more than about ``share`` of valid lines, with estimated views.

    One pass: a frequent-items sketch per task, merged in two levels; the
    total number of valid lines travels with the sketches.
    """
    validated = validate_lines(_log(spark, data_dir, "line"))
    urls = keep_rows(validated, _valid()).select(field("_f", URL_AT).alias("url"))
    return approx_heavy_hitters(urls, "url", share, out_item="url", out_count="views_estimate")


def visitor_view_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of lines per visitor, per province."""
    lines = _visitor_lines(spark, data_dir)
    per_guid = lines.groupBy("province_id", "guid").agg(F.count(F.lit(1)).alias("_n"))
    pct = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy)
    return per_guid.groupBy("province_id").agg(pct.alias("_p")).select(
        "province_id",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p90"),
        F.col("_p")[2].cast("bigint").alias("p99"),
    )


def repeated_line_texts(log: DataFrame) -> DataFrame:
    """Line texts occurring in two or more rows: ``line, copies, first_line_id, files``.

    Exact, in two steps so that full texts cross the network only for lines
    that may repeat. First only a 64-bit hash and the length of each line are
    shuffled to find candidate keys (equal texts always share them). Then the
    rows with a candidate key - kept by a semi join that broadcasts the
    candidates after a size check, so the log itself is not shuffled - are
    grouped by their exact text, which also discards hash collisions.
    """
    keyed = log.withColumn("_h", F.xxhash64("line")).withColumn("_len", F.length("line"))
    candidates = (
        keyed.groupBy("_h", "_len")
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= 2)
        .select("_h", "_len")
    )
    repeated = keyed.join(broadcast_if_bounded(candidates), ["_h", "_len"], "left_semi")
    per_file = repeated.groupBy("line", "file_name").agg(
        F.count(F.lit(1)).alias("_c"), F.min("line_id").alias("_first")
    )
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("_c").cast("bigint").alias("copies"),
            F.min("_first").alias("first_line_id"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def repeated_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered two or more times, with copies, first line id and files."""
    log = _log(spark, data_dir, "line_id", "file_name", "line").where(F.col("line") != "")
    return repeated_line_texts(log)


def province_city_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per province and city (city null when absent or not an integer)."""
    validated = validate_lines(_log(spark, data_dir, "line"))
    city = parse_int32(field("_f", CITY_AT))
    counted = validated.select("province_id", F.when(_valid(), city).alias("city_id"), _valid().alias("_ok"))
    return (
        counted.groupBy("province_id", "city_id")
        .agg(F.count_if("_ok").alias("views"))
        .where(F.col("views") > 0)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``access_log`` view, for testing the queries.

VALIDATED_SQL = f"""
WITH s AS (
  SELECT line_id, file_name, received_at, line, {q.split_fields('line', 'chr(9)')} AS f
  FROM access_log
), j AS (
  SELECT *,
    CASE WHEN len(f) < {MIN_FIELDS} THEN '{LENGTH_LT_30}'
         WHEN {q.is_blank(q.field('f', URL_AT))} THEN '{URL_BLANK}'
         WHEN {q.is_blank(q.field('f', PROVINCE_AT))} THEN '{PROVINCE_BLANK}'
         WHEN {q.parse_int(q.field('f', PROVINCE_AT))} IS NULL THEN '{PROVINCE_NOT_INT}'
    END AS reason
  FROM s
), v AS (
  SELECT *, {q.parse_int(q.field('f', PROVINCE_AT))} AS province_id FROM j WHERE reason IS NULL
)
"""

PAGE_VIEWS_BY_PROVINCE_SQL = (
    VALIDATED_SQL + "SELECT province_id, count(*) AS views FROM v GROUP BY province_id"
)

PAGE_VIEW_REJECT_COUNTS_SQL = (
    VALIDATED_SQL + "SELECT reason, count(*) AS n FROM j WHERE reason IS NOT NULL GROUP BY reason"
)

LOG_LINE_VALIDATION_SQL = VALIDATED_SQL + f"""
SELECT line_id, reason,
       CASE WHEN reason IS NULL THEN {q.parse_int(q.field('f', PROVINCE_AT))} END AS province_id
FROM j
"""

LOG_REJECTS_QUARANTINE_SQL = (
    VALIDATED_SQL + "SELECT line_id, file_name, line, reason FROM j WHERE reason IS NOT NULL"
)

LOG_FIELD_SPLIT_SQL = VALIDATED_SQL + f"""
SELECT line_id, CAST(len(f) AS INTEGER) AS field_count,
       {q.field('f', URL_AT)} AS url, {q.field('f', REFERER_AT)} AS referer,
       {q.field('f', GUID_AT)} AS guid, {q.field('f', EVENT_TIME_AT)} AS event_time_raw,
       {q.field('f', PROVINCE_AT)} AS province_raw
FROM s
"""

ACCESS_LOG_TO_TABLE_SQL = VALIDATED_SQL + f"""
SELECT line_id, received_at, {q.field('f', URL_AT)} AS url, {q.field('f', GUID_AT)} AS guid,
       {q.field('f', IP_AT)} AS ip, province_id,
       {q.parse_int(q.field('f', CITY_AT))} AS city_id,
       {q.event_time(q.field('f', EVENT_TIME_AT))} AS event_time,
       CAST({q.event_time(q.field('f', EVENT_TIME_AT))} AS DATE) AS event_date
FROM v
"""

PAGE_VIEWS_BY_PROVINCE_DAY_SQL = VALIDATED_SQL + f"""
SELECT province_id, CAST({q.event_time(q.field('f', EVENT_TIME_AT))} AS DATE) AS day,
       count(*) AS views
FROM v WHERE {q.event_time(q.field('f', EVENT_TIME_AT))} IS NOT NULL
GROUP BY ALL
"""

URL_VIEW_COUNTS_SQL = VALIDATED_SQL + f"""
SELECT {q.field('f', URL_AT)} AS url, count(*) AS views FROM v GROUP BY 1
"""

TOP_URLS_PER_PROVINCE_SQL = VALIDATED_SQL + f"""
, c AS (SELECT province_id, {q.field('f', URL_AT)} AS url, count(*) AS views FROM v GROUP BY 1, 2)
SELECT province_id, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY views DESC, url ASC) AS rank
  FROM c
) WHERE rank <= 10
"""

REJECTS_BY_FILE_SQL = VALIDATED_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM j GROUP BY file_name
"""

DISTINCT_VISITORS_BY_PROVINCE_SQL = VALIDATED_SQL + f"""
SELECT province_id, count(DISTINCT {q.field('f', GUID_AT)}) AS visitors, count(*) AS views
FROM v WHERE NOT {q.is_blank(q.field('f', GUID_AT))}
GROUP BY province_id
"""

REPEATED_LOG_LINES_SQL = """
SELECT line, count(*) AS copies, min(line_id) AS first_line_id, count(DISTINCT file_name) AS files
FROM access_log WHERE line <> ''
GROUP BY line HAVING count(*) >= 2
"""

PROVINCE_CITY_VIEWS_SQL = VALIDATED_SQL + f"""
SELECT province_id, {q.parse_int(q.field('f', CITY_AT))} AS city_id, count(*) AS views
FROM v GROUP BY 1, 2
"""

LOG_REJECTS_BY_HOUR_SQL = VALIDATED_SQL + """
SELECT CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS received_hour, reason, count(*) AS n
FROM j WHERE reason IS NOT NULL GROUP BY ALL
"""

URL_VISITORS_BY_PROVINCE_SQL = VALIDATED_SQL + f"""
SELECT province_id, {q.field('f', URL_AT)} AS url, count(DISTINCT {q.field('f', GUID_AT)}) AS visitors,
       count(*) AS views
FROM v WHERE NOT {q.is_blank(q.field('f', GUID_AT))}
GROUP BY 1, 2
"""
