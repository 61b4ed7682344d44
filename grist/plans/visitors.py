"""Visitor reports over the tracking log: people, visits and returning visitors.

A visitor is a browser id (guid, field 5) on a valid log line, compared as
exact text; lines with a blank guid belong to no visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.functions.text import is_blank
from grist.functions.timeparse import parse_event_time
from grist.operators.components import connected_components
from grist.operators.records import field, keep_rows
from grist.plans import sqlbits as q
from grist.plans.weblog import EVENT_TIME_AT, GUID_AT, LOG_TABLE, URL_AT, VALIDATED_SQL, validate_lines
from grist.session import cut_lineage
from grist.sources.tables import read_table

MEMBER_AT = 18
SESSION_GAP_MINUTES = 30
#: Page kinds on the way to an order, as texts that their urls contain.
FUNNEL = ("/search?", "/item/", "/cart")


def visits_of(validated: DataFrame, *also: str) -> DataFrame:
    """Valid lines with a guid and a readable event time: ``line_id, guid, at, url, province_id`` and ``also``."""
    guid = field("_f", GUID_AT)
    seen = keep_rows(validated, F.col("reason").isNull() & ~is_blank(guid)).select(
        "line_id",
        guid.alias("guid"),
        parse_event_time(field("_f", EVENT_TIME_AT)).alias("at"),
        field("_f", URL_AT).alias("url"),
        "province_id",
        *also,
    )
    return keep_rows(seen, F.col("at").isNotNull())


def people(sightings: DataFrame) -> DataFrame:
    """Person of every guid in ``(guid, member)``: ``guid, person, person_guids``.

    Guids and member ids are the nodes of one graph, so a member id shared by
    very many guids costs one edge for each. A mark in front of each name
    keeps the two kinds apart and sorts guids first, which makes the smallest
    node of a component its smallest guid.
    """
    guid = F.concat(F.lit("0"), "guid")
    member = F.when(~is_blank(F.col("member")), F.concat(F.lit("1"), "member"))
    edges = cut_lineage(sightings.select(guid.alias("a"), F.coalesce(member, guid).alias("b")).distinct())
    placed = cut_lineage(connected_components(edges).where(F.col("node").startswith("0")))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("person_guids"))
    return placed.join(sizes, "component").select(
        F.expr("substr(node, 2)").alias("guid"), F.expr("substr(component, 2)").alias("person"), "person_guids"
    )


def _in_pieces(visits: DataFrame, gap: F.Column) -> DataFrame:
    """Lines with ``hour`` and ``piece``: each guid's lines of one hour, cut at the gaps between them.

    A piece is named by the time of its first line. This spreads a guid with a large share of the log over many tasks.
    """
    in_hour = Window.partitionBy("guid", "hour").orderBy("at", "line_id")
    fresh = F.coalesce(F.col("at") > F.lag("at").over(in_hour) + gap, F.lit(True))
    lines = visits.withColumn("hour", F.date_trunc("hour", "at")).withColumn("fresh", fresh)
    return lines.withColumn("piece", F.max(F.when(F.col("fresh"), F.col("at"))).over(in_hour)).drop("fresh")


def _as_pieces(lines: DataFrame) -> DataFrame:
    """First and last line and number of lines of every piece."""
    at_line = F.struct("at", "line_id", "url")
    return lines.groupBy("guid", "hour", "piece").agg(F.min(at_line).alias("first"), F.max(at_line).alias("last"), F.count(F.lit(1)).alias("n"))


def _with_start(pieces: DataFrame, gap: F.Column) -> DataFrame:
    """Pieces with the ``session_start`` of the visit that they belong to.

    Few pieces can start in one hour, so a guid's pieces are bounded by hours,
    not by lines. Pieces may overlap.
    """
    in_order = Window.partitionBy("guid").orderBy("first")
    before = F.max("last.at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("fresh", F.coalesce(F.col("first.at") > before + gap, F.lit(True)))
    start = F.max(F.when(F.col("fresh"), F.col("first.at"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("session_start", start).drop("fresh")


def join_pieces(pieces: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits made of pieces (``guid, first, last, n``): the same columns, with ``session_start``."""
    placed = _with_start(pieces, F.expr(f"interval {gap_minutes} minutes"))
    return placed.groupBy("guid", "session_start").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def visit_pieces(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Lines as pieces of visits (``guid, first, last, n``), which ``join_pieces`` puts together."""
    return _as_pieces(_in_pieces(visits, F.expr(f"interval {gap_minutes} minutes"))).select("guid", "first", "last", "n")


def sessions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Cut each guid's lines wherever more than ``gap_minutes`` pass between two of them."""
    return join_pieces(visit_pieces(visits, gap_minutes), gap_minutes).select(
        "guid",
        "session_start",
        F.col("last.at").alias("session_end"),
        F.col("n").alias("views"),
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
    )


def kinds_in_visits(visits: DataFrame, kinds: Sequence[str], gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``guid, session_start, place, step``: each line whose url fits a kind, once for every kind that it fits.

    A visit that goes on from an hour before can only do so with the first
    piece of the hour. Only these pieces are joined to the lines, by guid and
    hour, as the lines lie already; any other piece starts its own visit.
    """
    gap = F.expr(f"interval {gap_minutes} minutes")
    fitting = F.array_compact(F.array(*[F.when(F.col("url").contains(kind), F.lit(i)) for i, kind in enumerate(kinds, 1)]))
    # Parsed lines are kept, as filters that Spark moves down to them would parse each line again.
    lines = _in_pieces(cut_lineage(visits.select("guid", "at", "line_id", fitting.alias("url"))), gap)
    # The join needs this on one side. Said here, it leaves both uses of the lines alike, so that they are shuffled only once.
    lines = lines.where("guid is not null and hour is not null")
    pieces = _as_pieces(lines).withColumns({end: F.struct(f"{end}.at", f"{end}.line_id") for end in ("first", "last")})
    going_on = _with_start(pieces, gap).where(F.col("session_start") < F.col("piece"))
    going_on = going_on.select("guid", "hour", F.col("piece").alias("first_piece"), F.col("session_start").alias("before"))
    steps = lines.where(F.size("url") > 0).join(going_on, ["guid", "hour"], "left")
    start = F.when(F.col("piece") == F.col("first_piece"), F.col("before")).otherwise(F.col("piece"))
    return steps.select("guid", start.alias("session_start"), F.struct("at", "line_id").alias("place"), F.explode("url").alias("step"))


def funnel(visits: DataFrame, kinds: Sequence[str], gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits that reach each step of a sequence of page kinds: ``day, step, visits``.

    A kind is a text that the url contains. A visit reaches a step when it has
    a page of each kind up to it, each on a later line than the one before;
    other lines may lie between. ``day`` is that of the visit's start.

    Each step looks for the first fitting line after the one that reached the
    step before, with a join and a minimum, so no visit is held as a whole.
    """
    steps = cut_lineage(kinds_in_visits(visits, kinds, gap_minutes))
    visit = ["guid", "session_start"]
    reached, every = None, None
    for step in range(1, len(kinds) + 1):
        here = steps.where(F.col("step") == step)
        if reached is not None:
            here = here.join(reached, visit).where(F.col("place") > F.col("reached"))
        reached = cut_lineage(here.groupBy(*visit).agg(F.min("place").alias("reached")))
        counted = reached.groupBy(F.to_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
        counted = counted.select("day", F.lit(step).alias("step"), "visits")
        every = counted if every is None else every.unionByName(counted)
    return every


def retention(visits: DataFrame) -> DataFrame:
    """Visitors active n days after their first day, beside all who came first on that day."""
    days = visits.select("guid", F.to_date("at").alias("day")).distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("guid")))
    active = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    first = F.max(F.when(F.col("days_later") == 0, F.col("visitors")))
    return active.withColumn("cohort", first.over(Window.partitionBy("first_day")))


def _validated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return validate_lines(read_table(spark, data_dir, LOG_TABLE).select(*columns))


def visitor_identity_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser ids linked through shared member ids: ``guid, person, person_guids``."""
    guid = field("_f", GUID_AT)
    seen = keep_rows(_validated(spark, data_dir, "line"), F.col("reason").isNull() & ~is_blank(guid))
    return people(seen.select(guid.alias("guid"), field("_f", MEMBER_AT).alias("member")))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every browser, with their length, entry page and exit page."""
    return sessions(visits_of(_validated(spark, data_dir, "line_id", "line")))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far visits get on the way from a search over a product page to the cart."""
    return funnel(visits_of(_validated(spark, data_dir, "line_id", "line")), FUNNEL)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New visitors who come back on later days, by the day of their first visit."""
    return retention(visits_of(_validated(spark, data_dir, "line_id", "line")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``access_log`` view.

_VISITS_SQL = VALIDATED_SQL + f"""
, e AS (
  SELECT line_id, {q.field('f', GUID_AT)} AS guid, {q.event_time(q.field('f', EVENT_TIME_AT))} AS t,
         {q.field('f', URL_AT)} AS url
  FROM v WHERE NOT {q.is_blank(q.field('f', GUID_AT))}
), visits AS (SELECT * FROM e WHERE t IS NOT NULL)
"""

VISITOR_SESSIONS_SQL = _VISITS_SQL + f"""
, marked AS (
  SELECT *, coalesce(t > lag(t) OVER w + INTERVAL {SESSION_GAP_MINUTES} MINUTE, true) AS fresh
  FROM visits WINDOW w AS (PARTITION BY guid ORDER BY t, line_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY guid ORDER BY t, line_id) AS session FROM marked
)
SELECT guid, min(t) AS session_start, max(t) AS session_end, count(*) AS views,
       arg_min(url, (t, line_id)) AS entry_url, arg_max(url, (t, line_id)) AS exit_url
FROM numbered GROUP BY guid, session
"""

VISITOR_RETENTION_SQL = _VISITS_SQL + """
, firsts AS (SELECT guid, min(CAST(t AS DATE)) AS first_day FROM visits GROUP BY guid),
cohorts AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day)
SELECT first_day, CAST(CAST(t AS DATE) - first_day AS INTEGER) AS days_later,
       count(DISTINCT guid) AS visitors, any_value(cohort) AS cohort
FROM visits JOIN firsts USING (guid) JOIN cohorts USING (first_day)
GROUP BY ALL
"""
