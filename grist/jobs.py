"""Runnable jobs: each reads its inputs from paths, writes its outputs, and
returns a small summary. ``python -m grist <job> ...`` runs them from a shell.

Line inputs may be folders or files of UTF-8 text (every file of a folder is
read together) or Parquet tables with a ``line`` column. Text outputs are
written by Spark as part files; part files read in name order give the
promised order. Jobs that must not overwrite refuse an existing output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grist.functions.case import register_sql_functions
from grist.functions.hashing import hash_bucket, utf16_sort_key
from grist.operators import cells as cell_ops
from grist.operators.ordering import sort_in_ranges
from grist.operators.records import keep_rows
from grist.plans import pairs as pair_plans
from grist.plans import sales as sales_plans
from grist.plans import shop as shop_plans
from grist.plans import staff as staff_plans
from grist.plans import text as text_plans
from grist.plans import weblog as log_plans
from grist.sources.sinks import OutputExistsError, path_exists, replace_table, write_key_values, write_lines
from grist.sources.text import read_lines
from grist.session import cut_lineage
from grist.streaming import cells as cell_stream
from grist.streaming import counts, hourly, traffic, visits
from grist.streaming.common import file_stream, run_until_caught_up
from grist.streaming.ingest import ingest_run


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with a ``line_id``: the table's own, or one made from file order for text."""
    df = read_lines(spark, path)
    if "line_id" not in df.columns:
        df = df.withColumn("line_id", F.monotonically_increasing_id())
    return df


def _refuse(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if path_exists(spark, p):
            raise OutputExistsError(f"output folder already exists: {p}")


def page_views_job(spark: SparkSession, input_path: str, output: str, rejects_output: str) -> dict:
    """Views per province as ``province<TAB>views`` in ascending province order,
    and reject counters ``reason<TAB>n``, both from one pass over the log."""
    _refuse(spark, output, rejects_output)
    validated = log_plans.validate_lines(read_lines(spark, input_path).select("line"))
    counts = cut_lineage(
        validated.groupBy("reason", "province_id").agg(F.count(F.lit(1)).alias("n"))
    )
    views = counts.where(F.col("reason").isNull()).select("province_id", F.col("n").alias("views"))
    write_key_values(views.orderBy("province_id"), output, "province_id", "views")
    rejects = counts.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.sum("n").alias("n"))
    write_key_values(rejects.orderBy("reason"), rejects_output, "reason", "n")
    return {r["reason"]: r["n"] for r in rejects.collect()}


def word_count_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``word<TAB>n`` over space words, in ascending binary word order."""
    counts = text_plans.count_space_words(read_lines(spark, input_path).select("line"))
    write_key_values(counts.orderBy("word"), output, "word", "n")


def word_count_excluding_job(spark: SparkSession, input_path: str, word_list_path: str, output: str) -> None:
    """``word<TAB>n`` over whitespace tokens, without the side-list words.

    The list is read once and shipped to every task (after a size check).
    """
    lines = read_lines(spark, input_path).select("line")
    listed = read_lines(spark, word_list_path, column="word").select(F.col("line").alias("word"))
    counts = text_plans.count_tokens_excluding(lines, listed)
    write_key_values(counts.orderBy("word"), output, "word", "n")


def order_join_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Comma-joined enriched order lines as plain text; fails on any bad customer id."""
    _refuse(spark, output)
    records = _numbered_lines(spark, input_path).select("line_id", "line")
    write_lines(shop_plans.order_lines(shop_plans.classify(records)), output)


def order_join_lenient_job(spark: SparkSession, input_path: str, output: str, quarantine: str) -> int:
    """Typed enriched orders (Parquet) and the quarantined records with their reason."""
    c = shop_plans.classify(_numbered_lines(spark, input_path).select("line_id", "line"))
    enriched = shop_plans.enrich_orders(shop_plans.orders_of(c), shop_plans.customers_of(c))
    replace_table(
        enriched.select(F.col("line_id").alias("order_line_id"), "cid", "name", "phone", "product", "price", "order_date"),
        output,
    )
    bad = shop_plans.quarantined_of(c)
    replace_table(bad, quarantine)
    return spark.read.parquet(quarantine).count()


def shop_tables_job(spark: SparkSession, input_path: str, customers: str, orders: str, quarantine: str) -> dict:
    """Typed customer and order tables plus quarantine; a rerun replaces all three.

    Each output reads the input again: rescanning compressed lines is cheaper
    than writing and rereading the split records.
    """
    c = shop_plans.classify(_numbered_lines(spark, input_path).select("line_id", "line"))
    replace_table(shop_plans.latest_customers(shop_plans.customers_of(c)), customers)
    replace_table(shop_plans.orders_of(c), orders)
    replace_table(shop_plans.quarantined_of(c), quarantine)
    return {r["target"]: r["rows"] for r in shop_plans.target_counts(c).collect()}


def daily_sales_job(spark: SparkSession, input_path: str, output: str, aside: str) -> int:
    """Revenue per product and day, and the orders set aside with their reason; a rerun replaces both."""
    records = _numbered_lines(spark, input_path).select("line_id", "line")
    priced = sales_plans.priced_orders(shop_plans.orders_of(shop_plans.classify(records)))
    replace_table(sales_plans.sales_by_day(priced), output)
    replace_table(sales_plans.set_aside(priced), aside)
    return spark.read.parquet(aside).count()


def _bucketed_text(pairs: DataFrame, output: str, buckets: int) -> None:
    """One folder per bucket, ``bucket=<i>``, of ``key<TAB>value`` lines in key/value order."""
    keyed = pairs.withColumn("bucket", hash_bucket("key", buckets)).withColumn("_k16", utf16_sort_key("key"))
    ordered = sort_in_ranges(keyed, ["bucket", "_k16", "value"])
    line = F.concat("key", F.lit("\t"), F.col("value").cast("string"))
    ordered.select(line.alias("value"), "bucket").write.mode("errorifexists").partitionBy("bucket").text(output)


def secondary_sort_job(spark: SparkSession, input_path: str, output: str, buckets: int = pair_plans.BUCKETS) -> None:
    """Two bucket outputs ordered by key then value; fails on a two-field line with a bad value."""
    _refuse(spark, output)
    pairs = pair_plans.parse_pairs(read_lines(spark, input_path).select("line"), strict=True)
    _bucketed_text(pairs.select("key", "value"), output, buckets)


def secondary_sort_lenient_job(
    spark: SparkSession, input_path: str, output: str, buckets: int = pair_plans.BUCKETS
) -> int:
    """The bucket outputs with bad values dropped; returns how many lines were dropped."""
    _refuse(spark, output)
    parsed = pair_plans.parse_pairs(read_lines(spark, input_path).select("line"), strict=False)
    _bucketed_text(keep_rows(parsed, ~F.col("bad")).select("key", "value"), output, buckets)
    return keep_rows(parsed, F.col("bad")).count()


def pair_global_sort_job(spark: SparkSession, input_path: str, output: str) -> None:
    """All kept pairs as ``key<TAB>value`` text, ordered across all output files."""
    _refuse(spark, output)
    pairs = pair_plans.kept_pairs(read_lines(spark, input_path).select("line"))
    ordered = sort_in_ranges(pairs.withColumn("_k16", utf16_sort_key("key")), ["_k16", "value"])
    line = F.concat("key", F.lit("\t"), F.col("value").cast("string"))
    ordered.select(line.alias("value")).write.mode("errorifexists").text(output)


def emp_case_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``select ename, convert_case(ename) as low_ename from emp`` written as Parquet."""
    spark.read.parquet(input_path).createOrReplaceTempView(staff_plans.EMP_TABLE)
    register_sql_functions(spark)
    result = spark.sql(f"SELECT ename, convert_case(ename) AS low_ename FROM {staff_plans.EMP_TABLE}")
    result.write.mode("errorifexists").parquet(output)


def name_buckets_job(spark: SparkSession, input_path: str, output: str, files_per_bucket: int = 1) -> None:
    """Staff names split by initial into ``bucket=0`` and ``bucket=1`` outputs.

    Each output is one file; more files spread a large one over as many tasks.
    """
    emp = spark.read.parquet(input_path).where(F.col("ename").isNotNull())
    rows = emp.select("empno", "ename", staff_plans.initial_bucket().alias("bucket"))
    part = F.pmod(F.xxhash64("empno"), F.lit(files_per_bucket))
    rows.repartition("bucket", part).write.mode("errorifexists").partitionBy("bucket").parquet(output)


def log_table_job(spark: SparkSession, input_path: str, table: str, quarantine: str) -> None:
    """Typed page-view table partitioned by ``event_date`` plus a quarantine table; reruns replace.

    The two outputs are two passes over the log: rescanning the compressed
    lines is cheaper than writing and rereading every split line.
    """
    log = spark.read.parquet(input_path).select("line_id", "file_name", "received_at", "line")
    validated = log_plans.validate_lines(log)
    # Rebalancing gives a small day one file and splits a large one over several tasks.
    typed = log_plans.typed_lines(validated).hint("rebalance", "event_date")
    replace_table(typed, table, partition_by=["event_date"])
    rejected = keep_rows(validated, F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")
    replace_table(rejected, quarantine)


def _store_layout(cells: DataFrame) -> DataFrame:
    """Range-partition a store by (table, row key) and sort it, so row-key
    filters skip whole row groups and files."""
    return sort_in_ranges(cells, ["table_name", "row_key", "family", "qualifier", "ts"])


def copy_column_job(
    spark: SparkSession,
    source: str,
    target: str,
    output: str,
    source_table: str = "student_info",
    target_table: str = "student_names",
    family: str = "info",
    qualifier: str = "name",
) -> None:
    """Copy visible ``family:qualifier`` cells of ``source_table`` into ``target_table``.

    The new target store (all its tables, the target table merged) is written
    to ``output``; the source store is only read.
    """
    _refuse(spark, output)
    src = spark.read.parquet(source).select(*cell_ops.CELL_COLUMNS).where(F.col("table_name") == source_table)
    tgt_all = spark.read.parquet(target).select(*cell_ops.CELL_COLUMNS)
    tgt = tgt_all.where(F.col("table_name") == target_table)
    others = tgt_all.where(F.col("table_name") != target_table)
    merged = cell_ops.copy_column(src, tgt, target_table, family, qualifier)
    _store_layout(others.unionByName(merged)).write.mode("errorifexists").parquet(output)


def move_columns_job(
    spark: SparkSession, cells_path: str, output: str, source_table: str, target_table: str, columns: list[str]
) -> None:
    """Move columns, named ``family:qualifier=family:qualifier``, from one table of a store to another.

    Both tables as they are afterwards are written to ``output``, a new location.
    """
    _refuse(spark, output)
    names = {}
    for pair in columns:
        old, new = (tuple(end.split(":", 1)) for end in pair.split("=", 1))
        names[old] = new
    cells = spark.read.parquet(cells_path)
    moved = cell_ops.move_columns(cells, source_table, target_table, names)
    _store_layout(moved).write.mode("errorifexists").parquet(output)


def apply_mutations_job(spark: SparkSession, cells_path: str, mutations_path: str, output: str, mode: str = "all") -> None:
    """Apply mutations to a store and write the new store to ``output`` (a new location).

    ``mode`` is ``all`` (puts and deletes in order), ``puts``, ``deletes``
    (newest version only) or ``delete-all-versions``. The output is committed
    by a single Spark job, so either every batch is applied or nothing is
    written.
    """
    _refuse(spark, output)
    cells = spark.read.parquet(cells_path).select(*cell_ops.CELL_COLUMNS)
    muts = spark.read.parquet(mutations_path)
    if mode == "all":
        new = cell_ops.apply_mutations(cells, muts)
    elif mode == "puts":
        puts = muts.where(F.col("op") == "put").select(
            "batch_id", "mutation_id", *cell_ops.COORDINATE, cell_ops.effective_ts().alias("ts"), "value"
        )
        new = cell_ops.put_cells(cells, puts)
    elif mode == "deletes":
        new = cell_ops.delete_latest(cells, muts.where(F.col("op") == "delete"))
    elif mode == "delete-all-versions":
        new = cell_ops.delete_all_versions(cells, muts.where(F.col("op") == "delete"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    _store_layout(new).write.mode("errorifexists").parquet(output)


def scan_cells_job(spark: SparkSession, cells_path: str, output: str) -> None:
    """Visible cells written in (table, row key, family, qualifier) byte order."""
    _refuse(spark, output)
    cells = spark.read.parquet(cells_path).select(*cell_ops.CELL_COLUMNS)
    visible = sort_in_ranges(cell_ops.visible(cells), cell_ops.COORDINATE)
    visible.write.mode("errorifexists").parquet(output)


def _follow(
    spark: SparkSession, input_path: str, output: str, once: bool, start: Callable[[DataFrame, str, str, bool], StreamingQuery]
) -> None:
    """Run a stream over the Parquet files arriving in a folder, with its progress beside its result."""
    arriving = file_stream(spark, input_path, spark.read.parquet(input_path).schema)
    run_until_caught_up(start(arriving, output, f"{output}/progress", once))


def word_count_stream_job(spark: SparkSession, input_path: str, output: str, once: bool = False) -> None:
    """Keep word counts current while lines arrive; ``once`` stops at the end of the present input."""
    _follow(spark, input_path, output, once, counts.start_word_count)


def page_views_stream_job(spark: SparkSession, input_path: str, output: str, once: bool = False) -> None:
    """Keep page views and reject counts current while log lines arrive."""
    _follow(spark, input_path, output, once, counts.start_page_views)


def hourly_views_stream_job(spark: SparkSession, input_path: str, output: str, once: bool = False) -> None:
    """Keep hourly page views current while log lines arrive."""
    _follow(spark, input_path, output, once, hourly.start_hourly_views)


def daily_traffic_stream_job(spark: SparkSession, input_path: str, output: str, once: bool = False) -> None:
    """Keep the daily report of views and visitors current while log lines arrive."""
    _follow(spark, input_path, output, once, traffic.start_daily_traffic)


def visits_stream_job(spark: SparkSession, input_path: str, output: str, once: bool = False) -> None:
    """Hand on visits as they end, while tracking-log lines arrive."""
    _follow(spark, input_path, output, once, visits.start_visits)


def mutations_stream_job(spark: SparkSession, cells_path: str, input_path: str, output: str, once: bool = False) -> None:
    """Keep a cell store, which starts as the one at ``cells_path``, current while mutations arrive."""
    initial = spark.read.parquet(cells_path)

    def start(mutations: DataFrame, store: str, progress: str, available_now: bool) -> StreamingQuery:
        return cell_stream.start_cell_mutations(mutations, initial, store, progress, available_now)

    _follow(spark, input_path, output, once, start)


def ingest_log_job(spark: SparkSession, input_path: str, table: str) -> int:
    """Load the log lines that arrived since the last load; returns how many there were."""
    return ingest_run(spark, spark.read.parquet(input_path), table)
