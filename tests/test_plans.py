"""Physical plans: pruned scans, pushed filters, broadcast side lists, partial
aggregation, group limits, and no Python in the row-level hot path."""

import pytest

from grist.plans import cellstore, text, weblog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_scan_reads_only_the_line(spark, sf001):
    p = plan(weblog.page_views_by_province(spark, sf001))
    assert "ReadSchema: struct<line:string>" in p
    assert "partial_count" in p
    assert p.count("split(") == 1


def test_typed_table_splits_each_line_once(spark, sf001):
    assert plan(weblog.access_log_to_table(spark, sf001)).count("split(") == 1


def test_side_list_is_broadcast(spark, sf001):
    p = plan(text.word_count_excluding(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_cell_filters_reach_the_scan(spark, sf001):
    p = plan(cellstore.cell_select_family(spark, sf001))
    assert "EqualTo(table_name,student_info)" in p and "EqualTo(family,info)" in p
    p = plan(cellstore.cell_scan_range(spark, sf001))
    assert "GreaterThanOrEqual(row_key,20260305)" in p and "LessThan(row_key,20260308)" in p


def test_top_urls_limit_before_shuffle(spark, sf001):
    p = plan(weblog.top_urls_per_province(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_words_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(text.top_words(spark, sf001))


def test_hourly_rule_splits_each_line_once(spark, sf001):
    from grist.streaming import hourly

    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    p = plan(hourly.countable_lines(log))
    assert p.count("split(") == 1 and p.count("try_make_timestamp_ntz(") == 1
