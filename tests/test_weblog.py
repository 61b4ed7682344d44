"""Tracking-log validation, page views and the sketch-based reports."""

import duckdb
from pyspark.sql import functions as F

from grist.plans import weblog
from tests.conftest import rows

# Log lines made up for the test: [field count, url, province, last field,
# expected reason]; other fields are "x".
CASES = [
    [30, "/a", "7", "x", None],
    [36, "/a", "007", "x", None],
    [30, "/b", "+7", "x", None],
    [31, "/b", "-1", "", None],
    [30, "\u00a0", "2147483647", "x", None],
    [29, "", "bad", "x", "LENGTH_LT_30_COUNTER"],
    [30, "/a", "7", "", "LENGTH_LT_30_COUNTER"],
    [30, " ", "", "x", "URL_BLANK_COUNTER"],
    [30, "\u3000", "7", "x", "URL_BLANK_COUNTER"],
    [30, "/a", " ", "x", "PROVINCEVALUE_BLANK_COUNTER"],
    [30, "/a", " 7", "x", "PROVINCEID_VALUEOF_COUNTER"],
    [30, "/a", "7.0", "x", "PROVINCEID_VALUEOF_COUNTER"],
    [30, "/a", "2147483648", "x", "PROVINCEID_VALUEOF_COUNTER"],
]


def _line(n, url, province, last):
    fields = ["x"] * n
    fields[1] = url
    if n > 23:
        fields[23] = province
    fields[-1] = last
    return "\t".join(fields)


def _case_lines(spark):
    data = [(i, _line(*c[:4])) for i, c in enumerate(CASES)]
    return spark.createDataFrame(data, "line_id bigint, line string")


def test_validation_reasons(spark):
    validated = weblog.validate_lines(_case_lines(spark))
    got = {r.line_id: r.reason for r in validated.select("line_id", "reason").collect()}
    assert got == {i: c[4] for i, c in enumerate(CASES)}


def test_page_views_and_rejects(spark):
    validated = weblog.validate_lines(_case_lines(spark))
    views = {r.province_id: r.views for r in weblog.page_views(validated).collect()}
    assert views == {-1: 1, 7: 3, 2147483647: 1}
    rejects = {r.reason: r.n for r in weblog.reject_counts(validated).collect()}
    assert rejects == {
        "LENGTH_LT_30_COUNTER": 2,
        "URL_BLANK_COUNTER": 2,
        "PROVINCEVALUE_BLANK_COUNTER": 1,
        "PROVINCEID_VALUEOF_COUNTER": 3,
    }


def test_lines_of_only_tabs_and_empty_lines(spark):
    df = spark.createDataFrame([(1, "\t\t\t"), (2, "")], "line_id bigint, line string")
    validated = weblog.validate_lines(df)
    assert {r.line_id: r.n for r in validated.select("line_id", F.size("_f").alias("n")).collect()} == {1: 0, 2: 1}


def test_views_plus_rejects_equal_lines(spark, sf001):
    views = sum(r.views for r in weblog.page_views_by_province(spark, sf001).collect())
    rejects = sum(r.n for r in weblog.page_view_reject_counts(spark, sf001).collect())
    lines = spark.read.parquet(f"{sf001}/access_log.parquet").count()
    assert views + rejects == lines


def test_validation_law(spark, sf001):
    by_validation = rows(
        weblog.log_line_validation(spark, sf001).where("reason IS NULL").groupBy("province_id").count()
    )
    assert by_validation == rows(weblog.page_views_by_province(spark, sf001))


def test_quarantine_counts_match_rejects(spark, sf001):
    q = rows(weblog.log_rejects_quarantine(spark, sf001).groupBy("reason").count())
    assert q == rows(weblog.page_view_reject_counts(spark, sf001))


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r.province_id: r.visitors for r in weblog.distinct_visitors_by_province(spark, sf001).collect()}
    approx = {r.province_id: r.visitors_estimate for r in weblog.approx_distinct_visitors_by_province(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for p, n in exact.items():
        if n < 100:
            assert abs(approx[p] - n) <= 2
        else:
            assert abs(approx[p] - n) <= 0.05 * n


def test_approx_top_urls_within_bounds(spark, sf001):
    exact = {r.url: r.views for r in weblog.url_view_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.url: r.views_estimate for r in weblog.approx_top_urls(spark, sf001).collect()}
    for url, n in exact.items():
        if n > 0.005 * total:
            assert url in got
        if n < 0.004 * total:
            assert url not in got
    for url, est in got.items():
        assert abs(est - exact[url]) <= 0.001 * total


def test_visitor_quantiles_rank_error(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW access_log AS SELECT * FROM read_parquet('{sf001}/access_log.parquet')")
    sql = weblog.VALIDATED_SQL + """
    SELECT province_id, f[6] AS guid, count(*) AS n FROM v
    WHERE NOT regexp_full_match(f[6], '[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]*')
    GROUP BY ALL"""
    lists = {}
    for p, _, n in con.execute(sql).fetchall():
        lists.setdefault(p, []).append(n)
    got = {r.province_id: (r.p50, r.p90, r.p99) for r in weblog.visitor_view_quantiles(spark, sf001).collect()}
    assert set(got) == set(lists)
    for p, counts in lists.items():
        counts.sort()
        size = len(counts)
        for q, value in zip((0.5, 0.9, 0.99), got[p]):
            assert value in counts
            target = q * size
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert min(abs(r - target) for r in ranks) <= 0.01 * size + 1


def test_top_urls_ties_by_url(spark):
    def line(url, prov):
        return "\t".join(["x", url] + ["x"] * 21 + [prov] + ["x"] * 6)

    urls = ["/b", "/a", "/c", "/c", "/b", "/a", "/d", "/B"]
    data = [(i, line(u, "1")) for i, u in enumerate(urls)] + [(99, line("/z", "2"))]
    df = spark.createDataFrame(data, "line_id bigint, line string")
    got = [tuple(r) for r in weblog.top_urls(weblog.validate_lines(df), top=4).orderBy("province_id", "rank").collect()]
    assert got == [(1, 1, "/a", 2), (1, 2, "/b", 2), (1, 3, "/c", 2), (1, 4, "/B", 1), (2, 1, "/z", 1)]
