"""Traffic reports against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from grist.operators.importance import link_importance
from grist.plans import traffic, visitors


@pytest.fixture(scope="module")
def lines(spark, odd):
    """Valid log lines of visitors with an event time, in order."""
    visits = visitors.visits_of(traffic._validated(spark, odd, "line_id", "line")).collect()
    return sorted(visits, key=lambda r: (r.guid, r["at"], r.line_id))


def _visits(lines):
    last = None
    for r in lines:
        if last is None or r.guid != last.guid or r["at"] - last["at"] > timedelta(minutes=30):
            if last:
                yield visit
            visit = []
        visit.append(r)
        last = r
    yield visit


def test_funnel(spark, odd, lines):
    expected = Counter()
    for visit in _visits(lines):
        step = 0
        for r in visit:
            if step < 3 and visitors.FUNNEL[step] in r.url:
                step += 1
                expected[visit[0]["at"].date(), step] += 1
    got = {(r.day, r.step): r.visits for r in visitors.visit_funnel(spark, odd).collect()}
    assert got == expected and len(got) > 3


def test_funnel_of_equal_kinds_over_midnight(spark):
    start = datetime(2026, 3, 1, 23, 50)
    urls = ["/a/b", "x", "/a", "/b/a", "/b"]
    rows = [(i, "g", start + timedelta(minutes=5 * i), url) for i, url in enumerate(urls)] + [(9, "h", start, "/b")]
    visits = spark.createDataFrame(rows, "line_id long, guid string, at timestamp_ntz, url string")
    for kinds, steps in ((("/a", "/a", "/b", "/b"), [1, 1, 1, 1]), (("/b", "/a", "/a", "/a"), [2, 1, 1]), (("no",), []), ((".",), [])):
        got = sorted(map(tuple, visitors.funnel(visits, kinds).collect()))
        assert got == [(start.date(), i + 1, n) for i, n in enumerate(steps)]


def test_funnel_of_long_visits_and_lines_without_visitor(spark):
    start = datetime(2026, 3, 1, 9, 50)
    rows = [(i, "g", start + timedelta(minutes=25 * i), url) for i, url in enumerate(["/a", "x", None, "x", "x", "/b"])]
    rows += [(7, "h", start, "/a"), (8, "h", start + timedelta(minutes=31), "/b"), (8, "h", start + timedelta(minutes=31), "/a")]
    rows += [(9, None, start, "/a"), (10, None, start, "/b"), (11, "g", None, "/a"), (12, "k", None, "/a")]
    visits = spark.createDataFrame(rows, "line_id long, guid string, at timestamp_ntz, url string")
    assert sorted(map(tuple, visitors.funnel(visits, ("/a", "/b")).collect())) == [(start.date(), 1, 3), (start.date(), 2, 1)]


def test_funnel_shuffles_the_lines_once(spark):
    rows = [(i, f"g{i // 60}", datetime(2026, 3, 1) + timedelta(minutes=20 * (i % 60)), "/a") for i in range(500)]
    visits = spark.createDataFrame(rows, "line_id long, guid string, at timestamp_ntz, url string")
    found = visitors.kinds_in_visits(visits, ["/a"])
    assert len(found.collect()) == 500
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The lines are used twice: for the bounds of visits, and to find the fitting ones.
    assert plan.count("ReusedExchange") == 1


def test_audiences(spark, odd, lines):
    seen = defaultdict(lambda: (set(), set()))
    for r in lines:
        for i, (begin, end) in enumerate((traffic.FIRST_PERIOD, traffic.SECOND_PERIOD)):
            if begin <= r["at"].date() <= end:
                seen[r.province_id][i].add(r.guid)
    got = traffic.audience_overlap(spark, odd).collect()
    assert {r.province_id for r in got} == seen.keys()
    for r in got:
        a, b = seen[r.province_id]
        for found, exact in zip(r[1:], map(len, (a, b, a | b, a & b)), strict=True):
            assert abs(found - exact) <= max(2, 0.05 * len(a | b))


def test_large_audiences_are_close(spark):
    ids = spark.range(300_000).selectExpr(
        "cast(id as string) as guid", "timestamp_ntz '2026-03-01 10:00:00' + make_interval(0, 0, 0, cast(id % 9 as int)) as at", "1 as province_id"
    )
    periods = [tuple(datetime(2026, 3, d).date() for d in days) for days in ((1, 4), (3, 9))]
    row = traffic.shared_audience(traffic.visitor_summaries(ids), *periods).first()
    exact = [133_334, 233_333, 300_000, 66_667]
    assert [abs(a - b) < 0.04 * 300_000 for a, b in zip(row[1:], exact, strict=True)] == [True] * 4


def _importance(links, pages):
    out = Counter()
    for (a, _), n in links.items():
        out[a] += n
    x = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        lost = sum(v for p, v in x.items() if not out[p])
        new = dict.fromkeys(pages, (0.15 + 0.85 * lost) / len(pages))
        for (a, b), n in links.items():
            new[b] += 0.85 * x[a] * n / out[a]
        x = new
    return x


def test_importance_of_pages(spark, odd):
    links, pages, blank = Counter(), set(), " \t　"
    for r in traffic._validated(spark, odd, "line").where("reason is null").select("_f").collect():
        pages.add(r[0][1])
        if r[0][2].strip(blank):
            links[r[0][2], r[0][1]] += 1
            pages.add(r[0][2])
    exact = _importance(links, pages)
    got = traffic.page_importance(spark, odd).collect()
    assert {r.page: r.importance for r in got} == pytest.approx(exact, rel=1e-4) and len(got) == len(pages)
    arrived = Counter()
    for (_, b), n in links.items():
        arrived[b] += n
    assert all(r.links_in == arrived[r.page] for r in got)


def test_importance_on_cycles_and_chains(spark):
    rng = random.Random(4)
    graphs = [
        {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1, ("d", "a"): 5, ("e", "e"): 1},
        {(str(rng.randrange(9)), str(rng.randrange(30))): rng.randrange(1, 9) for _ in range(60)},
    ]
    for links in graphs:
        df = spark.createDataFrame([(*ends, n) for ends, n in links.items()], "source string, target string, n long")
        pages = spark.createDataFrame([("a",), ("alone",)], "page string")
        exact = _importance(links, {p for ends in links for p in ends} | {"a", "alone"})
        assert {r.page: r.importance for r in link_importance(df, pages).collect()} == pytest.approx(exact, rel=1e-4)
