"""People behind browser ids, and visits, on small made-up logs and against plain Python."""

from datetime import datetime, timedelta

from grist.plans import visitors, weblog


def test_people_through_chains_of_member_ids(spark):
    rows = [("b", "m1"), ("c", "m1"), ("c", "m2"), ("a", "m2"), ("a", "m2"), ("d", " "), ("e", None), ("m1", "M1")]
    found = visitors.people(spark.createDataFrame(rows, "guid string, member string"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1), ("m1", "m1", 1)
    }


def test_people_match_a_plain_union(spark, sf001):
    lines = weblog.access_log_to_table(spark, sf001).select("line_id")
    log = spark.read.parquet(f"{sf001}/access_log.parquet").join(lines, "line_id", "left_semi")
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    guids = set()
    for (line,) in log.select("line").collect():
        f = line.split("\t")
        if f[5].strip():
            guids.add(f[5])
            a, b = root(("0", f[5])), root(("1", f[18]) if f[18].strip() else ("0", f[5]))
            parent[max(a, b)] = min(a, b)
    found = {r.guid: r.person for r in visitors.visitor_identity_stitch(spark, sf001).collect()}
    assert found == {g: root(("0", g))[1] for g in guids}


def test_sessions_cross_hours_and_end_after_the_gap(spark):
    start = datetime(2026, 3, 1, 23, 0)
    # Minutes after the start; the gap of exactly 30 continues, the one of 31 doesn't.
    minutes = [0, 30, 59, 60, 89, 120, 220, 251]
    rows = [(i, "g", start + timedelta(minutes=m), f"u{m}") for i, m in enumerate(minutes)]
    visits = spark.createDataFrame(rows[::-1], "line_id long, guid string, at timestamp_ntz, url string")
    found = visitors.sessions(visits).orderBy("session_start").collect()
    assert [(r.entry_url, r.exit_url, r.views) for r in found] == [("u0", "u89", 5), ("u120", "u120", 1), ("u220", "u220", 1), ("u251", "u251", 1)]
