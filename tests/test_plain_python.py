"""Reports on logs and stored cells, worked out again in plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from grist.plans import cellstore, visitors, weblog
from tests.conftest import rows

COORDINATE = ("table_name", "row_key", "family", "qualifier")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _blank(text):
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
    return all(c in spaces or unicodedata.category(c) in ("Zs", "Zl", "Zp") and c not in "\u00a0\u2007\u202f" for c in text)


def _read_line(line):
    """The fields of a log line, the first rule that it breaks, and its province."""
    fields = line.split("\t")
    while len(fields) > 1 and not fields[-1]:
        fields.pop()
    if len(fields) < 30:
        return fields, "LENGTH_LT_30_COUNTER", None
    if _blank(fields[1]):
        return fields, "URL_BLANK_COUNTER", None
    if _blank(fields[23]):
        return fields, "PROVINCEVALUE_BLANK_COUNTER", None
    if not re.fullmatch("[+-]?[0-9]+", fields[23]) or not -(2**31) <= int(fields[23]) < 2**31:
        return fields, "PROVINCEID_VALUEOF_COUNTER", None
    return fields, None, int(fields[23])


def _day(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
        return None
    try:
        return datetime.fromisoformat(text[:19]).date()
    except ValueError:
        return None


def test_log_rejects_by_hour(spark, folder):
    expected = Counter()
    for row in _table(folder, "access_log"):
        reason = _read_line(row["line"])[1]
        if reason:
            expected[row["received_at"].replace(minute=0, second=0, microsecond=0), reason] += 1
    assert expected
    assert rows(weblog.log_rejects_by_hour(spark, folder)) == Counter((*k, n) for k, n in expected.items())


def test_url_visitors_by_province(spark, folder):
    seen = defaultdict(list)
    for row in _table(folder, "access_log"):
        fields, reason, province = _read_line(row["line"])
        if not reason and not _blank(fields[5]):
            seen[province, fields[1]].append(fields[5])
    assert seen
    assert rows(weblog.url_visitors_by_province(spark, folder)) == Counter((*k, len(set(g)), len(g)) for k, g in seen.items())


def test_visitor_retention(spark, folder):
    days = defaultdict(set)
    for row in _table(folder, "access_log"):
        fields, reason, _ = _read_line(row["line"])
        if not reason and not _blank(fields[5]) and _day(fields[17]):
            days[fields[5]].add(_day(fields[17]))
    cohorts = Counter(min(d) for d in days.values())
    active = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    assert active
    assert rows(visitors.visitor_retention(spark, folder)) == Counter((*k, n, cohorts[k[0]]) for k, n in active.items())


def _versions(folder):
    versions = defaultdict(list)
    for cell in _table(folder, "cells"):
        versions[tuple(cell[c] for c in COORDINATE)].append((cell["ts"], cell["value"]))
    return {c: sorted(v, reverse=True) for c, v in versions.items()}


def test_cell_read_as_of(spark, folder):
    # 2026-03-08 00:00 UTC
    past = {c: [v for v in versions if v[0] <= 1772928000000] for c, versions in _versions(folder).items()}
    expected = Counter((*c, *v[0]) for c, v in past.items() if v)
    assert expected and rows(cellstore.cell_read_as_of(spark, folder)) == expected


def test_cell_retain_versions(spark, folder):
    expected = Counter((*c, *v) for c, versions in _versions(folder).items() for v in versions[:3])
    assert rows(cellstore.cell_retain_versions(spark, folder)) == expected


def test_cell_put_conflicts(spark, folder):
    puts = defaultdict(list)
    for m in _table(folder, "cell_mutations"):
        if m["op"] == "put":
            ts = m["arrived_ms"] if m["ts"] is None else m["ts"]
            puts[m["batch_id"], *(m[c] for c in COORDINATE), ts].append((m["mutation_id"], m["value"]))
    expected = Counter((*k, len(p), len({v for _, v in p}), max(i for i, _ in p)) for k, p in puts.items() if len(p) > 1)
    assert expected and rows(cellstore.cell_put_conflicts(spark, folder)) == expected
