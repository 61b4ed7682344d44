"""Secondary sort, bucket hash, global order and grouped values."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from grist.functions.hashing import hash_bucket, string_hash31, string_hash31_fold
from grist.plans import pairs


def java_hash(s):
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i : i + 2], "big")) & 0xFFFFFFFF
    return h


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_fixture_order_and_buckets(spark):
    lines = ["a,1", "a,4", "b,3", "b,1", "a,2", "c,1"]
    out = pairs.bucketed_order(pairs.kept_pairs(_lines(spark, lines)))
    got = {}
    for r in out.orderBy("bucket", "position").collect():
        got.setdefault(r.bucket, []).append((r.key, r.value))
    assert got == {0: [("b", 1), ("b", 3)], 1: [("a", 1), ("a", 2), ("a", 4), ("c", 1)]}


def test_edge_lines(spark):
    lines = ["a,10", "a,2", "a,2,", "a,-3", ",5", "a 1", "a,", "a,1,2"]
    kept = pairs.kept_pairs(_lines(spark, lines))
    ordered = [(r.key, r.value) for r in pairs.bucketed_order(kept).orderBy("bucket", "position").collect()]
    assert sorted(ordered, key=lambda kv: (kv[0].encode("utf-16-be"), kv[1])) == [
        ("", 5), ("a", -3), ("a", 2), ("a", 2), ("a", 10)
    ]


@pytest.mark.parametrize("bad", ["a,x", "a, 1"])
def test_strict_sort_fails(spark, bad):
    parsed = pairs.parse_pairs(_lines(spark, ["a,1", bad]), strict=True)
    with pytest.raises((CapturedException, PySparkException)):
        parsed.collect()


def test_strict_sort_ignores_lines_that_are_not_pairs(spark):
    lines = ["a,1", "b,2,3", "x", "", "c,d,e,f", "b,5"]
    out = pairs.bucketed_order(pairs.parse_pairs(_lines(spark, lines), strict=True).select("key", "value"))
    assert sorted((r.key, r.value) for r in out.collect()) == [("a", 1), ("b", 5)]


def test_hash_matches_utf16_fold(spark):
    # Keys with case variants, full-width and supplementary characters, made up for the test.
    keys = ["", "a", "misc", "Misc", "ｍｉｓｃ", "𝄞x", "日本", "z" * 40, "", "𐐷"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    cols = [string_hash31("key").alias("h"), string_hash31_fold("key").alias("f"), hash_bucket("key", 2).alias("b")]
    got = {r.key: (r.h, r.f, r.b) for r in df.select("key", *cols).collect()}
    for k in keys:
        assert got[k] == (java_hash(k), java_hash(k), (java_hash(k) & 0x7FFFFFFF) % 2)


def test_global_sort_against_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/pair_lines.parquet").select("line")
    kept = [(r.key, r.value) for r in pairs.kept_pairs(lines).collect()]
    got = pairs.pair_global_sort(spark, sf001).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(kept) + 1))
    assert [(r.key, r.value) for r in got] == sorted(kept, key=lambda kv: (kv[0].encode("utf-16-be"), kv[1]))


def test_bucket_sort_is_permutation_with_one_bucket_per_key(spark, sf001):
    out = pairs.secondary_sort_pairs_lenient(spark, sf001)
    per_key = out.groupBy("key").agg(F.count_distinct("bucket")).collect()
    assert all(r[1] == 1 for r in per_key)
    assert out.count() == pairs.kept_pairs(spark.read.parquet(f"{sf001}/pair_lines.parquet")).count()
