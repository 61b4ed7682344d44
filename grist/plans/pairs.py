"""Secondary sort of ``key,value`` pairs into hash-chosen output files.

Only lines with exactly two comma fields (trailing empty fields dropped) are
used: ``key`` is any text, ``value`` a 32-bit integer. Each key goes to output
file ``(h & 0x7fffffff) mod 2`` where ``h`` is the 31-multiplier hash of its
UTF-16 code units; inside a file rows are ordered by key in UTF-16 code-unit
order, then by value. The strict job fails on a two-field line whose value is
not an integer; the lenient one drops and counts such lines.

Sorting never gathers a bucket in one task: rows are range-partitioned on
``(bucket, key, value)`` and sorted per partition, so part files read in name
order give each bucket's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.hashing import hash_bucket, utf16_sort_key
from grist.functions.text import parse_int32
from grist.operators.aggregates import sorted_values
from grist.operators.ordering import with_positions
from grist.operators.records import field, keep_rows, require, with_fields
from grist.plans import sqlbits as q
from grist.sources.tables import read_table

PAIR_TABLE = "pair_lines"
SEP = ","
BUCKETS = 2
BAD_VALUE = "VALUE_NOT_INTEGER"


def parse_pairs(lines: DataFrame, strict: bool) -> DataFrame:
    """Two-field lines as ``key, value`` (plus ``bucket``); other lines are skipped.

    With ``strict`` a bad value fails the job; otherwise such lines get a
    null value and the ``bad`` flag so callers can drop and count them.
    """
    split = with_fields(lines, SEP, "line", "_f")
    two = keep_rows(split, F.size("_f") == 2)
    key = field("_f", 0)
    value = parse_int32(field("_f", 1))
    if strict:
        usable = (F.size("_f") != 2) | value.isNotNull()
        value = require(usable, value, "pair with a non-integer value")
    return two.select(
        key.alias("key"), value.alias("value"), value.isNull().alias("bad")
    )


def kept_pairs(lines: DataFrame) -> DataFrame:
    """Lenient parse with the unusable lines removed: ``key, value``."""
    return keep_rows(parse_pairs(lines, strict=False), ~F.col("bad")).select("key", "value")


def bucketed_order(pairs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, position, key, value`` with 1-based positions inside each bucket."""
    with_bucket = pairs.withColumn("bucket", hash_bucket("key", buckets)).withColumn(
        "_k16", utf16_sort_key("key")
    )
    ordered = with_positions(with_bucket, order=["_k16", "value"], group=["bucket"], max_groups=buckets)
    return ordered.select("bucket", "position", "key", "value")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAIR_TABLE).select("line")


def secondary_sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs ordered by key (UTF-16) then value inside two hash buckets.

    Reads the pairs without bad values, as any of those fails the job.
    """
    lines = read_table(spark, data_dir, f"{PAIR_TABLE}_clean").select("line")
    pairs = parse_pairs(lines, strict=True).select("key", "value")
    return bucketed_order(pairs)


def secondary_sort_pairs_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secondary sort with unparseable values dropped instead of failing."""
    return bucketed_order(kept_pairs(_pairs(spark, data_dir)))


def secondary_sort_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-field lines the lenient sort drops for a non-integer value: ``reason, n``."""
    parsed = parse_pairs(_pairs(spark, data_dir), strict=False)
    return parsed.agg(F.count_if("bad").alias("n")).select(F.lit(BAD_VALUE).alias("reason"), "n")


def pair_sorted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key with all its values ascending (duplicates kept) and their number."""
    return sorted_values(kept_pairs(_pairs(spark, data_dir)), "key", "value", out="key_values")


def pair_global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept pairs in one total order (key by UTF-16 units, then value) with positions."""
    pairs = kept_pairs(_pairs(spark, data_dir)).withColumn("_k16", utf16_sort_key("key"))
    return with_positions(pairs, order=["_k16", "value"], max_groups=1).select("position", "key", "value")


def pair_key_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output file of every distinct key under the key partitioner."""
    keys = kept_pairs(_pairs(spark, data_dir)).select("key").distinct()
    return keys.select("key", hash_bucket("key", BUCKETS).alias("bucket"))


def pair_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per key with the smallest and largest value."""
    return (
        kept_pairs(_pairs(spark, data_dir))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``pair_lines`` view.

_KEPT_SQL = f"""
WITH s AS (SELECT {q.split_fields('line', "','")} AS f FROM pair_lines),
kept AS (
  SELECT f[1] AS key, {q.parse_int('f[2]')} AS value FROM s
  WHERE len(f) = 2 AND {q.parse_int('f[2]')} IS NOT NULL
)
"""

PAIR_KEY_COUNTS_SQL = _KEPT_SQL + """
SELECT key, count(*) AS n, min(value) AS min_value, max(value) AS max_value FROM kept GROUP BY key
"""

PAIR_SORTED_GROUPS_SQL = _KEPT_SQL + """
SELECT key, list_sort(list(value)) AS key_values, count(*) AS n FROM kept GROUP BY key
"""

SECONDARY_SORT_DROPPED_LINES_SQL = f"""
WITH s AS (SELECT {q.split_fields('line', "','")} AS f FROM pair_lines)
SELECT '{BAD_VALUE}' AS reason, count(*) FILTER (WHERE len(f) = 2 AND {q.parse_int('f[2]')} IS NULL) AS n FROM s
"""
