"""Versioned cell store jobs: scans, gets, puts, deletes, copies and reports.

The store is the ``cells`` table, one row per stored version
``(table_name, row_key, family, qualifier, ts, value)``; requests are the
``cell_mutations`` log of puts and deletes, applied in
``(batch_id, mutation_id)`` order. Every change produces a new store as a
DataFrame; jobs write it to a new location and never over their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.operators import cells as ops
from grist.operators.cell_history import row_history
from grist.sources.tables import read_table

CELLS_TABLE = "cells"
MUTATIONS_TABLE = "cell_mutations"

# Parameters of the client read, the family scan, the range scan, the
# point-in-time read and the column copy.
GET_TABLE = "ops:profile"
GET_ROW = "20260301_10000"
GET_FAMILY = "f1"
FAMILY_TABLE = "student_info"
FAMILY = "info"
RANGE_START = "20260305"
RANGE_STOP = "20260308"
AS_OF_MS = 1772928000000  # 2026-03-08 00:00 UTC
RETAIN_VERSIONS = 3
COPY_SOURCE = "student_info"
COPY_TARGET = "student_names"
COPY_FAMILY = "info"
COPY_QUALIFIER = "name"
MOVE_SOURCE = "ops:profile"
MOVE_TARGET = "student_info"
MOVE_COLUMNS = {("f1", "age"): ("info", "age"), ("f1", "city"): ("info", "city"), ("f1", "phone"): ("info", "mobile")}


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS_TABLE).select(*ops.CELL_COLUMNS)


def _mutations(spark: SparkSession, data_dir: str, op: str | None = None) -> DataFrame:
    muts = read_table(spark, data_dir, MUTATIONS_TABLE)
    return muts.where(F.col("op") == op) if op else muts


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put requests with their effective version time."""
    puts = _mutations(spark, data_dir, "put")
    return puts.select(
        "batch_id", "mutation_id", *ops.COORDINATE, ops.effective_ts().alias("ts"), "value"
    )


def cell_scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible version of every coordinate, ordered by coordinate in byte order."""
    return ops.visible(_cells(spark, data_dir)).orderBy(*ops.COORDINATE)


def cell_get_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible cells of one row and family: ``qualifier, ts, value``."""
    found = ops.get_rows(_cells(spark, data_dir), [(GET_TABLE, GET_ROW)], GET_FAMILY)
    return found.select("qualifier", "ts", "value")


def cell_select_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible cells of one family across one table: ``row_key, qualifier, ts, value``."""
    picked = ops.select_cells(_cells(spark, data_dir), FAMILY_TABLE, FAMILY)
    return ops.visible(picked).select("row_key", "qualifier", "ts", "value")


def cell_scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible cells with ``RANGE_START <= row_key < RANGE_STOP`` over all tables."""
    return ops.visible(ops.scan_range(_cells(spark, data_dir), RANGE_START, RANGE_STOP))


def cell_read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it was at ``AS_OF_MS``."""
    return ops.as_of(_cells(spark, data_dir), AS_OF_MS)


def cell_row_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as a map from family to qualifier to visible value."""
    return ops.row_view(_cells(spark, data_dir))


def cell_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per coordinate and their time range."""
    return ops.version_counts(_cells(spark, data_dir))


def cell_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, coordinates, versions and value bytes per table and family."""
    return ops.table_summary(_cells(spark, data_dir))


def cell_put_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after all puts; the last put of a version wins."""
    return ops.put_cells(_cells(spark, data_dir), _puts(spark, data_dir))


def cell_put_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions written more than once inside one batch."""
    return ops.put_conflicts(_puts(spark, data_dir))


def cell_delete_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after the deletes, each removing the newest remaining version."""
    return ops.delete_latest(_cells(spark, data_dir), _mutations(spark, data_dir, "delete"))


def cell_delete_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after whole-column deletes."""
    return ops.delete_all_versions(_cells(spark, data_dir), _mutations(spark, data_dir, "delete"))


def cell_mutations_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after the whole mutation log, applied in order."""
    return ops.apply_mutations(_cells(spark, data_dir), _mutations(spark, data_dir))


def cell_retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store keeping only the newest ``RETAIN_VERSIONS`` versions of every cell."""
    return ops.retain_versions(_cells(spark, data_dir), RETAIN_VERSIONS)


def cell_copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the target table after copying ``info:name`` into it."""
    cells = _cells(spark, data_dir)
    source = cells.where(F.col("table_name") == COPY_SOURCE)
    target = cells.where(F.col("table_name") == COPY_TARGET)
    copied = ops.copy_column(source, target, COPY_TARGET, COPY_FAMILY, COPY_QUALIFIER)
    return copied.select("row_key", "family", "qualifier", "ts", "value")


def cell_columns_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns moved with their whole history into the student table under new names."""
    return ops.move_columns(_cells(spark, data_dir), MOVE_SOURCE, MOVE_TARGET, MOVE_COLUMNS)


def cell_visible_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that readers see differently after the whole mutation log, to bring copies up to date."""
    return ops.visible_changes(_cells(spark, data_dir), _mutations(spark, data_dir))


def cell_change_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change request beside the stored version that it would follow or remove."""
    return ops.change_review(_cells(spark, data_dir), _mutations(spark, data_dir))


def cell_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version one busy row ever held, with the mutations that wrote and ended it."""
    return row_history(_cells(spark, data_dir), _mutations(spark, data_dir), GET_TABLE, GET_ROW)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``cells`` and ``cell_mutations`` views.

_VISIBLE = """
SELECT table_name, row_key, family, qualifier, arg_max(ts, ts) AS ts, arg_max(value, ts) AS value
FROM cells {where} GROUP BY ALL
"""

CELL_SCAN_LATEST_SQL = _VISIBLE.format(where="")

CELL_GET_ROW_SQL = f"""
SELECT qualifier, ts, value FROM ({_VISIBLE.format(where=f"WHERE table_name = '{GET_TABLE}' AND row_key = '{GET_ROW}' AND family = '{GET_FAMILY}'")})
"""

CELL_SELECT_FAMILY_SQL = f"""
SELECT row_key, qualifier, ts, value FROM ({_VISIBLE.format(where=f"WHERE table_name = '{FAMILY_TABLE}' AND family = '{FAMILY}'")})
"""

CELL_SCAN_RANGE_SQL = _VISIBLE.format(
    where=f"WHERE row_key >= '{RANGE_START}' AND row_key < '{RANGE_STOP}'"
)

CELL_READ_AS_OF_SQL = _VISIBLE.format(where=f"WHERE ts <= {AS_OF_MS}")

CELL_VERSION_COUNTS_SQL = """
SELECT table_name, row_key, family, qualifier, count(*) AS versions, min(ts) AS oldest_ts,
       max(ts) AS newest_ts
FROM cells GROUP BY ALL
"""

CELL_TABLE_SUMMARY_SQL = """
SELECT table_name, family, count(DISTINCT row_key) AS row_keys,
       count(DISTINCT (row_key, qualifier)) AS coordinates, count(*) AS versions,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes
FROM cells GROUP BY table_name, family
"""

_PUTS = """
SELECT batch_id, mutation_id, table_name, row_key, family, qualifier,
       coalesce(ts, arrived_ms) AS ts, value
FROM cell_mutations WHERE op = 'put'
"""

CELL_PUT_BATCH_SQL = f"""
WITH p AS ({_PUTS}),
last_put AS (
  SELECT table_name, row_key, family, qualifier, ts,
         arg_max(value, (batch_id, mutation_id)) AS value
  FROM p GROUP BY ALL
)
SELECT c.* FROM cells c ANTI JOIN last_put l USING (table_name, row_key, family, qualifier, ts)
UNION ALL SELECT * FROM last_put
"""

CELL_PUT_CONFLICTS_SQL = f"""
WITH p AS ({_PUTS})
SELECT batch_id, table_name, row_key, family, qualifier, ts, count(*) AS puts,
       count(DISTINCT coalesce(value, chr(0) || 'null')) AS values, max(mutation_id) AS last_mutation_id
FROM p GROUP BY ALL HAVING count(*) >= 2
"""

CELL_DELETE_ALL_VERSIONS_SQL = """
SELECT * FROM cells c ANTI JOIN (SELECT * FROM cell_mutations WHERE op = 'delete') d
USING (table_name, row_key, family, qualifier)
"""

CELL_DELETE_LATEST_SQL = """
WITH d AS (
  SELECT table_name, row_key, family, qualifier, count(*) AS k
  FROM cell_mutations WHERE op = 'delete' GROUP BY ALL
), r AS (
  SELECT c.*, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS rn
  FROM cells c
)
SELECT r.table_name, r.row_key, r.family, r.qualifier, r.ts, r.value
FROM r LEFT JOIN d USING (table_name, row_key, family, qualifier)
WHERE r.rn > coalesce(d.k, 0)
"""

CELL_COPY_COLUMN_SQL = f"""
WITH src AS (
  SELECT row_key, family, qualifier, arg_max(ts, ts) AS ts, arg_max(value, ts) AS value
  FROM cells WHERE table_name = '{COPY_SOURCE}' AND family = '{COPY_FAMILY}' AND qualifier = '{COPY_QUALIFIER}'
  GROUP BY ALL
), tgt AS (
  SELECT row_key, family, qualifier, ts, value FROM cells WHERE table_name = '{COPY_TARGET}'
)
SELECT * FROM tgt ANTI JOIN src USING (row_key, family, qualifier, ts)
UNION ALL SELECT * FROM src
"""

CELL_RETAIN_VERSIONS_SQL = f"""
SELECT table_name, row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS r
  FROM cells
) WHERE r <= {RETAIN_VERSIONS}
"""

CELL_COLUMNS_MIGRATE_SQL = f"""
WITH names(family, qualifier, to_family, to_qualifier) AS (
  VALUES {", ".join(str(a + b) for a, b in MOVE_COLUMNS.items())}
), moved AS (
  SELECT '{MOVE_TARGET}' AS table_name, row_key, to_family AS family, to_qualifier AS qualifier, ts, value
  FROM cells JOIN names USING (family, qualifier) WHERE table_name = '{MOVE_SOURCE}'
)
SELECT c.* FROM (
  SELECT table_name, row_key, family, qualifier, ts, value FROM cells
  WHERE table_name = '{MOVE_TARGET}'
     OR table_name = '{MOVE_SOURCE}' AND (family, qualifier) NOT IN (SELECT (family, qualifier) FROM names)
) c ANTI JOIN moved USING (table_name, row_key, family, qualifier, ts)
UNION ALL SELECT * FROM moved
"""

CELL_CHANGE_REVIEW_SQL = """
WITH m AS (
  SELECT mutation_id, op, table_name, row_key, family, qualifier, value,
         CASE op WHEN 'put' THEN coalesce(ts, arrived_ms) ELSE 9223372036854775807 END AS at_ms
  FROM cell_mutations
)
SELECT mutation_id, op, m.table_name, m.row_key, m.family, m.qualifier, c.ts AS old_ts, c.value AS old_value,
       CASE op WHEN 'put' THEN at_ms END AS new_ts, CASE op WHEN 'put' THEN m.value END AS new_value
FROM m ASOF LEFT JOIN cells c
  ON m.table_name = c.table_name AND m.row_key = c.row_key AND m.family = c.family AND m.qualifier = c.qualifier
 AND m.at_ms >= c.ts
"""
