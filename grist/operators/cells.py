"""Versioned wide-column cells kept as a long table.

A store is a DataFrame ``(table_name, row_key, family, qualifier, ts, value)``.
A *coordinate* is ``(table_name, row_key, family, qualifier)``; coordinate
plus ``ts`` is a *version* and is unique. The visible value of a coordinate is
its version with the greatest ``ts``.

Reads pick the visible version with ``max(struct(ts, value))`` per
coordinate, an aggregate with a map-side partial step, so a hot row with
millions of versions is reduced before the shuffle. Writes (puts, deletes,
copies) are table-to-table transforms that produce a new store.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grist.operators.asof import latest_at
from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

COORDINATE = ["table_name", "row_key", "family", "qualifier"]
VERSION = COORDINATE + ["ts"]
CELL_COLUMNS = VERSION + ["value"]
CELL_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, ts bigint, value string"
)

#: Slices in which the versions of one cell are ranked.
_SLICES = 64
#: Span of the slices in which mutations are matched with stored versions: one hour.
_REVIEW_SLICE_MS = 3_600_000


def visible(cells: DataFrame, coordinate: Sequence[str] = COORDINATE) -> DataFrame:
    """The newest version of every coordinate: ``coordinate + [ts, value]``."""
    best = F.max(F.struct("ts", "value")).alias("_v")
    return cells.groupBy(*coordinate).agg(best).select(
        *coordinate, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value")
    )


def select_cells(
    cells: DataFrame,
    table_name: str | None = None,
    family: str | None = None,
    qualifier: str | None = None,
) -> DataFrame:
    """Exact, case-sensitive equality filters; they reach the Parquet scan."""
    cond = F.lit(True)
    for name, val in (("table_name", table_name), ("family", family), ("qualifier", qualifier)):
        if val is not None:
            cond = cond & (F.col(name) == F.lit(val))
    return cells.where(cond)


def get_rows(cells: DataFrame, keys, family: str | None = None) -> DataFrame:
    """Visible cells of the rows named in ``keys`` (optionally one family only).

    ``keys`` is either a list of row keys / ``(table_name, row_key)`` pairs,
    which becomes an ``isin`` filter that reaches the Parquet scan, or a
    DataFrame with ``row_key`` (and optionally ``table_name``), which is
    semi-joined after a size check decides whether to broadcast it. Unknown
    rows give nothing.
    """
    picked = select_cells(cells, family=family)
    if isinstance(keys, DataFrame):
        on = [c for c in ("table_name", "row_key") if c in keys.columns]
        wanted = broadcast_if_bounded(keys.select(*on).distinct())
        return visible(picked.join(wanted, on, "left_semi"))
    keys = list(keys)
    if keys and isinstance(keys[0], tuple):
        tables = sorted({t for t, _ in keys})
        rows = sorted({r for _, r in keys})
        pairs = F.struct("table_name", "row_key").isin([F.struct(F.lit(t), F.lit(r)) for t, r in keys])
        cond = F.col("table_name").isin(tables) & F.col("row_key").isin(rows) & pairs
    else:
        cond = F.col("row_key").isin(keys)
    return visible(picked.where(cond))


def scan_range(cells: DataFrame, start_row: str | None, stop_row: str | None) -> DataFrame:
    """Rows with ``start_row <= row_key < stop_row`` in binary (UTF-8 byte) order."""
    cond = F.lit(True)
    if start_row is not None:
        cond = cond & (F.col("row_key") >= F.lit(start_row))
    if stop_row is not None:
        cond = cond & (F.col("row_key") < F.lit(stop_row))
    return cells.where(cond)


def as_of(cells: DataFrame, as_of_ts: int) -> DataFrame:
    """The store as it was at ``as_of_ts``: newest version not after that time."""
    return visible(cells.where(F.col("ts") <= F.lit(as_of_ts)))


def effective_ts(ts: Column | str = "ts", arrived: Column | str = "arrived_ms") -> Column:
    """A put's version time: its own ``ts``, or its arrival time when absent."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    arrived = F.col(arrived) if isinstance(arrived, str) else arrived
    return F.coalesce(ts, arrived)


def _last_puts(puts: DataFrame) -> DataFrame:
    """The value that each version has after all ``puts``."""
    last = F.max(F.struct("batch_id", "mutation_id", "value")).alias("_w")
    return puts.groupBy(*VERSION).agg(last).select(*VERSION, F.col("_w.value").alias("value"))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert versions: a put replaces the value of an existing version or adds it.

    ``puts`` has the cell columns plus ``batch_id`` and ``mutation_id``;
    among several puts of one version the last in (batch_id, mutation_id)
    order wins. Only the puts are shuffled (to pick the last one per
    version); the store is filtered against the written versions with an
    anti join that broadcasts them when their number is within the bound,
    so a small batch never reshuffles a large store.
    """
    last = _last_puts(puts)
    kept = cells.join(broadcast_if_bounded(last.select(*VERSION)), VERSION, "left_anti")
    return kept.unionByName(last)


def _newest_versions(cells: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """The ``_k`` newest versions of every coordinate in ``counts``, of which ``most`` is the largest ``_k``.

    Versions are ranked within slices of their coordinate first, and what is
    left of the slices within the whole, so that no task gets all versions of a
    busy cell. For a small ``most`` Spark also limits the rows before the shuffle.
    """
    newest_first = F.col("ts").desc()
    versions = cells.select(*VERSION).join(counts, COORDINATE)
    versions = versions.withColumn("_slice", F.pmod(F.xxhash64("ts"), F.lit(_SLICES)))
    for keys in ([*COORDINATE, "_slice"], COORDINATE):
        ranked = versions.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(newest_first)))
        versions = ranked.where((F.col("_r") <= most) & (F.col("_r") <= F.col("_k"))).drop("_r")
    return versions.select(*VERSION)


def delete_latest(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Each delete removes the newest remaining version of its coordinate.

    ``k`` deletes of one coordinate remove its ``k`` newest versions; a
    coordinate with no versions left ignores further deletes. The removed
    versions - at most one per delete - are found first, and the store is then
    anti-joined against them without being shuffled itself.
    """
    counts = cut_lineage(deletes.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("_k")))
    most = counts.agg(F.max("_k")).first()[0] or 0
    if most == 0:
        return cells.select(*CELL_COLUMNS)
    removed = _newest_versions(cells, broadcast_if_bounded(counts, materialised=True), most)
    return cells.join(broadcast_if_bounded(removed), VERSION, "left_anti").select(*CELL_COLUMNS)


def retain_versions(cells: DataFrame, keep: int) -> DataFrame:
    """Only the newest ``keep`` versions of every coordinate.

    The rank filter runs as a group limit on each task before the shuffle,
    so a coordinate with very many versions sends at most ``keep`` rows per
    task to the final ranking.
    """
    newest_first = Window.partitionBy(*COORDINATE).orderBy(F.col("ts").desc())
    ranked = cells.withColumn("_r", F.row_number().over(newest_first))
    return ranked.where(F.col("_r") <= keep).select(*CELL_COLUMNS)


def delete_all_versions(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove every version of each coordinate named by at least one delete."""
    named = broadcast_if_bounded(deletes.select(*COORDINATE).distinct())
    return cells.join(named, COORDINATE, "left_anti")


def copy_column(
    source: DataFrame,
    target: DataFrame,
    target_table: str,
    family: str = "info",
    qualifier: str = "name",
    source_table: str | None = None,
) -> DataFrame:
    """Copy the visible ``family:qualifier`` cells of ``source`` into ``target``.

    Each copied cell keeps its row key, ts and value, replacing a version of
    the target with that exact ts or adding it; other target cells stay.
    Rows without the column are skipped. Returns the whole new target.
    Copying twice gives the same result as copying once. Only the target's
    cells of that column are joined; all others pass through as they are.
    """
    picked = visible(select_cells(source, source_table, family, qualifier))
    copies = picked.withColumn("table_name", F.lit(target_table)).select(*CELL_COLUMNS)
    return _replaced(target.select(*CELL_COLUMNS), _is_column([(family, qualifier)]), copies)


def _is_column(names: Sequence[tuple[str, str]]) -> Column:
    """Whether a cell belongs to one of the ``(family, qualifier)`` columns; the test reaches the scan."""
    here = F.lit(False)
    for family, qualifier in names:
        here = here | (F.col("family").eqNullSafe(family) & F.col("qualifier").eqNullSafe(qualifier))
    return here


def _replaced(cells: DataFrame, touched: Column, new: DataFrame) -> DataFrame:
    """``cells`` with the versions in ``new``, all of which are ``touched`` ones, added or put in place of theirs."""
    kept = cells.where(touched).join(new.select(*VERSION), VERSION, "left_anti")
    return cells.where(~touched).unionByName(kept).unionByName(new)


def move_columns(
    cells: DataFrame, source_table: str, target_table: str, columns: dict[tuple[str, str], tuple[str, str]]
) -> DataFrame:
    """Move whole columns, every version of them, from one table to another under new names.

    ``columns`` maps ``(family, qualifier)`` of the source to that of the
    target. A moved version replaces one of the target with the same row key,
    column and ts. Returns both tables as they are afterwards; doing it again
    changes nothing. Only cells under the new names are joined.
    """
    if len(set(columns.values())) < len(columns):
        raise ValueError("two columns can't move to the same name")
    both = cells.where(F.col("table_name").isin(source_table, target_table)).select(*CELL_COLUMNS)
    new_name = F.lit(None)
    for (family, qualifier), (to_family, to_qualifier) in columns.items():
        here = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        to = F.struct(F.lit(to_family).alias("family"), F.lit(to_qualifier).alias("qualifier"))
        new_name = F.when(here, to).otherwise(new_name)
    leaving = (F.col("table_name") == source_table) & _is_column(list(columns))
    moved = both.where(leaving).withColumn("_to", new_name).select(
        F.lit(target_table).alias("table_name"), "row_key", "_to.family", "_to.qualifier", "ts", "value"
    )
    renamed = (F.col("table_name") == target_table) & _is_column(list(columns.values()))
    return _replaced(both.where(~leaving), renamed, moved)


def apply_mutations(cells: DataFrame, mutations: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Apply puts and deletes in (batch_id, mutation_id) order and return the new store.

    A put writes version (coordinate, ts or arrived_ms) with its value; a
    delete removes the newest version present at that moment. So where a
    coordinate has deletes, its mutations are replayed in order; where it has
    only puts, the last one of each version counts. Each delete removes one
    version, so of a coordinate hit by ``d`` deletes only its ``d`` newest
    stored versions can disappear, and only versions a put rewrites can change
    value. Everything else stays in Spark.

    The versions and mutations to replay are hash-partitioned by coordinate
    and sorted, and each task replays its coordinates in one ordered pass
    (``mapInPandas``) with a max-heap for the deletes; the work per coordinate
    is bounded by its mutations, not by its stored versions.
    """
    muts = mutations.select(
        *COORDINATE,
        effective_ts().alias("ts"),
        "value",
        "op",
        "batch_id",
        "mutation_id",
    )
    # Coordinates with deletes and how many, computed once.
    deletes = muts.where(F.col("op") == "delete").groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("_k"))
    deletes = cut_lineage(deletes)
    most = deletes.agg(F.max("_k")).first()[0] or 0
    deletes = broadcast_if_bounded(deletes, materialised=True)
    puts = muts.where(F.col("op") == "put")
    if most == 0:
        return put_cells(cells.select(*CELL_COLUMNS), puts)
    changed = broadcast_if_bounded(puts.select(*VERSION).unionByName(_newest_versions(cells, deletes, most)).distinct())
    kept = cells.select(*CELL_COLUMNS).join(changed, VERSION, "left_anti")
    deleting = deletes.select(*COORDINATE)
    last = _last_puts(puts.join(deleting, COORDINATE, "left_anti"))
    muts = muts.join(deleting, COORDINATE, "left_semi")
    replayed_base = cells.join(deleting, COORDINATE, "left_semi").join(changed, VERSION, "left_semi").select(
        *CELL_COLUMNS,
        F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("int").alias("batch_id"),
        F.lit(None).cast("bigint").alias("mutation_id"),
        F.lit(0).alias("_kind"),
    )
    staged = replayed_base.unionByName(muts.withColumn("_kind", F.lit(1)))
    n = num_partitions or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = staged.repartition(n, *COORDINATE).sortWithinPartitions(
        *COORDINATE, "_kind", "batch_id", "mutation_id"
    )

    # Defined here so that it is shipped to the workers by value.
    def replay(batches):
        import heapq

        out = {c: [] for c in CELL_COLUMNS}

        def flush(key, versions):
            for ts, value in versions.items():
                out["table_name"].append(key[0])
                out["row_key"].append(key[1])
                out["family"].append(key[2])
                out["qualifier"].append(key[3])
                out["ts"].append(ts)
                out["value"].append(value)

        def emit():
            frame = pd.DataFrame(
                {c: pd.Series(v, dtype="int64" if c == "ts" else "object") for c, v in out.items()}
            )
            for v in out.values():
                v.clear()
            return frame

        key, versions, heap = None, {}, []
        for pdf in batches:
            columns = [pdf[c].tolist() for c in (*COORDINATE, "ts", "value", "op", "_kind")]
            for t, r, f, q, ts, value, op, kind in zip(*columns):
                if (t, r, f, q) != key:
                    if key is not None:
                        flush(key, versions)
                    key, versions, heap = (t, r, f, q), {}, []
                if kind == 0 or op == "put":
                    if ts not in versions:
                        heapq.heappush(heap, -ts)
                    versions[ts] = value
                elif op == "delete":
                    while heap and -heap[0] not in versions:
                        heapq.heappop(heap)
                    if heap:
                        del versions[-heapq.heappop(heap)]
            if len(out["ts"]) >= 50_000:
                yield emit()
        if key is not None:
            flush(key, versions)
        yield emit()

    replayed = ordered.mapInPandas(replay, CELL_SCHEMA)
    return kept.unionByName(last).unionByName(replayed)


def visible_changes(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Coordinates that readers see differently once ``mutations`` are applied.

    Returns ``COORDINATE + [change, old_ts, old_value, new_ts, new_value]``;
    ``change`` is added, removed or changed. Only coordinates named by a
    mutation can differ, so the rest of the store isn't compared or replayed.
    """
    named = broadcast_if_bounded(mutations.select(*COORDINATE).distinct())
    touched = cut_lineage(cells.select(*CELL_COLUMNS).join(named, COORDINATE, "left_semi"))
    old = visible(touched).withColumnsRenamed({"ts": "old_ts", "value": "old_value"})
    new = visible(apply_mutations(touched, mutations)).withColumnsRenamed({"ts": "new_ts", "value": "new_value"})
    both = old.join(new, COORDINATE, "full")
    change = F.when(F.col("old_ts").isNull(), "added").when(F.col("new_ts").isNull(), "removed").otherwise("changed")
    same = F.col("old_ts").eqNullSafe(F.col("new_ts")) & F.col("old_value").eqNullSafe(F.col("new_value"))
    return both.where(~same).select(*COORDINATE, change.alias("change"), "old_ts", "old_value", "new_ts", "new_value")


def change_review(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Each mutation beside the stored version that it follows (a put) or removes (a delete).

    Mutations are judged one by one against ``cells``, not after each other. A
    put follows the newest version not after its own time, which may be the one
    that it replaces.
    """
    is_put = F.col("op") == "put"
    at = F.when(is_put, effective_ts()).otherwise(F.lit((1 << 63) - 1))
    requests = mutations.select("mutation_id", "op", *COORDINATE, at.alias("at"), "value")
    found = latest_at(requests, cells, COORDINATE, "at", "ts", "value", _REVIEW_SLICE_MS)
    return found.select(
        "mutation_id",
        "op",
        *COORDINATE,
        F.col("found.ts").alias("old_ts"),
        F.col("found.value").alias("old_value"),
        F.when(is_put, F.col("at")).alias("new_ts"),
        F.when(is_put, F.col("value")).alias("new_value"),
    )


def row_view(cells: DataFrame) -> DataFrame:
    """One record per row: ``cells`` maps family to qualifier to visible value."""
    vis = visible(cells)
    fams = vis.groupBy("table_name", "row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
    )
    return fams.groupBy("table_name", "row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "_q"))).alias("cells"),
        F.sum("_n").cast("bigint").alias("n_cells"),
    )


def version_counts(cells: DataFrame) -> DataFrame:
    """Versions per coordinate with their oldest and newest ts."""
    return cells.groupBy(*COORDINATE).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
    )


def put_conflicts(puts: DataFrame) -> DataFrame:
    """Versions written two or more times within one batch, with how far the values disagree.

    ``puts`` carries ``batch_id``, ``mutation_id``, the coordinate, the
    effective ``ts`` and ``value``. ``values`` counts distinct texts, a null
    value counting as one text of its own.
    """
    keys = ["batch_id", *VERSION]
    per_value = puts.groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("_c"), F.max("mutation_id").alias("_m")
    )
    return (
        per_value.groupBy(*keys)
        .agg(
            F.sum("_c").cast("bigint").alias("puts"),
            F.count(F.lit(1)).alias("values"),
            F.max("_m").alias("last_mutation_id"),
        )
        .where(F.col("puts") >= 2)
    )


def table_summary(cells: DataFrame) -> DataFrame:
    """Per (table, family): distinct rows, distinct (row, qualifier), versions, value bytes."""
    per_coord = cells.groupBy("table_name", "family", "row_key", "qualifier").agg(
        F.count(F.lit(1)).alias("_v"), F.sum(F.octet_length("value")).alias("_b")
    )
    per_row = per_coord.groupBy("table_name", "family", "row_key").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_v"), F.sum("_b").alias("_b")
    )
    return per_row.groupBy("table_name", "family").agg(
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("_c").cast("bigint").alias("coordinates"),
        F.sum("_v").cast("bigint").alias("versions"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
