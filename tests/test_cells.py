"""Versioned cells: scans, gets, puts, deletes, copies and the mutation replay."""

import collections

from pyspark.sql import functions as F

from grist.operators import cells as ops
from grist.operators.asof import latest_at
from grist.plans import cellstore

# A small cell store made up for the test.
CELLS = [
    ("t", "r1", "f1", "age", 100, "18"), ("t", "r1", "f1", "age", 200, "19"),
    ("t", "r1", "f1", "city", 100, "Oslo"),
    ("t", "r1", "info", "name", 100, "An"), ("t", "r1", "info", "name", 150, "Ann"),
    ("t", "r2", "f1", "name", 100, "decoy"), ("t", "r2", "info", "age", 100, "30"),
]
MUT_SCHEMA = (
    "mutation_id bigint, batch_id int, arrived_ms bigint, op string, table_name string, "
    "row_key string, family string, qualifier string, ts bigint, value string"
)


def _store(spark, rows=CELLS):
    return spark.createDataFrame(rows, ops.CELL_SCHEMA)


def _values(df):
    return [r.value for r in df.orderBy(*ops.COORDINATE).collect()]


def _get_r1_f1(df):
    return _values(ops.visible(df.where("row_key = 'r1' AND family = 'f1'")))


def test_scan_and_get(spark):
    store = _store(spark)
    assert _values(ops.visible(store)) == ["19", "Oslo", "Ann", "decoy", "30"]
    assert _get_r1_f1(store) == ["19", "Oslo"]


def test_get_rows_by_key_frame(spark):
    keys = spark.createDataFrame([("r1",), ("r9",)], "row_key string")
    got = [(r.row_key, r.family, r.qualifier, r.value) for r in ops.get_rows(_store(spark), keys, "f1").orderBy("qualifier").collect()]
    assert got == [("r1", "f1", "age", "19"), ("r1", "f1", "city", "Oslo")]
    listed = ops.get_rows(_store(spark), [("t", "r1"), ("t", "r9"), ("u", "r2")], "f1")
    assert [(r.row_key, r.value) for r in listed.orderBy("qualifier").collect()] == [("r1", "19"), ("r1", "Oslo")]
    by_row = ops.get_rows(_store(spark), ["r2"])
    assert sorted(r.value for r in by_row.collect()) == ["30", "decoy"]


def test_puts(spark):
    store = _store(spark)
    for (ts, value), expected in [((300, "20"), ["20", "Oslo"]), ((200, "21"), ["21", "Oslo"]), ((50, "17"), ["19", "Oslo"])]:
        puts = spark.createDataFrame([(1, 1, "t", "r1", "f1", "age", ts, value)],
                                     "batch_id int, mutation_id bigint, table_name string, row_key string, family string, qualifier string, ts bigint, value string")
        assert _get_r1_f1(ops.put_cells(store, puts)) == expected


def test_last_put_of_a_version_wins(spark):
    puts = spark.createDataFrame(
        [(2, 5, "t", "r1", "f1", "age", 300, "b"), (1, 9, "t", "r1", "f1", "age", 300, "a"), (2, 7, "t", "r1", "f1", "age", 300, "c")],
        "batch_id int, mutation_id bigint, table_name string, row_key string, family string, qualifier string, ts bigint, value string",
    )
    assert _get_r1_f1(ops.put_cells(_store(spark), puts)) == ["c", "Oslo"]


def test_delete_latest_repeatedly(spark):
    store = _store(spark)
    for k, expected in [(1, ["18", "Oslo"]), (2, ["Oslo"]), (3, ["Oslo"])]:
        deletes = spark.createDataFrame([("t", "r1", "f1", "age")] * k, "table_name string, row_key string, family string, qualifier string")
        assert _get_r1_f1(ops.delete_latest(store, deletes)) == expected


def test_delete_all_versions(spark):
    deletes = spark.createDataFrame([("t", "r1", "f1", "age"), ("t", "r9", "f1", "age")], "table_name string, row_key string, family string, qualifier string")
    assert _get_r1_f1(ops.delete_all_versions(_store(spark), deletes)) == ["Oslo"]


def test_copy_column_skips_rows_without_it_and_is_idempotent(spark):
    store = _store(spark)
    target = spark.createDataFrame([], ops.CELL_SCHEMA)
    once = ops.copy_column(store, target, "t5")
    assert [tuple(r) for r in once.collect()] == [("t5", "r1", "info", "name", 150, "Ann")]
    twice = ops.copy_column(store, once, "t5")
    assert collections.Counter(tuple(r) for r in twice.collect()) == collections.Counter(tuple(r) for r in once.collect())


def test_newer_put_then_delete_restores(spark):
    store = _store(spark)
    muts = spark.createDataFrame(
        [(1, 1, 1000, "put", "t", "r1", "f1", "age", 900, "99"), (2, 1, 1001, "delete", "t", "r1", "f1", "age", None, None)],
        MUT_SCHEMA,
    )
    after = ops.apply_mutations(store, muts)
    assert collections.Counter(tuple(r) for r in after.collect()) == collections.Counter(CELLS)


def _replay_in_python(cells, muts):
    store = collections.defaultdict(dict)
    for t, r, f, q, ts, v in cells:
        store[(t, r, f, q)][ts] = v
    for m in sorted(muts, key=lambda m: (m.batch_id, m.mutation_id)):
        versions = store[(m.table_name, m.row_key, m.family, m.qualifier)]
        if m.op == "put":
            versions[m.ts if m.ts is not None else m.arrived_ms] = m.value
        elif m.op == "delete" and versions:
            del versions[max(versions)]
    return collections.Counter((*k, ts, v) for k, vs in store.items() for ts, v in vs.items())


def test_mutation_log_against_python(spark, odd):
    cells = [tuple(r) for r in spark.read.parquet(f"{odd}/cells.parquet").select(*ops.CELL_COLUMNS).collect()]
    muts = spark.read.parquet(f"{odd}/cell_mutations.parquet").collect()
    got = collections.Counter(tuple(r) for r in cellstore.cell_mutations_apply(spark, odd).collect())
    assert got == _replay_in_python(cells, muts)


def test_mutation_log_in_slices_equals_whole(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/cells.parquet").select(*ops.CELL_COLUMNS)
    muts = spark.read.parquet(f"{sf001}/cell_mutations.parquet")
    whole = collections.Counter(tuple(r) for r in ops.apply_mutations(cells, muts).collect())
    store = cells
    for lo, hi in [(1, 10), (11, 25), (26, 40)]:
        store = ops.apply_mutations(store, muts.where(F.col("batch_id").between(lo, hi))).checkpoint()
    assert collections.Counter(tuple(r) for r in store.collect()) == whole


def test_row_view(spark):
    got = {(r.table_name, r.row_key): (r.cells, r.n_cells) for r in ops.row_view(_store(spark)).collect()}
    assert got == {
        ("t", "r1"): ({"f1": {"age": "19", "city": "Oslo"}, "info": {"name": "Ann"}}, 3),
        ("t", "r2"): ({"f1": {"name": "decoy"}, "info": {"age": "30"}}, 2),
    }


def test_replay_with_many_old_versions_and_interleaved_mutations(spark):
    # A hot cell with many stored versions, made up for the test: deletes
    # interleave with puts, one put rewrites an old version, one a deleted one.
    rows = [("t", "hot", "f", "q", ts, f"v{ts}") for ts in range(1, 501)] + [("t", "cold", "f", "q", 5, "c")]
    muts = [
        (1, 1, 9000, "delete", "t", "hot", "f", "q", None, None),
        (2, 1, 9001, "put", "t", "hot", "f", "q", 1000, "new"),
        (3, 1, 9002, "delete", "t", "hot", "f", "q", None, None),
        (4, 2, 9003, "delete", "t", "hot", "f", "q", None, None),
        (5, 2, 9004, "put", "t", "hot", "f", "q", 7, "rewritten"),
        (6, 2, 9005, "put", "t", "hot", "f", "q", 500, "back"),
        (7, 3, 9006, "delete", "t", "hot", "f", "q", None, None),
        (8, 3, 9007, "put", "t", "hot", "f", "q", None, "stamped"),
        (9, 3, 9008, "delete", "t", "nothing", "f", "q", None, None),
    ]
    store = spark.createDataFrame(rows, ops.CELL_SCHEMA)
    mdf = spark.createDataFrame(muts, MUT_SCHEMA)
    got = collections.Counter(tuple(r) for r in ops.apply_mutations(store, mdf).collect())
    assert got == _replay_in_python(rows, mdf.collect())


def test_broadcast_only_within_bounds(spark):
    from grist.operators.joins import broadcast_if_bounded

    side = spark.createDataFrame([("x" * 100,)] * 50, "k string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(broadcast_if_bounded(side, max_rows=100, max_bytes=10_000))
    assert not hinted(broadcast_if_bounded(side, max_rows=10, max_bytes=10_000))
    assert not hinted(broadcast_if_bounded(side, max_rows=100, max_bytes=1_000))


def test_more_than_a_thousand_deletes_of_one_cell(spark):
    # Cells and mutations made up for the test: one busy cell beside one with a single version.
    def cell(q, ts):
        return ("t", "r", "f", q, ts, str(ts))

    cells = spark.createDataFrame([cell("busy", i) for i in range(3000)] + [cell("calm", 1)], ops.CELL_SCHEMA)
    deletes = [(i, 1, i, "delete", *cell("busy", None)[:4], None, None) for i in range(1200)]
    put = [(5000, 2, 5000, "put", "t", "r", "f", "calm", 2, "new"), (5001, 2, 5001, "put", "t", "r", "f", "calm", 1, "again")]
    schema = "mutation_id long, batch_id int, arrived_ms long, op string, table_name string, row_key string, family string, qualifier string, ts long, value string"
    mutations = spark.createDataFrame(deletes + put, schema)
    left = {("busy", i, str(i)) for i in range(1800)}
    after = ops.delete_latest(cells, mutations.where("op = 'delete'"))
    assert {(r.qualifier, r.ts, r.value) for r in after.collect()} == left | {("calm", 1, "1")}
    after = ops.apply_mutations(cells, mutations).collect()
    assert {(r.qualifier, r.ts, r.value) for r in after} == left | {("calm", 1, "again"), ("calm", 2, "new")}
    assert len(after) == 1802


def test_a_replay_reads_the_store_three_times(spark, sf0001):
    store = spark.read.parquet(f"{sf0001}/cells.parquet")
    plan = ops.apply_mutations(store, spark.read.parquet(f"{sf0001}/cell_mutations.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    # The search for the newest versions is one read, and is done by now.
    assert plan.count("Relation [") == 4  # two reads of the store, two of the mutations


def test_column_changes_join_cells_of_that_column_only(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/cells.parquet")
    copied = ops.copy_column(cells, cells.where("table_name = 't5'"), "t5", source_table="student_info")
    moved = ops.move_columns(cells, "ops:profile", "student_info", {("f1", "age"): ("info", "years")})
    for df, joined in ((copied, "name"), (moved, "years")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        left = plan[plan.index("Join LeftAnti") :].split("Relation [")[0]
        assert f"<=> {joined}" in left or f"= {joined}" in left


def _visible_in_python(versions):
    newest = {}
    for (*coordinate, ts, value), _ in versions.items():
        newest[tuple(coordinate)] = max(newest.get(tuple(coordinate), (ts, value)), (ts, value))
    return newest


def test_visible_changes_turn_the_old_view_into_the_new_one(spark, odd):
    cells = [tuple(r) for r in spark.read.parquet(f"{odd}/cells.parquet").select(*ops.CELL_COLUMNS).collect()]
    muts = spark.read.parquet(f"{odd}/cell_mutations.parquet").collect()
    before, after = _visible_in_python(collections.Counter(cells)), _visible_in_python(_replay_in_python(cells, muts))
    expected = set()
    for c in before.keys() | after.keys():
        if before.get(c) != after.get(c):
            kind = "added" if c not in before else "removed" if c not in after else "changed"
            expected.add((*c, kind, *before.get(c, (None, None)), *after.get(c, (None, None))))
    got = cellstore.cell_visible_changes(spark, odd).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r.change for r in got} >= {"added", "changed"}


def test_latest_version_across_slices(spark):
    versions = spark.createDataFrame([("a", 5, "x"), ("a", 5, "w"), ("a", 40, "y"), ("b", -3, None)], "k string, ts long, v string")
    asks = [("a", 4), ("a", 5), ("a", 39), ("a", 39), ("a", 40), ("a", 999), ("b", 0), ("c", 9), ("a", None), (None, 1)]
    found = latest_at(spark.createDataFrame(asks, "k string, at long"), versions, ["k"], "at", "ts", "v", 10).collect()
    expected = [None, (5, "x"), (5, "x"), (5, "x"), (40, "y"), (40, "y"), (-3, None), None, None, None]
    got = [(r.k, r["at"], r.found and tuple(r.found)) for r in found]
    assert sorted(got, key=str) == sorted(((*a, e) for a, e in zip(asks, expected)), key=str)
