"""History of one row, checked against the store after all mutations, and moved columns."""

from grist import jobs
from grist.operators.cell_history import row_history
from grist.operators.cells import CELL_SCHEMA, move_columns
from grist.plans import cellstore

MUTATIONS = (
    "batch_id int, mutation_id long, op string, table_name string, row_key string, family string, "
    "qualifier string, ts long, value string, arrived_ms long"
)


def test_each_version_names_its_writer_and_its_end(spark):
    cells = spark.createDataFrame([("t", "r", "f", "q", 5, "old"), ("t", "other", "f", "q", 5, "x")], CELL_SCHEMA)
    log = [
        (1, 1, "put", "t", "r", "f", "q", 5, "new", 0),
        (1, 2, "put", "t", "r", "f", "q", None, "last", 9),
        (2, 3, "delete", "t", "r", "f", "q", None, None, 10),
        (2, 4, "put", "t", "r", "f", "p", 5, "p", 11),
        (2, 5, "delete", "t", "r", "f", "none", None, None, 12),
    ]
    found = row_history(cells, spark.createDataFrame(log, MUTATIONS), "t", "r").orderBy("position").collect()
    assert [tuple(r) for r in found] == [
        (1, "f", "p", 5, "p", 4, None, None),
        (2, "f", "q", 5, "old", None, 1, "put"),
        (3, "f", "q", 5, "new", 1, None, None),
        (4, "f", "q", 9, "last", 2, 3, "delete"),
    ]


def test_versions_without_an_end_are_the_stored_ones(spark, sf001):
    history = cellstore.cell_row_history(spark, sf001).where("ended_by is null")
    store = cellstore.cell_mutations_apply(spark, sf001)
    row = store.where(f"table_name = '{cellstore.GET_TABLE}' and row_key = '{cellstore.GET_ROW}'")
    columns = ["family", "qualifier", "ts", "value"]
    expected = sorted(map(tuple, row.select(*columns).collect()))
    assert expected and sorted(map(tuple, history.select(*columns).collect())) == expected


def test_moving_columns_again_changes_nothing(spark, sf001, scratch):
    once = cellstore.cell_columns_migrate(spark, sf001)
    twice = move_columns(once, cellstore.MOVE_SOURCE, cellstore.MOVE_TARGET, cellstore.MOVE_COLUMNS)
    rows = sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, twice.collect())) == rows
    names = [f"{':'.join(a)}={':'.join(b)}" for a, b in cellstore.MOVE_COLUMNS.items()]
    out = f"{scratch}/moved"
    jobs.move_columns_job(spark, f"{sf001}/cells.parquet", out, cellstore.MOVE_SOURCE, cellstore.MOVE_TARGET, names)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == rows
