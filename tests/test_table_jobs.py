"""Jobs that write tables: contents, replacement on a rerun, and refusal to overwrite."""

import json

import pytest

from grist import __main__ as command_line
from grist import jobs
from grist.operators.cells import COORDINATE
from grist.plans import cellstore, sales, staff
from grist.sources.sinks import OutputExistsError

from tests.conftest import rows


def test_shop_tables_match_their_counts(spark, sf001, scratch):
    names = ["customers", "orders", "quarantine"]
    for _ in range(2):
        counts = jobs.shop_tables_job(spark, f"{sf001}/shop_records.parquet", *[f"{scratch}/{n}" for n in names])
        assert {n: spark.read.parquet(f"{scratch}/{n}").count() for n in names} == {n: counts[n] for n in names}


def test_daily_sales_and_orders_set_aside_are_all_orders(spark, scratch):
    # Made-up orders, most of them broken on purpose.
    lines = [
        "1,tea,2.50,2026-03-04", "2,tea,1,04-Mar-2026", "1,tea,2.505,2026-03-04", "1,tea,2,2026-02-30",
        "1,tea,2,04-MAR-2026", "1,tea,2,2026-03-04\r", "x,tea,2,2026-03-04", "1,Tea,0.1,29-Feb-2024", "1,name,phone",
    ]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(f"{scratch}/in.parquet")
    assert jobs.daily_sales_job(spark, f"{scratch}/in.parquet", f"{scratch}/out", f"{scratch}/aside") == 4
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r["product"], str(r.day), r.orders, str(r.revenue)) for r in found) == [
        ("Tea", "2024-02-29", 1, "0.10"), ("tea", "2026-03-04", 2, "3.50")
    ]
    aside = {r.line_id: r.reason for r in spark.read.parquet(f"{scratch}/aside").collect()}
    assert aside == {2: sales.BAD_PRICE, 3: sales.BAD_DATE, 4: sales.BAD_DATE, 5: sales.BAD_DATE}


@pytest.mark.parametrize("files", [1, 3])
def test_name_buckets_keep_every_name(spark, sf001, scratch, files):
    source, out = f"{sf001}/emp.parquet", f"{scratch}/names"
    jobs.name_buckets_job(spark, source, out, files)
    emp = spark.read.parquet(source).where("ename is not null")
    expected = emp.select("empno", "ename", staff.initial_bucket().cast("int").alias("bucket"))
    assert rows(spark.read.parquet(out).select("empno", "ename", "bucket")) == rows(expected)


def test_mutated_store_goes_to_a_new_place(spark, sf001, scratch):
    cells, log, out = f"{sf001}/cells.parquet", f"{sf001}/cell_mutations.parquet", f"{scratch}/store"
    jobs.apply_mutations_job(spark, cells, log, out)
    assert rows(spark.read.parquet(out)) == rows(cellstore.cell_mutations_apply(spark, sf001))
    with pytest.raises(OutputExistsError):
        jobs.apply_mutations_job(spark, cells, log, out)
    with pytest.raises(ValueError):
        jobs.apply_mutations_job(spark, cells, log, f"{scratch}/other", mode="unknown")


def test_scan_writes_the_visible_cells(spark, sf001, scratch):
    jobs.scan_cells_job(spark, f"{sf001}/cells.parquet", f"{scratch}/scan")
    expected = cellstore.cell_scan_latest(spark, sf001).select(*COORDINATE, "ts", "value")
    assert rows(spark.read.parquet(f"{scratch}/scan").select(*expected.columns)) == rows(expected)


def test_command_line_passes_column_names(spark, monkeypatch, capsys):
    calls = []
    monkeypatch.setattr(command_line, "build_session", lambda app_name: spark)
    for job in ("copy-column", "move-columns", "apply-mutations"):
        names = command_line._JOBS[job][1]
        monkeypatch.setitem(command_line._JOBS, job, (lambda _, *a, **k: calls.append((a, k)) or len(calls), names))
    command_line.main(["copy-column", "a", "b", "c", "--family", "f", "--target-table", "t"])
    command_line.main(["move-columns", "a", "b", "s", "t", "f:a=g:b", "f:c=g:d"])
    command_line.main(["apply-mutations", "a", "b", "c", "--mode", "puts"])
    assert calls == [
        (("a", "b", "c"), {"family": "f", "target_table": "t"}),
        (("a", "b", "s", "t", ["f:a=g:b", "f:c=g:d"]), {}),
        (("a", "b", "c"), {"mode": "puts"}),
    ]
    assert [json.loads(line) for line in capsys.readouterr().out.split()] == [1, 2, 3]
