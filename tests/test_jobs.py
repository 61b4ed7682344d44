"""Entry-point jobs: written outputs, their order, and refusal to overwrite."""

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from grist import jobs
from grist.plans import cellstore, pairs, text, weblog
from grist.sources.sinks import OutputExistsError

from tests.conftest import rows


def _text_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_page_views_job(spark, sf001, scratch):
    out, rej = os.path.join(scratch, "views"), os.path.join(scratch, "rejects")
    counters = jobs.page_views_job(spark, f"{sf001}/access_log.parquet", out, rej)
    lines = _text_lines(out)
    expected = sorted((r.province_id, r.views) for r in weblog.page_views_by_province(spark, sf001).collect())
    assert lines == [f"{p}\t{v}" for p, v in expected]
    assert counters == {r.reason: r.n for r in weblog.page_view_reject_counts(spark, sf001).collect()}
    with pytest.raises(OutputExistsError):
        jobs.page_views_job(spark, f"{sf001}/access_log.parquet", out, os.path.join(scratch, "other"))


def test_word_count_jobs_from_text_files(spark, scratch):
    src = os.path.join(scratch, "books")
    _write_text(src, "a.txt", ["the cat  sat ", " The cat", ""])
    _write_text(src, "b.txt", ["   ", "cat\tsat"])
    _write_text(scratch, "stop.txt", ["the", "", "  ", "sat ", "the"])
    out = os.path.join(scratch, "wc")
    jobs.word_count_job(spark, src, out)
    assert _text_lines(out) == ["\t3", "The\t1", "cat\t2", "cat\tsat\t1", "sat\t1", "the\t1"]
    out2 = os.path.join(scratch, "wce")
    jobs.word_count_excluding_job(spark, src, os.path.join(scratch, "stop.txt"), out2)
    assert _text_lines(out2) == ["The\t1", "cat\t3", "sat\t2"]
    with pytest.raises(OutputExistsError):
        jobs.word_count_job(spark, src, out)


def test_word_count_job_matches_query(spark, sf001, scratch):
    out = os.path.join(scratch, "wc")
    jobs.word_count_job(spark, f"{sf001}/corpus_lines.parquet", out)
    lines = _text_lines(out)
    expected = sorted(text.word_count(spark, sf001).collect(), key=lambda r: r.word.encode("utf-8"))
    assert lines == [f"{r.word}\t{r.n}" for r in expected]


def test_order_join_job_reads_a_folder_and_fails_on_bad_ids(spark, scratch):
    # Export files made up for the test.
    src = os.path.join(scratch, "exports")
    _write_text(src, "customers.csv", ["1,Ann,555-0101", "2,Bo,555-0102"])
    _write_text(src, "orders.csv", ["1,pen,2.50,2024-01-05", "9,pad,1.00,2024-02-01"])
    out = os.path.join(scratch, "joined")
    jobs.order_join_job(spark, src, out)
    assert sorted(_text_lines(out)) == ["1,Ann,555-0101,pen,2.50,2024-01-05", "9,null,pad,1.00,2024-02-01"]
    _write_text(src, "header.csv", ["cid,name,phone"])
    bad_out = os.path.join(scratch, "joined-bad")
    with pytest.raises((CapturedException, PySparkException)):
        jobs.order_join_job(spark, src, bad_out)
    assert not glob.glob(os.path.join(bad_out, "part-*"))


def test_secondary_sort_job_writes_ordered_buckets(spark, sf001, scratch):
    out = os.path.join(scratch, "sorted")
    dropped = jobs.secondary_sort_lenient_job(spark, f"{sf001}/pair_lines.parquet", out)
    assert dropped == pairs.secondary_sort_dropped_lines(spark, sf001).first().n
    expected = pairs.secondary_sort_pairs_lenient(spark, sf001)
    for b in (0, 1):
        want = [f"{r.key}\t{r.value}" for r in expected.where(f"bucket = {b}").orderBy("position").collect()]
        assert _text_lines(os.path.join(out, f"bucket={b}")) == want


def test_strict_secondary_sort_fails_on_bad_value(spark, scratch):
    src = os.path.join(scratch, "pairs")
    _write_text(src, "p.txt", ["a,1", "b,x"])
    with pytest.raises((CapturedException, PySparkException)):
        jobs.secondary_sort_job(spark, src, os.path.join(scratch, "out"))


def test_pair_global_sort_job(spark, sf001, scratch):
    out = os.path.join(scratch, "global")
    jobs.pair_global_sort_job(spark, f"{sf001}/pair_lines.parquet", out)
    want = [f"{r.key}\t{r.value}" for r in pairs.pair_global_sort(spark, sf001).orderBy("position").collect()]
    assert _text_lines(out) == want


def test_log_table_job_rerun_replaces(spark, sf001, scratch):
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        jobs.log_table_job(spark, f"{sf001}/access_log.parquet", table, quarantine)
    loaded = spark.read.parquet(table)
    assert loaded.count() == weblog.access_log_to_table(spark, sf001).count()
    assert spark.read.parquet(quarantine).count() == weblog.log_rejects_quarantine(spark, sf001).count()
    assert glob.glob(os.path.join(table, "event_date=*"))


def test_copy_column_job_keeps_source_and_other_cells(spark, sf001, scratch):
    out = os.path.join(scratch, "cells")
    src = f"{sf001}/cells.parquet"
    before = spark.read.parquet(src).count()
    jobs.copy_column_job(spark, src, src, out)
    assert spark.read.parquet(src).count() == before
    new = spark.read.parquet(out)
    assert new.where("table_name <> 'student_names'").count() == spark.read.parquet(src).where("table_name <> 'student_names'").count()
    copied = cellstore.cell_copy_column(spark, sf001)
    assert rows(new.where("table_name = 'student_names'").select(*copied.columns)) == rows(copied)


def test_emp_case_job(spark, sf001, scratch):
    out = os.path.join(scratch, "emp_case")
    jobs.emp_case_job(spark, f"{sf001}/emp.parquet", out)
    got = spark.read.parquet(out)
    assert got.columns == ["ename", "low_ename"] and got.count() == spark.read.parquet(f"{sf001}/emp.parquet").count()


def test_command_line(scratch):
    import subprocess
    import sys

    src = os.path.join(scratch, "books")
    _write_text(src, "a.txt", ["b a", "a"])
    out = os.path.join(scratch, "counts")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "grist", "word-count", src, out],
        cwd=root, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert _text_lines(out) == ["a\t2", "b\t1"]
