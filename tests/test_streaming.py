"""Streaming jobs over inputs cut into increments, stopped and restarted."""

import collections
import datetime
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from grist import jobs
from grist.operators import cells as ops
from grist.plans import text, visitors, weblog
from grist.streaming import cells as cell_stream
from grist.streaming import counts, hourly, ingest, traffic, visits
from grist.streaming.common import file_stream, run_until_caught_up
from grist.streaming.parts import PartTable


def _slices(table_path, folder, order, pieces):
    """Write the table as ``pieces`` files in ``order``; file times follow the order."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(table_path)
    t = t.take(pc.sort_indices(t, sort_keys=[(c, "ascending") for c in order]))
    step = -(-t.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return t.schema, paths


def _hide(paths):
    """Move files out of the watched folder (to simulate data not yet arrived)."""
    hidden = []
    for p in paths:
        waiting = os.path.join(os.path.dirname(os.path.dirname(p)), "not-yet-arrived")
        os.makedirs(waiting, exist_ok=True)
        target = os.path.join(waiting, os.path.basename(p))
        os.rename(p, target)
        hidden.append((target, p))
    return hidden


def _arrive(hidden):
    for target, p in hidden:
        os.rename(target, p)


def _spark_schema(spark, path):
    return spark.read.parquet(path).schema


def test_page_views_stream_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "log")
    _, paths = _slices(f"{sf001}/access_log.parquet", src, ["received_at", "line_id"], 5)
    schema = _spark_schema(spark, f"{sf001}/access_log.parquet")
    later = _hide(paths[2:])
    deltas, progress = os.path.join(scratch, "deltas"), os.path.join(scratch, "progress")
    run_until_caught_up(counts.start_page_views(file_stream(spark, src, schema, max_files_per_trigger=1), deltas, progress, True))
    _arrive(later)
    run_until_caught_up(counts.start_page_views(file_stream(spark, src, schema, max_files_per_trigger=1), deltas, progress, True))
    assert collections.Counter(tuple(r) for r in counts.read_page_views(spark, deltas).collect()) == collections.Counter(
        tuple(r) for r in weblog.page_views_by_province(spark, sf001).collect()
    )
    assert collections.Counter(tuple(r) for r in counts.read_reject_counts(spark, deltas).collect()) == collections.Counter(
        tuple(r) for r in weblog.page_view_reject_counts(spark, sf001).collect()
    )


def test_word_count_stream_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "lines")
    _, paths = _slices(f"{sf001}/corpus_lines.parquet", src, ["line_id"], 4)
    schema = _spark_schema(spark, f"{sf001}/corpus_lines.parquet")
    later = _hide(paths[1:])
    deltas, progress = os.path.join(scratch, "deltas"), os.path.join(scratch, "progress")
    run_until_caught_up(counts.start_word_count(file_stream(spark, src, schema, max_files_per_trigger=1), deltas, progress, True))
    _arrive(later)
    run_until_caught_up(counts.start_word_count(file_stream(spark, src, schema, max_files_per_trigger=2), deltas, progress, True))
    assert collections.Counter(tuple(r) for r in counts.read_word_counts(spark, deltas).collect()) == collections.Counter(
        tuple(r) for r in text.word_count(spark, sf001).collect()
    )


def test_hourly_stream_does_not_depend_on_cuts(spark, sf001, scratch):
    schema = _spark_schema(spark, f"{sf001}/access_log.parquet")
    results = []
    for pieces in (1, 6):
        src = os.path.join(scratch, f"log{pieces}")
        _slices(f"{sf001}/access_log.parquet", src, ["received_at", "line_id"], pieces)
        out, progress = os.path.join(scratch, f"hours{pieces}"), os.path.join(scratch, f"progress{pieces}")
        run_until_caught_up(hourly.start_hourly_views(file_stream(spark, src, schema, max_files_per_trigger=1), out, progress, True))
        closed = collections.Counter(tuple(r) for r in hourly.read_hourly_views(spark, out, include_open=False).collect())
        assert sum(closed.values()) > 0
        results.append(collections.Counter(tuple(r) for r in hourly.read_hourly_views(spark, out).collect()))
    assert results[0] == results[1]
    # A closed hour is final: the batch rule gives the same count.
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    batch = hourly.countable_lines(log).groupBy("window_start", "province_id").count()
    assert results[0] == collections.Counter(tuple(r) for r in batch.collect())


def test_cell_mutation_stream_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "muts")
    _, paths = _slices(f"{sf001}/cell_mutations.parquet", src, ["batch_id", "mutation_id"], 4)
    schema = _spark_schema(spark, f"{sf001}/cell_mutations.parquet")
    initial = spark.read.parquet(f"{sf001}/cells.parquet")
    later = _hide(paths[2:])
    versions, progress = os.path.join(scratch, "store"), os.path.join(scratch, "progress")
    run_until_caught_up(cell_stream.start_cell_mutations(file_stream(spark, src, schema, max_files_per_trigger=1), initial, versions, progress, True))
    _arrive(later)
    run_until_caught_up(cell_stream.start_cell_mutations(file_stream(spark, src, schema, max_files_per_trigger=1), initial, versions, progress, True))
    got = collections.Counter(tuple(r) for r in cell_stream.current_store(spark, initial, versions).collect())
    whole = ops.apply_mutations(initial.select(*ops.CELL_COLUMNS), spark.read.parquet(f"{sf001}/cell_mutations.parquet"))
    assert got == collections.Counter(tuple(r) for r in whole.collect())


def test_incremental_ingest_runs(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    table = os.path.join(scratch, "table")
    loaded = 0
    for cut in ["2026-03-03 12:00:00", "2026-03-09 00:00:00", None, None]:
        loaded += ingest.ingest_run(spark, log, table, until=cut)
    assert loaded == log.count()
    got = collections.Counter(tuple(r) for r in ingest.read_loaded(spark, table).collect())
    assert got == collections.Counter(tuple(r) for r in weblog.access_log_to_table(spark, sf001).collect())
    rejected = ingest.read_quarantine(spark, table).groupBy("reason").count()
    assert collections.Counter(tuple(r) for r in rejected.collect()) == collections.Counter(
        tuple(r) for r in weblog.page_view_reject_counts(spark, sf001).collect()
    )


def test_ingest_parses_each_line_once(spark, scratch, monkeypatch):
    # Log lines made up for the test, among them one without a line and a repeated one.
    good = "\t".join("7" if i in (23, 24) else "2026-03-02 10:15:00" if i == 17 else f"f{i}" for i in range(30))
    at = datetime.datetime(2026, 3, 2, 11)
    rows = [(1, "a", at, good), (1, "a", at, good), (2, "a", at, "too\tshort"), (3, "b", at, ""), (4, "b", at, None), (5, "b", None, good)]
    log = spark.createDataFrame(rows, "line_id long, file_name string, received_at timestamp_ntz, line string")
    kept, cut_lineage = [], ingest.cut_lineage
    monkeypatch.setattr(ingest, "cut_lineage", lambda df: kept.append(cut_lineage(df)) or kept[-1])
    table = os.path.join(scratch, "table")
    assert ingest.ingest_run(spark, log, table) == len(rows)
    # Both outputs come from parsed lines; the text of a line is only kept where it is rejected.
    assert {(r.line_id, r.url, r.line) for r in kept[0].where("reason is null and line_id < 4").collect()} == {(1, "f1", None)}
    validated = weblog.validate_lines(log)
    loaded, rejected = weblog.typed_lines(validated), validated.where("reason is not null").select("line_id", "file_name", "received_at", "line", "reason")
    for got, expected in ((ingest.read_loaded(spark, table), loaded), (ingest.read_quarantine(spark, table), rejected)):
        assert collections.Counter(map(tuple, got.select(*expected.columns).collect())) == collections.Counter(map(tuple, expected.collect()))


def test_hourly_lateness_rule(spark):
    # Log lines made up for the test: only fields 1 (url), 17 (event time) and 23 (province) matter.
    def line(event_time, province="7"):
        fields = ["x"] * 30
        fields[1], fields[17], fields[23] = "/a", event_time, province
        return "\t".join(fields)

    rows = [
        ("2026-03-02 10:59:59", line("2026-03-02 10:15:00.123456")),  # on time
        ("2026-03-02 13:00:00", line("2026-03-02 10:30:00")),  # exactly at the allowance: kept
        ("2026-03-02 13:00:00.000001", line("2026-03-02 10:45:00")),  # just past it: late
        ("2026-03-02 11:00:00", line("2026-03-02 10:61:00")),  # not a real time: left out
        ("2026-03-02 11:00:00", line("2026/03/02 10:00:00")),  # other form: left out
        ("2026-03-02 11:00:00", line("2026-02-27 09:00:00")),  # clock skew, days late: late
        ("2026-03-02 11:30:00", line("2026-03-02 11:10:00", "+7")),  # next hour, same province
    ]
    df = spark.createDataFrame(rows, "received_at string, line string").selectExpr(
        "cast(received_at as timestamp_ntz) as received_at", "line"
    )
    got = {(str(r.window_start), r.province_id): r["count"] for r in hourly.countable_lines(df).groupBy("window_start", "province_id").count().collect()}
    assert got == {("2026-03-02 10:00:00", 7): 2, ("2026-03-02 11:00:00", 7): 1}


def test_interrupted_increment_is_not_counted(spark, scratch):
    # An increment's folder that no manifest names stands for a write cut short by a failure.
    table = PartTable(scratch, counts.WORD_SCHEMA)
    good = spark.createDataFrame([("a", 2)], counts.WORD_SCHEMA)
    table.replace(good, F.lit("all"), ["all"], 0)
    good.write.parquet(os.path.join(scratch, "increment-1-broken", "part=all"))
    assert [tuple(r) for r in counts.read_word_counts(spark, scratch).collect()] == [("a", 2)]
    table.replace(good.union(good), F.lit("all"), ["all"], 0)
    assert counts.read_word_counts(spark, scratch).count() == 1


def test_parts_that_an_increment_does_not_touch_stay(spark, scratch):
    table = PartTable(scratch, "k string, n int")
    table.replace(spark.createDataFrame([("a", 1), ("b", 1)], table.schema), F.col("k"), [], 0)
    before = table.parts(spark)
    table.replace(spark.createDataFrame([("b", 2)], table.schema), F.col("k"), ["b"], 1)
    assert table.parts(spark)["a"] == before["a"]
    table.replace(spark.createDataFrame([], table.schema), F.col("k"), ["b"], 2)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 1)]
    assert table.read(spark, ["b"]).isEmpty()


def test_many_increments_leave_few_folders_and_survive_a_restart(spark, scratch):
    lines, result, progress = (os.path.join(scratch, x) for x in ("lines", "result", "progress"))
    schema = "line string"
    os.makedirs(lines)

    def arrive(numbers):
        for i in numbers:
            pq.write_table(pa.table({"line": [f"all w{i % 7}"]}), os.path.join(lines, f"{i}.parquet"))
        stream = file_stream(spark, lines, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        run_until_caught_up(counts.start_word_count(stream, result, progress, True))

    arrive(range(30))
    assert len([f for f in os.listdir(result) if f.startswith("increment-")]) == 2
    arrive(range(30, 50))
    assert len([f for f in os.listdir(result) if f.startswith("increment-")]) <= 4
    expected = collections.Counter(f"w{i % 7}" for i in range(50)) + collections.Counter(all=50)
    assert {r["word"]: r["n"] for r in counts.read_word_counts(spark, result).collect()} == expected


def test_daily_traffic_does_not_depend_on_cuts_and_restarts(spark, sf001, scratch):
    src, out = os.path.join(scratch, "log"), os.path.join(scratch, "report")
    _, paths = _slices(f"{sf001}/access_log.parquet", src, ["received_at", "line_id"], 4)
    later = _hide(paths[2:])
    jobs.daily_traffic_stream_job(spark, src, out, once=True)
    _arrive(later)
    jobs.daily_traffic_stream_job(spark, src, out, once=True)
    got = {(r["day"], r["province_id"]): (r["views"], r["visitors"]) for r in traffic.read_daily_traffic(spark, out).collect()}
    views = {tuple(r)[:2]: r["views"] for r in weblog.page_views_by_province_day(spark, sf001).select("day", "province_id", "views").collect()}
    assert {k: v for k, (v, _) in got.items()} == views
    guids = collections.defaultdict(set)
    for r in weblog.access_log_to_table(spark, sf001).where("event_date is not null").select("event_date", "province_id", "guid").collect():
        guids[r[0], r[1]] |= {r["guid"]} if (r["guid"] or "").strip() else set()
    assert {k: v for k, (_, v) in got.items()} == {k: len(v) for k, v in guids.items()}


def test_visits_are_handed_on_once(spark, sf001, scratch):
    src, out = os.path.join(scratch, "log"), os.path.join(scratch, "visits")
    _, paths = _slices(f"{sf001}/access_log.parquet", src, ["received_at", "line_id"], 4)
    later = _hide(paths[2:])
    jobs.visits_stream_job(spark, src, out, once=True)
    early = {tuple(r) for r in visits.read_visits(spark, out).collect()}
    _arrive(later)
    jobs.visits_stream_job(spark, src, out, once=True)
    ended = [tuple(r) for r in visits.read_visits(spark, out).collect()]
    assert early and early < set(ended) and len(ended) == len(set(ended))
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    columns = ["guid", "session_start", "session_end", "views", "exit_url"]
    expected = collections.Counter(tuple(r) for r in visitors.sessions(visits.on_time(log)).select(*columns).collect())
    assert collections.Counter(tuple(r) for r in visits.read_visits(spark, out, include_open=True).collect()) == expected


def test_hourly_stream_closes_each_hour_once_and_final(spark, sf001, scratch):
    schema = _spark_schema(spark, f"{sf001}/access_log.parquet")
    src = os.path.join(scratch, "log")
    _, paths = _slices(f"{sf001}/access_log.parquet", src, ["received_at", "line_id"], 6)
    later = _hide(paths[3:])
    folder, progress = os.path.join(scratch, "job"), os.path.join(scratch, "progress")
    run_until_caught_up(hourly.start_hourly_views(file_stream(spark, src, schema, max_files_per_trigger=1), folder, progress, True))
    _arrive(later)
    run_until_caught_up(hourly.start_hourly_views(file_stream(spark, src, schema, max_files_per_trigger=1), folder, progress, True))
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    expected = collections.Counter(tuple(r) for r in hourly.countable_lines(log).groupBy("window_start", "province_id").count().collect())
    everything = collections.Counter(tuple(r) for r in hourly.read_hourly_views(spark, folder).collect())
    assert everything == expected
    emitted = [tuple(r) for r in hourly.read_hourly_views(spark, folder, include_open=False).collect()]
    keys = [(w, p) for w, p, _ in emitted]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    final = {(w, p): n for w, p, n in expected}
    assert all(final[(w, p)] == n for w, p, n in emitted)


def test_job_folder_is_stable_and_versioned(spark):
    from grist.streaming.common import LAYOUT_VERSION, job_folder

    a = job_folder(spark, "some_job", "/data/tables/log.parquet")
    assert a == job_folder(spark, "some_job", "/data/tables/log.parquet")
    assert a != job_folder(spark, "some_job", "/data/other/log.parquet")
    assert f"layout-{LAYOUT_VERSION}" in a and "some_job" in a


def test_replaced_table_starts_afresh_and_added_file_resumes(spark, scratch):
    from grist.streaming.common import job_folder
    from grist.streaming.counts import word_count_streaming

    table = f"{scratch}/corpus_lines.parquet"

    def write(line, mode):
        df = spark.createDataFrame([(1, "f", line)], "line_id long, file_name string, line string")
        df.coalesce(1).write.mode(mode).parquet(table)

    def counts():
        return {r["word"]: r["n"] for r in word_count_streaming(spark, scratch).collect()}

    write("a b a", "overwrite")
    assert counts() == {"a": 2, "b": 1}
    first = job_folder(spark, "word_count_stream", table)
    write("b c", "append")
    assert counts() == {"a": 2, "b": 2, "c": 1}
    assert job_folder(spark, "word_count_stream", f"file:{table}") == first
    write("x y z", "overwrite")
    assert counts() == {"x": 1, "y": 1, "z": 1}
    assert job_folder(spark, "word_count_stream", table) != first
