"""Archives: payloads and revisits read back, and equal files from any partitioning."""

import base64
import hashlib
import os
import time

import pytest
from pyspark.sql import functions as F

from grist.llm.storage import new_folder
from grist.llm.web_archive import page_of, read_archives, read_records, record_id, write_archives, write_record


def test_record_ids_hold_page_ids():
    for page in (0, 5, -1, 2**63 - 1, -(2**63), None):
        assert page_of(record_id(page)) == page_of(record_id(page, 7)) == page
    assert len({record_id(p, c) for p in (None, 0, 1) for c in range(3)}) == 9


def test_round_trip_and_equal_files(spark):
    rows = [(i, f"http://h/{i} é\r\n", f"<p>é{i % 40}</p>\r\n\r\n" * (i % 40)) for i in range(300)]
    rows += [(300, None, None), (301, "u", ""), (7, *rows[7][1:]), (301, "u", "")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, shard int")
    held = {}
    for i, _, html in rows:
        held[html or ""] = max(i, held.get(html or "", i))
    expected, seen = [], set()
    for i, _, html in rows:
        data, own = (html or "").encode(), held[html or ""] == i and i not in seen
        seen.add(i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, len(data), digest, "response" if own else "revisit", None if own else held[html or ""]))
    contents = []
    for parts in (2, 7):
        folder = new_folder(spark, "test-archives")
        shards = write_archives(df.repartition(parts), folder, shard_records=70, file_bytes=3000)
        assert sorted(map(tuple, read_archives(shards, folder).collect()), key=str) == sorted(expected, key=str)
        path = folder.uri.removeprefix("file:")
        contents.append({n: open(f"{path}/{n}", "rb").read() for n in sorted(os.listdir(path)) if not n.endswith(".crc")})
        folder.remove()
    assert contents[0] == contents[1] and len(contents[0]) > 10
    records = [f for n, data in contents[0].items() if n.endswith(".gz") for f, _ in read_records(data)]
    assert len({f["WARC-Record-ID"] for f in records}) == len(rows)


def test_reading_is_spread_and_takes_linear_time(spark):
    df = spark.range(4000).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 1000) as html")
    folder = new_folder(spark, "test-archives")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shards = write_archives(df, folder, shard_records=500)
        readers = read_archives(shards, folder).select("page_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.task for r in readers}) > 1 and len(readers) == 4000
    folder.remove()
    record = write_record(1, 0, "u", b"x" * 100, None)

    def seconds(n):
        since = time.process_time()
        assert sum(1 for _ in read_records(record * n)) == n
        return time.process_time() - since

    assert min(seconds(20_000) for _ in range(3)) < 8 * min(seconds(5_000) for _ in range(3))
    with pytest.raises(ValueError, match="breaks off"):
        list(read_records(record[:-9]))


def test_small_payloads_and_empty_table(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    folder = new_folder(spark, "test-archives")
    got = read_archives(write_archives(df, folder, least_revisit_bytes=3), folder).collect()
    assert sorted((r.page_id, r.refers_to) for r in got) == [(1, None), (2, None), (3, 4), (4, None)]
    folder.remove()
    assert read_archives(write_archives(df.limit(0), folder), folder).collect() == []
