"""Shards of equal counts that match the mixture of sources."""

import zlib
from collections import Counter, defaultdict

from grist.llm.mixture_shards import mixture_shards


def test_counts_slots_and_mixture(spark):
    rows = [(i, f"t{i % 5}" if i % 9 else None, "big" if i % 3 else (None if i % 2 else "small")) for i in range(1003)]
    rows += rows[:4]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, shard int")
    got = mixture_shards(df.repartition(7), shards=16).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((r[0], r[2]) for r in rows)
    counts = Counter(r.shard for r in got)
    assert sorted(counts) == list(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
        own = Counter(r.source for r in got if r.shard == shard)
        for source, of in Counter(r.source for r in got).items():
            assert abs(own[source] - of / 16) <= 2
    again = mixture_shards(df.repartition(3), shards=16).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_few_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a", "s"), (2, "b", "s")], "doc_id long, text string, source string")
    assert sorted(r.slot for r in mixture_shards(df).collect()) == [0, 0]
    assert mixture_shards(df.limit(0)).collect() == []


def test_sizes_checksums_and_order(spark):
    texts = ["", None, "é", "日本 \U0001f600", "x" * 5000]
    rows = [(i, texts[i % 5], f"s{i % 7 % 3}") for i in range(400)]
    got = mixture_shards(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5), shards=7).collect()
    data = {i: (t or "").encode() for i, t, _ in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(b) + 1, zlib.crc32(b)) for i, b in data.items()}
    # Up to any place in the order, every source has had its share of the rows.
    of, so_far = Counter(s for _, _, s in rows), defaultdict(int)
    for place, r in enumerate(sorted(got, key=lambda r: (r.shard, r.slot)), 1):
        so_far[r.source] += 1
        assert all(abs(so_far[s] - place * n / len(rows)) <= 2 for s, n in of.items())
