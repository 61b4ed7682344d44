"""Word-count queries without reference SQL, against Python or their laws."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grist.plans import text


def _corpus(spark, data_dir):
    return [r.line for r in spark.read.parquet(f"{data_dir}/corpus_lines.parquet").select("line").collect()]


def test_case_folded_counts_against_python(spark, sf001):
    expected = Counter(t.lower() for line in _corpus(spark, sf001) for t in re.findall(r"[^ \t\n\r\f]+", line))
    got = {r.word: r.n for r in text.word_count_case_folded(spark, sf001).collect()}
    assert got == dict(expected)


def test_approx_top_words_within_bounds(spark, sf001):
    exact = Counter(t for line in _corpus(spark, sf001) for t in re.findall(r"[^ \t\n\r\f]+", line))
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in text.approx_top_words(spark, sf001).collect()}
    for word, n in exact.items():
        if n > 0.002 * total:
            assert word in got
        if n < 0.001 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total


def test_top_words_ranks_and_ties(spark):
    # Lines made up for the test: ties on count are broken by byte order of the word.
    lines = ["b a c", "a b d", "e", "c"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    listed = spark.createDataFrame([("e",)], "word string")
    counts = text.count_tokens_excluding(df, listed)
    best = counts.orderBy(counts.n.desc(), counts.word.asc()).limit(3).collect()
    assert [(r.word, r.n) for r in best] == [("a", 2), ("b", 2), ("c", 2)]


def test_top_words_query(spark, sf001):
    got = [(r.rank, r.word, r.n) for r in text.top_words(spark, sf001).orderBy("rank").collect()]
    counts = sorted(((r.word, r.n) for r in text.word_count_excluding(spark, sf001).collect()), key=lambda x: (-x[1], x[0].encode("utf-8")))
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(counts[:100])]


def test_counts_per_file_sum_to_total(spark, sf001):
    per_file = Counter()
    for r in text.word_count_by_file(spark, sf001).collect():
        per_file[r.word] += r.n
    assert per_file == Counter({r.word: r.n for r in text.word_count(spark, sf001).collect()})


def test_common_phrases_match_plain_python(spark, odd):
    pairs = Counter()
    for (line,) in spark.read.parquet(f"{odd}/corpus_lines.parquet").select(F.lower("line")).collect():
        tokens = re.findall(r"[^ \t\n\r\f]+", line)
        pairs.update(zip(tokens, tokens[1:]))
    total, firsts, seconds = pairs.total(), Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    scores = {}
    for (a, b), n in pairs.items():
        x, y = firsts[a], seconds[b]
        if n * total > x * y:
            groups = [(n, x, y), (x - n, x, total - y), (y - n, total - x, y), (total - x - y + n, total - x, total - y)]
            scores[a, b] = 2 * sum(o * math.log(o * total / (p * q)) for o, p, q in groups if o)
    got = text.common_phrases(spark, odd).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 101))
    assert [r.score for r in got] == pytest.approx(sorted(scores.values(), reverse=True)[:100], abs=2e-3)
    for r, after in zip(got, [*got[1:], None]):
        pair = r.first_word, r.second_word
        assert r.n == pairs[pair] and abs(r.score - scores[pair]) < 2e-3
        assert after is None or (-r.score, *pair) < (-after.score, after.first_word, after.second_word)


def test_phrases_of_each_file_match_plain_python(spark):
    # Lines made up for the test: a notice repeated in one file, a saying shared by all, one line without a file.
    lines = [("a", "All rights reserved"), ("a", "all  RIGHTS reserved by us"), ("a", "time will tell"), ("b", "time will tell"),
             ("b", "one\ttwo one two"), ("b", ""), ("c", "word"), (None, "time will tell"), (None, "no file here"), ("a", None)]
    pairs = Counter()
    for name, line in lines:
        tokens = re.findall(r"[^ \t\n\r\f]+", (line or "").lower())
        pairs.update((name, *p) for p in zip(tokens, tokens[1:], strict=False))
    every, files, overall = sum(pairs.values()), Counter(), Counter()
    for (name, *p), n in pairs.items():
        files[name] += n
        overall[tuple(p)] += n
    expected = {}
    for (name, *p), n in pairs.items():
        a, b = files[name], overall[tuple(p)]
        table = [(n, a * b), (a - n, a * (every - b)), (b - n, (every - a) * b), (every - a - b + n, (every - a) * (every - b))]
        if n * every > a * b:
            score = 2 * sum(o * math.log(o * every / e) for o, e in table if o)
            expected.setdefault(name, []).append((-round(score, 3), *p, n, b - n))
    df = spark.createDataFrame(lines, "file_name string, line string").repartition(3)
    got = {}
    for r in text.file_phrases(df, top=3).orderBy("file_name", "rank").collect():
        got.setdefault(r.file_name, []).append((-r.score, r.first_word, r.second_word, r.n, r.n_elsewhere))
        assert r.rank == len(got[r.file_name])
    assert got == {name: sorted(found)[:3] for name, found in expected.items()}
    assert text.file_phrases(df.where("file_name = 'a'")).collect() == []
