"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from grist.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def _expected(docs, width):
    sets = {d: _set(t, width) for d, t in docs}
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def _corpus():
    """Made-up texts: chains of small edits, copies, odd spacing and short texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É x", "日本", "Ab"]
    docs, n = [], 0
    for _ in range(25):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(rng.randrange(1, 14)):
            docs.append((n, rng.choice([" ", "\n", "  \t"]).join(text)))
            n += 1
            for _ in range(rng.choice([0, 1, len(text) // 25])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    for text in ("", None, " \n", "one", "ONE", "one two", "Two One", "one one one one"):
        docs.append((n, text))
        n += 1
    rng.shuffle(docs)
    return docs


def test_groups_match_all_pairs(spark):
    docs = _corpus()
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, kept string").repartition(7)
    for width in (2, 5):
        got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(df, width).collect()}
        assert got == _expected(docs, width)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "A b c"), (None, "a b c")], schema)
    got = sorted((tuple(r) for r in near_duplicate_groups(df, 2).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False)]
    assert near_duplicate_groups(df.limit(0), 2).collect() == []
    assert sorted(map(str, without_near_duplicates(df).toPandas()["text"])) == ["a b c"] * 3


def test_similarities_that_signatures_do_not_cover_are_refused(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    for call in (near_duplicate_groups, without_near_duplicates):
        with pytest.raises(ValueError, match="at least 80"):
            call(df, similarity_percent=79)
    assert near_duplicate_groups(df, similarity_percent=90).count() == 1
