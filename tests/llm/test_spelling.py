"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from grist.llm.spelling import PositionIndex, letter_runs, spelling_variants


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(counts, least_length, least_n):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_n}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and _distance(v, w) == 1] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), form[w] and words[form[w]]))
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    counts = Counter()
    # Made-up words of few letters, so that many are near each other, repeated letters among them.
    for _ in range(350):
        counts["".join(rng.choice("aabé") for _ in range(rng.randrange(3, 10)))] += rng.choice([1, 2, 3, 5, 9, 40])
    counts |= Counter({"abcdefghijklmnopqrstuvwxyz": 8, "abcdefghijklmnopqrstuvwxy": 4, "bcdefghijklmnopqrstuvwxyz": 4})
    df = spark.createDataFrame([(w,) for w in counts.elements()] + [(None,)], "run string").repartition(5)
    for least_length, least_n in ((5, 3), (3, 1)):
        got = spelling_variants(df, least_length, least_n).collect()
        assert {tuple(r) for r in got} == _expected(counts, least_length, least_n)
        assert len(got) == len({r.word for r in got})


def test_index_finds_one_error():
    rng = random.Random(6)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(7))) for _ in range(200)})
    index = PositionIndex(words)
    for word in [*words, "aaaaaaaaaa"]:
        assert [w for i, w in enumerate(words) if index.one_error(word) >> i & 1] == [w for w in words if _distance(w, word) == 1]


def test_runs_and_empty_tables(spark):
    texts = [(1, "Ab-Éc ÉC×d1x"), (1, None), (2, ""), (None, "İstanbul")]
    got = letter_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={d}, run={lower(r)!r})" for d, t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    assert spelling_variants(spark.createDataFrame([], "run string")).count() == 0
