"""Length buckets against every choice of boundaries, and the batches' promises."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from grist.llm.batching import best_boundaries, length_batches, token_counts
from grist.llm.tokens import vocabulary_path


def test_boundaries_waste_least():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 9):
        longest = np.sort(rng.choice(100, n, replace=False) + 1)
        counts = rng.integers(1, 50, n)

        def padded(ends, longest=longest, counts=counts):
            return sum(longest[b] * counts[a + 1 : b + 1].sum() for a, b in zip((-1, *ends), ends, strict=False))

        for k in (1, 2, 3, 20):
            best = min(padded((*c, n - 1)) for m in range(min(k, n)) for c in combinations(range(n - 1), m))
            assert padded(best_boundaries(longest, counts, k)) == best


def test_batches_hold_every_row_within_the_budget(spark):
    rng = np.random.default_rng(2)
    rows = [(i // 2, int(n)) for i, n in enumerate([*rng.integers(1, 3000, 500), 9000, 70_000, 5, 5])]
    df = spark.createDataFrame([*rows, (None, 3)], "doc_id long, n_tokens long").repartition(6)
    got = length_batches(df, buckets=5, batch_tokens=8192).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got if r.doc_id is not None) == sorted(rows) and len(got) == len(rows) + 1
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_tokens
        batches[r.batch].append(r)
    assert sorted(batches) == list(range(len(batches)))
    for own in batches.values():
        assert len({(r.bucket, r.padded_tokens) for r in own}) == 1
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert len(own) * own[0].padded_tokens <= 8192 or len(own) == 1
    assert length_batches(df.limit(0)).collect() == []


def test_counts_include_the_end(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "the cat")], "doc_id long, text string")
    assert sorted(map(tuple, token_counts(df, vocabulary_path()).collect())) == [(1, 1), (2, 1), (3, 3)]
