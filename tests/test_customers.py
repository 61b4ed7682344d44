"""Products bought together and similar names, against plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from grist.operators.companions import top_companions
from grist.operators.similar import shared_keys, similar_pairs
from grist.plans import customers


def _companions(members, top):
    held = defaultdict(set)
    for group, item in members:
        held[group].add(item)
    counts = defaultdict(Counter)
    for items in held.values():
        for a in items:
            counts[a].update(items - {a})
    return {
        (item, i + 1, other, n)
        for item, found in counts.items()
        for i, (other, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:top])
    }


@pytest.mark.parametrize("block,unpaired", [(500, 8), (4, 0), (4, 3), (1, 8)])
def test_companions_match_all_pairs(spark, block, unpaired):
    rng = random.Random(block)
    # Made-up baskets; group 0 holds a third of all rows, 1 and 2 are large too.
    members = [(g, f"p{min(rng.randrange(60), rng.randrange(60)):02}") for g in range(40) for _ in range({0: 150, 1: 60, 2: 50}.get(g, rng.randrange(9)))]
    df = spark.createDataFrame(members, "group long, item string").repartition(3)
    got = top_companions(df, 4, block, unpaired).collect()
    assert {tuple(r) for r in got} == _companions(members, 4) and len(got) == len({r[:2] for r in got})


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _near(texts, most):
    texts = sorted(set(texts), key=str.encode)
    pairs = {(a, b, _distance(a, b)) for i, a in enumerate(texts) for b in texts[i + 1 :] if abs(len(a) - len(b)) <= most}
    return {p for p in pairs if p[2] <= most}


@pytest.mark.parametrize("distance", [1, 2])
def test_similar_texts_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    texts = ["".join(rng.choice("ab日😀") for _ in range(rng.randrange(9))) for _ in range(150)]
    for _ in range(40):
        text = [rng.choice("abcdefgh ") for _ in range(rng.randrange(5, 30))]
        for _ in range(4):
            texts.append("".join(text))
            place = rng.randrange(len(text))
            text[place : place + rng.randrange(2)] = rng.choice(["", "x", "é"])
            text = text or ["a"]
    df = spark.createDataFrame([(t,) for t in [*texts, None, texts[0]]], "name string")
    got = similar_pairs(df, "name", distance).collect()
    assert {tuple(r) for r in got} == _near(texts, distance) and len(got) == len(set(got))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_similar_long_texts_match_all_pairs(spark, distance):
    """Texts just short enough to be looked up by what remains of them, beside longer ones."""
    rng = random.Random(distance)
    texts = ["", "a"]
    for _ in range(30):
        text = [rng.choice("abc é") for _ in range(64 // distance + rng.randrange(-3, 4))]
        for _ in range(5):
            texts.append("".join(text))
            place = rng.randrange(len(text))
            text[place : place + rng.randrange(2)] = rng.choice(["", "x", "日"])
    got = similar_pairs(spark.createDataFrame([(t,) for t in texts], "name string"), "name", distance).collect()
    assert {tuple(r) for r in got} == _near(texts, distance) and len(got) == len(set(got))


def test_texts_of_the_same_syllables_are_hardly_compared(spark):
    rng = random.Random(5)
    syllables = ["an", "bel", "cor", "dun", "fen", "gil", "hul", "jor", "kel", "lum", "mar", "nor"]
    texts = {" ".join("".join(rng.choices(syllables, k=3)) for _ in range(2)) for _ in range(3000)}
    values = spark.createDataFrame([(t,) for t in texts], "text string")
    sizes = Counter(r.key for r in shared_keys(values, 2).collect())
    assert sum(n * (n - 1) // 2 for n in sizes.values()) < len(texts)


def test_scores_of_few_customers(spark):
    rows = [(1, "a", "5", "2026-03-01"), (2, "a", "5.00", "2026-03-02"), (3, "a", "7", "2026-03-02"), (3, "b", "x", "2026-03-09")]
    orders = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, cid long, product string, price string, order_date string")
    got = {r.cid: (r.recency_score, r.frequency_score, r.revenue_score) for r in customers.value_scores(customers.sales.priced_orders(orders)).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 1, 1), 3: (2, 1, 4)}
    assert customers.value_scores(customers.sales.priced_orders(orders.limit(0))).count() == 0
