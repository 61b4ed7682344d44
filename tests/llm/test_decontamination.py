"""Test items in documents: search against plain sums, and planted items."""

import random

import pyarrow as pa

from grist.llm import decontamination, wordhash
from grist.llm.decontamination import ItemIndex, contaminated, without_contaminated


def _texts(rng, n, words):
    vocabulary = [f"w{i % 30 if i % 3 else i}" for i in range(3000)]
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(*words))) for _ in range(n)]


def test_search_finds_all_above_the_threshold():
    rng = random.Random(1)
    index = ItemIndex(list(range(700)), _texts(rng, 700, (8, 40)))
    for threshold in (0.05, 0.2, 0.5):
        for _ in range(40):
            words = sorted(rng.sample(range(len(index.words)), 150))
            sums = {}
            for w in words:
                for item, share in zip(*index.postings[w], strict=True):
                    sums[item] = sums.get(item, 0) + share
            got = dict(index.search(words, threshold))
            assert set(got) >= {i for i, s in sums.items() if s >= threshold + 1e-9}
            assert all(abs(sums[i] - s) < 1e-9 for i, s in got.items())


def test_whole_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    items = _texts(rng, 80, (10, 40))
    docs = _texts(rng, 150, (5, 200))
    for i in range(0, 150, 3):
        # Parts of items of any size, some with words left out.
        own = rng.choice(items).split()
        own = [w for w in own[rng.randrange(len(own) // 2) :] if rng.random() < 0.9]
        docs[i] += " " + " ".join(own) + " " + docs[i - 1]
    index = ItemIndex(list(range(80)), items)
    expected = {}
    for d, text in enumerate(docs):
        terms, per_word, _ = wordhash.terms(*wordhash.text_bytes(pa.array([text])))
        for item in range(80):
            found = index._best_stretch(item, terms, wordhash.chain(terms, 2))
            if found:
                expected[d, item] = [round(x, 6) for x in found]
    assert len(expected) > 10
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for size in (8_000_000, 3000):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
        got = {(r.doc_id, r.item_id): [round(x, 6) for x in r[2:]] for r in contaminated(df, tests).collect()}
        assert got == expected


def test_planted_items_are_found_and_clean_documents_left(spark):
    rng = random.Random(2)
    items = _texts(rng, 60, (20, 50))
    docs = [(i, t) for i, t in enumerate(_texts(rng, 300, (0, 900)))]
    planted = set()
    for i in range(0, 300, 10):
        item = rng.randrange(60)
        words, own = docs[i][1].split(), items[item].upper().split()
        own[rng.randrange(len(own))] = "changed"
        at = rng.randrange(len(words) + 1)
        docs[i] = (i, " ".join(words[:at] + [",\n".join(own)] + words[at:]))
        planted.add((i, item))
    half = items[0].split()
    docs += [(900, " ".join(half[: len(half) // 2])), (901, None), (902, ""), (None, items[1]), (0, docs[0][1])]
    df = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(4)
    tests = spark.createDataFrame([*enumerate(items), (7, items[7]), (98, None), (99, "w1 w2")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(df, tests).collect()}
    assert got == planted | {(None, 1)}
    kept = {r.doc_id for r in without_contaminated(df, tests).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in planted}
    assert contaminated(df, tests.limit(0)).collect() == contaminated(df.limit(0), tests).collect() == []


def test_a_long_item_does_not_make_short_ones_match_far_apart_words(spark):
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(5000)]
    short = [rng.sample(vocabulary, 16) for _ in range(5)]
    reading = rng.sample(vocabulary, 2000)
    # All word pairs of the short items, but spread over 1,500 words; and one item whole.
    pairs = [h[i : i + 2] for h in short for i in range(15)]
    rng.shuffle(pairs)
    spread = [w for pair in pairs for w in (*pair, *rng.sample(vocabulary, 18))]
    docs = [(1, " ".join(spread)), (2, " ".join(spread[:700] + short[3] + spread[700:])), (3, " ".join(reading[:1500]))]
    items = spark.createDataFrame([*enumerate(map(" ".join, short)), (9, " ".join(reading))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert got.keys() == {(2, 3)}
    assert got[2, 3] == 1.0


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions with their answers.
    long_chinese = "哪一位科学家在巴黎的实验室里首先发现了镭元素？居里夫人和她的丈夫"
    long_thai = "แม่น้ำสายใดยาวที่สุดในประเทศไทยและไหลผ่านจังหวัดใดบ้าง แม่น้ำชีไหลผ่านขอนแก่น"
    items = {1: "Who wrote Hamlet? Shakespeare", 2: "法国的首都是哪里？巴黎", 3: long_chinese, 4: long_thai, 5: "New York", 6: "巴黎", 7: "2 + 3 = 5"}
    docs = {
        10: "Quiz: “who wrote Hamlet?” Shakespeare, of course. New York.",
        11: "Shakespeare wrote Hamlet. Who wrote the others? 2 and 3, then 5",
        12: "问答：法国的首都是哪里? 巴黎。下一题",
        13: "巴黎是法国的首都，哪里都有博物馆",
        14: "今天的题目是" + long_chinese.replace("首先", "最早") + "都很有名",
        15: "居里夫人在巴黎学习，她的丈夫也是一位科学家，他们的实验室里没有暖气，镭元素很少",
        16: "ถาม" + long_thai + "ตอบ",
        17: "ประเทศไทยมีจังหวัดมากมายและมีแม่น้ำหลายสายที่สวยงาม คนไทยชอบไปเที่ยวทะเลในวันหยุดยาวกับครอบครัว",
        18: "He said 2 + 3 = 5.",
        19: "Who wrote Hamlet",
        20: "Shakespeare",
    }
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").coalesce(1)
    got = contaminated(df, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(10, 1), (12, 2), (14, 3), (16, 4), (18, 7)}
