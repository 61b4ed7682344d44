"""The pipeline: every stage's decisions take effect and clean documents stay."""

import os
import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, scratch):
    # Made-up documents: clean ones, a near copy, a shared passage, a test item and toxic ones.
    rng = random.Random(6)

    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(5000)]

    def text(lines):
        return "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(lines))

    docs = {i: text(20) for i in range(60)}
    words = docs[1].split(" ")
    words[50] = "changed"
    docs[100] = " ".join(words).replace("\n", " ")
    passage, item = text(6), text(3)
    docs[2], docs[101] = docs[2] + "\n" + passage, text(10) + "\n" + passage + "\n" + text(2)
    docs[102] = text(10) + " " + item.replace("\n", " ") + " " + text(10)
    toxic = list(range(200, 280))
    docs |= {i: text(5) + f" horrid{rng.randrange(3)} " + text(5) for i in toxic}
    docs |= {300: None, 301: ""}
    rows = [(d, t, "en", None, None if t is None else len(t)) for d, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(d, 1, int(d in toxic)) for d in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = left.columns
        left = stage(spark, left, scratch)
        left.write.parquet(os.path.join(scratch, name))
        left = spark.read.parquet(os.path.join(scratch, name))
        if name != "packing":
            assert left.columns == columns
        seen[name] = {r.doc_id: r for r in left.collect()}
    everything = set(docs)
    assert set(seen["toxicity"]) == everything - set(toxic)
    assert passage not in seen["line_dedup"][101].text and passage in seen["line_dedup"][2].text
    assert seen["line_dedup"][101].n_chars == len(seen["line_dedup"][101].text)
    assert all(seen["line_dedup"][i].text == docs[i] for i in range(60))
    assert set(seen["line_dedup"]) - set(seen["near_dedup"]) == {100}
    clean = everything - set(toxic) - {102}
    assert set(seen["decontamination"]) == set(seen["packing"]) == clean & set(seen["near_dedup"])
    assert set(range(60)) <= set(seen["packing"])


def test_a_row_that_repeats_is_kept_once(spark, scratch):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (1, long, "a"), (1, "another text", "a"), (2, long + " more", "b"), (3, None, "c"), (3, None, "c"), (4, "x y", "d")]
    docs = spark.createDataFrame([*rows, (None, "no id", "e"), (None, "no id", "e")], "doc_id long, text string, lang string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert left.columns == docs.columns
    expected = [rows[0], rows[2], rows[4], rows[6], (None, "no id", "e"), (None, "no id", "e")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_edited_copies_go(spark, scratch):
    # Made-up texts, each with a copy in which 3 words of 100 are changed.
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for i in range(100):
        words = rng.choices(vocabulary, k=rng.choice([100, 200, 400]))
        rows.append((i, " ".join(words)))
        for place in rng.sample(range(len(words)), 3 * len(words) // 100):
            words[place] = "changed"
        rows.append((1000 + i, " ".join(words)))
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    ids = {r.doc_id for r in left.collect()}
    assert ids >= set(range(100))
    assert len(ids) <= 110


def test_tables_without_rows_or_labelled_documents(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame([(1, "one two three", "en", "a", 13), (2, None, None, None, None)], schema)
    for name, docs, left in (("none", documents.limit(0), 0), ("unlabelled", documents, 2)):
        folder = os.path.join(scratch, name)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(9, 1, 1), (8, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert corpus_pipeline.run(spark, folder).count() == left


def test_run(spark, sf0001):
    batches = corpus_pipeline.run(spark, sf0001)
    assert 0 < batches.count() <= spark.read.parquet(f"{sf0001}/documents.parquet").count()
