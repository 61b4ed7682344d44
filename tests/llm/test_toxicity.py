"""Toxicity: accuracy on held-out labels, and defined results for odd rows."""

import math
import os
import random

import numpy as np
import pytest

from grist.llm.toxicity import SentenceModel, documents_by_toxicity, score, train, without_toxic


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = documents_by_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    precision, recall = hits / sum(r.predicted for r in rows), hits / sum(r.toxic for r in rows)
    print("precision", precision, "recall", recall)
    assert precision >= 0.85 and recall >= 0.85
    assert all(r.toxic_sentences for r in rows if r.score > 0.9)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", 0.1), (None, " . ", 0.1), (2, "ok", 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert {(r.doc_id, round(r.score, 6)) for r in score(docs, model).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert score(docs.limit(0), model).collect() == []
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    assert np.isfinite(train(docs, labels).offset)
    # No labelled document is in the table.
    labels = spark.createDataFrame([(8, 1), (9, 0)], "doc_id long, toxic int")
    for some in (docs, docs.limit(0)):
        assert sorted(map(str, without_toxic(some, labels).collect())) == sorted(map(str, some.collect()))
    nothing = SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    assert max(r.score for r in score(docs, nothing).collect()) < 1e-9


def _noisy_or(texts, toxic):
    """The model fitted word by word in plain Python: log-odds of a sentence and weights of whole words."""
    sentences = [[s.split() for s in t.split(".") if s.split()] for t in texts]
    vocabulary = sorted({w for doc in sentences for s in doc for w in s})
    docs = {w: [i for i, doc in enumerate(sentences) if any(w in s for s in doc)] for w in vocabulary}
    rate = sum(toxic) / len(toxic)
    telling = [w for w in vocabulary if len(docs[w]) >= 4 and sum(toxic[i] for i in docs[w]) / len(docs[w]) >= min(1, 1.5 * rate)]
    weights, squares, offset, square = dict.fromkeys(telling, 0.0), dict.fromkeys(telling, 1e-8), -9.0, 1e-8
    for _ in range(100):
        slopes, offset_slope = dict.fromkeys(telling, 0.0), 0.0
        for doc, bad in zip(sentences, toxic, strict=True):
            # A word of three letters also counts as its three beginnings.
            p = [1 / (1 + math.exp(-offset - 4 * sum(weights.get(w, 0) for w in s))) for s in doc]
            harmless = math.prod(1 - x for x in p)
            slope = (-harmless / max(1 - harmless, 1e-9) if bad else 1.0) / len(texts)
            for s, x in zip(doc, p, strict=True):
                offset_slope += slope * x
                for w in s:
                    if w in slopes:
                        slopes[w] += slope * x
        for w in telling:
            squares[w] += slopes[w] ** 2
            weights[w] = max(0.0, weights[w] - 0.5 * (slopes[w] + 1e-4) / math.sqrt(squares[w]))
        square += offset_slope**2
        offset -= 0.5 * offset_slope / math.sqrt(square)
    p = [[1 / (1 + math.exp(-offset - 4 * sum(weights.get(w, 0) for w in s))) for s in doc] for doc in sentences]
    return [1 - math.prod(1 - x for x in doc) for doc in p]


def test_scores_match_plain_python(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=3)) for _ in range(60)]
    texts = [". ".join(" ".join(rng.choices(words, k=5)) for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    toxic = [int(words[0] in t or words[1] in t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    model = train(docs, spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert [got[i] for i in range(120)] == pytest.approx(_noisy_or(texts, toxic), abs=1e-3)
