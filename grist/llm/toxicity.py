"""Toxic documents and the sentences that make them so, learnt from document labels alone.

A document is toxic if at least one of its sentences is (noisy-or): its score
is 1 minus the product of each sentence's probability of being harmless. A
sentence's log-odds are a common offset plus a weight of 0 or more for each of
its words and of their beginnings, which inflected and compound words share.
Training fits both to the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import wordhash
from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

THRESHOLD = 0.3
#: Labelled documents of each class that a model is fitted on at most.
MOST_OF_CLASS = 3000
#: Documents of the fitted ones that a word or beginning must be in to get a weight.
LEAST_DOCUMENTS = 4
#: Bytes of the word beginnings that get weights of their own.
BEGINNINGS = (4, 5, 6)
STEPS = 100
SHRINKAGE = 1e-4
#: Log-odds of a sentence before training; low, so that long harmless texts stay harmless.
FIRST_OFFSET = -9.0

_BREAKS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class SentenceModel:
    """Sorted hashes of words and beginnings, their weights, and the log-odds of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    offset: float

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], 0.0)


def _sentences(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings; each word's sentence; each sentence's row, first and last byte."""
    data, offsets = wordhash.text_bytes(texts)
    hashes, starts, stops, first = wordhash.words(data, offsets, wordhash.NOT_ALPHANUMERIC)
    hasher = wordhash.span_hasher(data)
    begun = [hasher(starts, np.minimum(starts + n, stops)) + np.uint64(n) for n in BEGINNINGS]
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    breaks = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts)
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(breaks) != 0) | (np.diff(rows) != 0)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(hashes))[: len(begin)] - 1
    return [hashes, *begun], np.cumsum(new) - 1, rows[begin], starts[begin], stops[last]


@dataclass
class Examples:
    """Labelled documents as their telling words, each with the number of its sentence among all of them.

    Sentences without a telling word are only counted.
    """

    toxic: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    plain_sentences: np.ndarray
    words: np.ndarray
    places: np.ndarray


def fit(vocabulary: np.ndarray, known: Examples) -> SentenceModel:
    """Fit a model to examples; their ``weight`` says how many documents each one stands for."""
    weights, offset = np.zeros(len(vocabulary)), FIRST_OFFSET
    square, square_offset = np.full(len(vocabulary), 1e-8), 1e-8
    total = known.weight.sum()

    def odds_to_p(odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    for _ in range(STEPS):
        p = odds_to_p(offset + np.bincount(known.places, weights[known.words], len(known.row)))
        plain = odds_to_p(np.float64(offset))
        log_harmless = np.bincount(known.row, np.log1p(-np.minimum(p, 1 - 1e-12)), len(known.toxic))
        harmless = np.exp(log_harmless + known.plain_sentences * np.log1p(-min(plain, 1 - 1e-12)))
        slope = np.where(known.toxic, -harmless / np.maximum(1 - harmless, 1e-9), 1.0) * known.weight / total
        by_sentence = slope[known.row] * p
        gradient = np.bincount(known.words, by_sentence[known.places], len(vocabulary))
        square += gradient**2
        # The shrinkage keeps weights at 0 that the labels don't call for.
        weights = np.maximum(0, weights - 0.5 * (gradient + SHRINKAGE) / np.sqrt(square))
        gradient = by_sentence.sum() + (slope * known.plain_sentences).sum() * plain
        square_offset += gradient**2
        offset -= 0.5 * gradient / np.sqrt(square_offset)
    some = np.flatnonzero(weights > 1e-3)
    return SentenceModel(vocabulary[some], weights[some], float(offset))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the words and beginnings of some documents: how many have them, and their weight, toxic and in all."""
    for batch in wordhash.in_slices(batches, "text"):
        kinds, sentence, row, _, _ = _sentences(batch.column("text"))
        weight = batch.column("_weight").to_numpy()
        toxic = batch.column("_toxic").to_numpy(zero_copy_only=False) * weight
        vocabulary, word = np.unique(np.concatenate(kinds), return_inverse=True)
        pairs = np.unique(word * batch.num_rows + np.tile(row[sentence], len(kinds)))
        word, of = np.divmod(pairs, batch.num_rows)
        sums = [np.bincount(word, values, len(vocabulary)) for values in (np.ones(len(of)), weight[of], toxic[of])]
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), *map(pa.array, sums)], ["word", "docs", "weight", "toxic"])


def _telling_words(few: DataFrame) -> np.ndarray:
    """Sorted hashes that enough documents have and that toxic ones have more often.

    The others could only get a weight of 0, and they are nearly all words of a text.
    """
    counts = few.mapInArrow(_word_counts, "word long, docs double, weight double, toxic double")
    counts = counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("docs", "weight", "toxic")]).where(F.col("docs") >= LEAST_DOCUMENTS)
    share = few.agg(F.sum(F.col("_toxic").cast("double") * F.col("_weight")) / F.sum("_weight")).first()[0] or 0.0
    found = counts.where(F.col("toxic") >= min(1.0, 1.5 * share) * F.col("weight") * (1 - 1e-9)).select("word").toPandas()
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def _examples(few: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's telling words, by their number, and the sentences that they stand in."""
    telling = few.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = telling.value
        for batch in wordhash.in_slices(batches, "text"):
            kinds, sentence, row, _, _ = _sentences(batch.column("text"))
            hashes, sentence = np.concatenate(kinds), np.tile(sentence, len(kinds))
            word = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            used = np.flatnonzero(known[word] == hashes)
            used = used[np.argsort(sentence[used], kind="stable")]
            word, sentence = word[used], sentence[used]
            ends = np.searchsorted(row[sentence], np.arange(batch.num_rows + 1)).astype(np.int32)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int64))) for x in (word, sentence - first[row[sentence]])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_toxic"), batch.column("_weight"), pa.array(np.diff(first)), *lists],
                ["doc_id", "toxic", "weight", "sentences", "words", "places"],
            )

    return few.mapInArrow(run, "doc_id long, toxic boolean, weight double, sentences long, words array<long>, places array<long>")


def _gathered(batches: list[pa.RecordBatch]) -> Examples:
    def column(name: str) -> np.ndarray:
        return np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in batches])

    def values(name: str) -> np.ndarray:
        return np.concatenate([b.column(name).flatten().to_numpy() for b in batches])

    of = np.repeat(np.arange(sum(b.num_rows for b in batches)), np.concatenate([np.diff(b.column("words").offsets) for b in batches]))
    place = values("places")
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (np.diff(place) != 0)
    row = of[new]
    plain = column("sentences") - np.bincount(row, minlength=len(column("toxic")))
    return Examples(column("toxic").astype(bool), column("weight"), row, plain, values("words"), np.cumsum(new) - 1)


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit a model to the labelled documents, of which each class gives ``MOST_OF_CLASS`` at most.

    These are the ones whose ids hash lowest; they are weighted so that the
    classes keep their shares. Null labels are ignored, and a document with
    several is toxic if one says so. Where no labelled document is in
    ``docs``, nothing is toxic. Texts are read in parallel; the one task that
    fits the model gets their telling words only.
    """
    harmless = SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    known = labels.where("doc_id is not null and toxic is not null")
    known = known.groupBy(F.col("doc_id").cast("long").alias("_id")).agg((F.max("toxic") > 0).alias("_toxic"))
    sizes = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    chosen = None
    for kind, n in sorted(sizes.items()):
        stands_for = F.lit(n / min(n, MOST_OF_CLASS)).alias("_weight")
        part = known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(MOST_OF_CLASS)
        part = part.select("_id", "_toxic", stands_for)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return harmless
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    few = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_toxic", "_weight")
    few = cut_lineage(few)
    vocabulary = _telling_words(few)
    if not len(vocabulary):
        return harmless

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(vocabulary, _gathered(list(batches)))
        words = np.append(model.words.view(np.int64), 0)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.append(model.weights, model.offset))], ["word", "weight"])

    one = _examples(few, vocabulary).repartition(1).sortWithinPartitions("doc_id", "sentences", "words")
    *found, offset = one.mapInArrow(run, "word long, weight double").collect()
    words = np.array([r["word"] for r in found], np.int64).view(np.uint64)
    return SentenceModel(words, np.array([r["weight"] for r in found]), offset["weight"])


def score(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """Every document's ``score`` and its ``toxic_sentences``: ``doc_id``, ``score``, ``toxic_sentences``.

    Listed are the sentences that reach the threshold alone, in order. A text
    without words, as a null one, scores 0. Every row is scored by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.in_slices(batches, "text"):
            texts = batch.column("text")
            kinds, sentence, row, begin, end = _sentences(texts)
            weights = sum(model.of_words(hashes) for hashes in kinds)
            odds = model.offset + np.bincount(sentence, weights, len(row))
            p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            scores = 1 - np.exp(np.bincount(row, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
            data = wordhash.text_bytes(texts)[0]
            found: list[list[str]] = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(p >= threshold).tolist():
                found[row[i]].append(data[begin[i] : end[i]].tobytes().decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "score", "toxic_sentences"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, toxic_sentences array<string>")


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that a model of the labels scores at the threshold or above; null ids are kept."""
    scored = score(docs, train(docs, labels.where(~is_held_out())), threshold)
    toxic = broadcast_if_bounded(scored.where(F.col("score") >= threshold).select("doc_id").distinct())
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def documents_by_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that hasn't seen the held-out labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score(docs, train(docs, labels.where(~is_held_out())))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted, "toxic_sentences")
