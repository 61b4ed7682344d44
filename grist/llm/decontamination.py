"""Test items found in training documents: a BM25 index searched with block-max WAND.

Every passage of every document is a query against an inverted index of the
test items. A posting's weight is its share of the item's BM25 score for
itself, so that one threshold fits items of any length. Before a passage is
searched, only the heavy words of items are looked up. The other words of an
item weigh less than the threshold together, so an item whose heavy words
don't make up the rest can't be found. Common words are heavy in no item.

Passages are as long as the longest item needs. An item found in one counts only
if a stretch of twice its own length holds enough of it, so a short item isn't
put together from words all over a long passage.

Items too short for a share to mean anything are found by their whole word
sequence instead.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import wordhash
from grist.operators.joins import broadcast_if_bounded
from grist.session import cut_lineage

#: Share of an item's score for itself that a passage, and a stretch in it, must reach.
THRESHOLD = 0.5
#: Share of the two-word shingles of an item's question, and of its answer, that the stretch must hold.
OVERLAP = 0.5
#: Length of the stretch that must hold an item, in lengths of the item.
STRETCH = 2
#: Shorter items are found only word for word.
LEAST_ITEM_WORDS = 8
#: Still shorter ones, like a name, can't be told from ordinary text.
LEAST_EXACT_WORDS = 3
#: Bytes of item texts in one index; more items are searched in several indexes.
INDEX_BYTES = 8_000_000
#: Share of an item's score that words other than its heavy ones may have.
LIGHT = 0.25
_K1, _B, _POSTINGS = 1.2, 0.75, 64
#: Sums of heavy words held at once.
_SUMS = 2_000_000


def _held(found: np.ndarray, wanted: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """For each place, the weights of the distinct ``wanted`` values among the ``width`` found from there on."""
    number = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
    place = np.flatnonzero(wanted[number] == found)
    place = place[np.argsort(number[place], kind="stable")]
    number = number[place]
    # A value counts for the starts that reach it, but not for those that hold an earlier copy.
    since = np.maximum(place - width + 1, 0)
    again = np.flatnonzero(number[1:] == number[:-1])
    since[again + 1] = np.maximum(since[again + 1], place[again] + 1)
    size = len(found) + 1
    return np.cumsum(np.bincount(since, weights[number], size) - np.bincount(place + 1, weights[number], size))[:-1]


def _distinctive(terms: np.ndarray, per_word: np.ndarray) -> np.ndarray:
    """The terms, with those that are single characters joined to the next ones: alone, each is in nearly every text."""
    out = terms.copy()
    for n in np.unique(per_word[per_word > 1]).tolist():
        runs = wordhash.chain(terms, n + 1)
        at = np.flatnonzero(per_word[: len(runs)] == n)
        out[at] = runs[at]
    return out


class ShortItems:
    """Test items by their whole word sequence."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_width: dict[int, dict[int, list[int]]] = {}
        for item_id, terms in items:
            sequence = wordhash.chain(terms, len(terms)).item()
            self.by_width.setdefault(len(terms), {}).setdefault(sequence, []).append(item_id)
        self.heads = np.unique([wordhash.chain(terms[:LEAST_EXACT_WORDS], LEAST_EXACT_WORDS) for _, terms in items])

    def find(self, terms: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Row and item id of every item that stands in a row."""
        if not self.by_width:
            return
        place = np.flatnonzero(np.isin(wordhash.chain(terms, LEAST_EXACT_WORDS), self.heads))
        row = np.searchsorted(first, place, side="right") - 1
        for width, items in self.by_width.items():
            fits = place + width <= first[row + 1]
            runs = wordhash.chain(terms[place[fits][:, None] + np.arange(width)].reshape(-1), width)[::width]
            known = np.isin(runs, np.array(list(items), np.uint64))
            for r, sequence in set(zip(row[fits][known].tolist(), runs[known].tolist(), strict=True)):
                for item_id in items[sequence]:
                    yield r, item_id


def _item_words(texts: pa.Array) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Number of words of each item, all its terms, and the words that it is searched by."""
    terms, per_word, first = wordhash.terms(*wordhash.text_bytes(texts))
    length = np.diff(np.concatenate([[0], np.cumsum(1 / per_word)])[first])
    hashes = _distinctive(terms, per_word)
    # What follows an item in a document isn't the item's, so characters joined beyond its end are left out.
    until = np.arange(len(terms)) + np.where(per_word > 1, per_word, 0)
    for n, a, b in zip(length.tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield n, terms[a:b], hashes[a:b][until[a:b] < b]


@dataclass
class Statistics:
    """Number and mean length of all searched items, and how many of them have each word (sorted)."""

    items: int
    mean: float
    words: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray]) -> Statistics:
        words, n = np.unique(np.concatenate([np.unique(h) for h in items] or [np.zeros(0, np.uint64)]), return_counts=True)
        return cls(len(items), sum(map(len, items)) / max(1, len(items)), words, n)


class ItemIndex:
    """Postings of test items by word, in blocks that know their greatest weight.

    ``statistics`` are those of all items where this index holds a part of them.
    """

    def __init__(self, item_ids: list, texts: list[str | None], statistics: Statistics | None = None):
        rows = list(zip(item_ids, _item_words(pa.array(texts, pa.string())), strict=True))
        self.short = ShortItems([(i, terms) for i, (n, terms, _) in rows if LEAST_EXACT_WORDS <= n < LEAST_ITEM_WORDS])
        items = [(i, words) for i, (n, _, words) in rows if n >= LEAST_ITEM_WORDS]
        known = statistics or Statistics.of([h for _, h in items])
        self.item_ids = [i for i, _ in items]
        self.longest = max((len(h) for _, h in items), default=0)
        # The last quarter of an item stands for its answer, the rest for its question.
        halves = [(h[: len(h) - len(h) // 4], h[len(h) - len(h) // 4 - 1 :]) for _, h in items]
        self.parts = [tuple(np.unique(wordhash.chain(part, 2)) for part in both) for both in halves]
        distinct = [np.unique(h, return_counts=True) for _, h in items]
        self.words = np.unique(np.concatenate([u for u, _ in distinct] or [np.zeros(0, np.uint64)]))
        frequency = known.frequency[np.searchsorted(known.words, self.words)]
        idf = np.log1p((known.items - frequency + 0.5) / (frequency + 0.5))
        self.postings = [(array("q"), array("d")) for _ in self.words]
        self.lengths = [len(h) for _, h in items]
        self.shares = []
        heavy_word, heavy_item, heavy_share = [], [], []
        #: What an item's heavy words in a passage must weigh at least.
        self.needed = np.full(len(items), THRESHOLD)
        for number, ((words, n), (_, h)) in enumerate(zip(distinct, items, strict=True)):
            at = np.searchsorted(self.words, words)
            weight = idf[at] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(h) / known.mean))
            share = weight / weight.sum()
            self.shares.append((words, share))
            for word, own in zip(at.tolist(), share.tolist(), strict=True):
                self.postings[word][0].append(number)
                self.postings[word][1].append(own)
            lightest = np.argsort(share)
            light = int(np.searchsorted(np.cumsum(share[lightest]), LIGHT))
            heavy = lightest[light:]
            self.needed[number] -= share[lightest[:light]].sum() + 1e-6
            heavy_word.append(at[heavy])
            heavy_item.append(np.full(len(heavy), number))
            heavy_share.append(share[heavy])
        self.greatest = np.array([max(w) for _, w in self.postings])
        starts = [range(0, len(i), _POSTINGS) for i, _ in self.postings]
        self.block_greatest = [[max(w[s : s + _POSTINGS]) for s in at] for at, (_, w) in zip(starts, self.postings, strict=True)]
        if items:
            heavy_word = np.concatenate(heavy_word)
            by_word = np.argsort(heavy_word, kind="stable")
            self.first_heavy = np.searchsorted(heavy_word[by_word], np.arange(len(self.words) + 1))
            self.heavy_item = np.concatenate(heavy_item)[by_word]
            self.heavy_share = np.concatenate(heavy_share)[by_word]

    def _live(self, begin: np.ndarray, end: np.ndarray, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Which passages (ranges of word places) hold enough heavy words of some item."""
        sizes = end - begin
        passage = np.repeat(np.arange(len(begin)), sizes)
        place = np.arange(len(passage)) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        used = known[place] & (self.first_heavy[at[place] + 1] > self.first_heavy[at[place]])
        passage, word = np.divmod(np.unique(passage[used] * len(self.words) + at[place[used]]), len(self.words))
        sizes = self.first_heavy[word + 1] - self.first_heavy[word]
        live, n = np.zeros(len(begin), bool), len(self.item_ids)
        # Passages in runs, so that neither their sums nor the heavy words' items outgrow a bound.
        reach = np.concatenate([[0], np.cumsum(np.bincount(passage, sizes, len(begin)) + n)])
        a = 0
        while a < len(begin):
            b = max(a + 1, int(np.searchsorted(reach, reach[a] + _SUMS, side="right")) - 1)
            some = slice(*np.searchsorted(passage, (a, b)))
            size = sizes[some]
            entry = np.arange(size.sum()) + np.repeat(self.first_heavy[word[some]] - (np.cumsum(size) - size), size)
            sums = np.bincount(np.repeat(passage[some] - a, size) * n + self.heavy_item[entry], self.heavy_share[entry], (b - a) * n)
            live[a:b] = (sums.reshape(b - a, n) >= self.needed).any(axis=1)
            a = b
        return live

    def search(self, words: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """All items whose weights of the given distinct words sum to the threshold or more."""
        # Each cursor: current item, place in the postings, word.
        cursors = [[self.postings[w][0][0], 0, w] for w in words]

        def advance(cursor: list[int], item: int) -> None:
            items = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(items, item, cursor[1])
            cursor[0] = items[cursor[1]] if cursor[1] < len(items) else -1

        while cursors:
            cursors.sort()
            bound = 0.0
            for pivot, cursor in enumerate(cursors):
                bound += self.greatest[cursor[2]]
                if bound >= threshold:
                    break
            else:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.item_ids)
            for _, place, word in cursors[: pivot + 1]:
                items = self.postings[word][0]
                block = bisect_left(items, item, place) // _POSTINGS
                if block < len(self.block_greatest[word]):
                    bound += self.block_greatest[word][block]
                    until = min(until, items[min((block + 1) * _POSTINGS, len(items)) - 1] + 1)
            if bound < threshold:
                moved, item = cursors[: pivot + 1], max(until, item + 1)
            elif cursors[0][0] == item:
                moved = cursors[: pivot + 1]
                total = sum(self.postings[w][1][place] for _, place, w in moved)
                if total >= threshold:
                    yield item, total
                item += 1
            else:
                moved = [c for c in cursors[: pivot + 1] if c[0] < item]
            for cursor in moved:
                advance(cursor, item)
            cursors = [c for c in cursors if c[0] >= 0]

    def _best_stretch(self, item: int, words: np.ndarray, shingles: np.ndarray) -> tuple[float, float, float] | None:
        """Score, question and answer overlap of the stretch of a passage that holds most of an item, if any holds enough."""
        width = STRETCH * self.lengths[item]
        question, answer = (_held(shingles, part, np.ones(len(part)), width - 1) / len(part) for part in self.parts[item])
        enough = np.flatnonzero((question >= OVERLAP) & (answer >= OVERLAP))
        if not len(enough):
            return None
        score = np.round(_held(words, *self.shares[item], width), 9)
        return max(((score[i].item(), question[i].item(), answer[i].item()) for i in enough if score[i] >= THRESHOLD), default=None)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """Row, item id, score, and question and answer overlap of every item that a text holds."""
        terms, per_word, first = wordhash.terms(*wordhash.text_bytes(texts))
        for r, item_id in self.short.find(terms, first):
            yield r, item_id, 1.0, 1.0, 1.0
        if not self.item_ids:
            return
        hashes = _distinctive(terms, per_word)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        reach = np.concatenate([[0], np.cumsum(np.where(known, self.greatest[at], 0))])
        # Passages of two steps that overlap by one hold any item whole.
        step = max(64, self.longest)
        n = np.diff(first)
        passages = np.where(n > 0, np.maximum(1, -(-n // step) - 1), 0)
        row = np.repeat(np.arange(len(n)), passages)
        begin = first[row] + step * (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages))
        end = np.minimum(begin + 2 * step, first[row + 1])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        possible = np.flatnonzero(reach[end] - reach[begin] >= THRESHOLD - 1e-6)
        for p in possible[self._live(begin[possible], end[possible], at, known)].tolist():
            a, b = begin[p], end[p]
            words = np.unique(at[a:b][known[a:b]])
            shingles = None
            for item, _ in self.search(words.tolist(), THRESHOLD):
                shingles = wordhash.chain(hashes[a:b], 2) if shingles is None else shingles
                values = self._best_stretch(item, hashes[a:b], shingles)
                if values:
                    key = int(row[p]), item
                    best[key] = max(best.get(key, values), values)
        for (r, item), values in best.items():
            yield r, self.item_ids[item], *values


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
     ("answer_overlap", pa.float64())]
)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    Words are runs of letters and digits with A-Z lower-cased; in scripts
    without spaces, two characters (Chinese, Japanese) or four (Thai, Khmer)
    count as one. A pair is listed once, with its best stretch of text, also
    where rows of either table repeat. Items of 3 to 7 words are found word for
    word only. Those of fewer than 3, null ones included, aren't searched for;
    null and empty documents hold none.
    """
    named = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = named.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    named = named.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    measured = cut_lineage(named.mapInArrow(_measured, "part long, length long, words array<long>"))
    total = measured.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    words = measured.select("part", F.explode("words").alias("word")).groupBy("word")
    words = cut_lineage(words.agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    every = None
    for part in range(parts):
        own = named.where(F.col("part") == part).orderBy("item_id", "text").collect()
        known = words.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "n").toPandas()
        hashes, n = known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64)
        order = np.argsort(hashes)
        index = ItemIndex([r["item_id"] for r in own], [r["text"] for r in own], Statistics(total["n"], total["mean"] or 1.0, hashes[order], n[order]))
        found = rows.mapInArrow(_finder(docs.sparkSession, index), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        every = found if every is None else every.unionByName(found)
    best = F.max(F.struct(*_FOUND.names[2:])).alias("best")
    return every.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and distinct words of every item that is searched by them."""
    for batch in wordhash.in_slices(batches, "text"):
        found = [
            {"part": part, "length": len(words), "words": np.unique(words).view(np.int64)}
            for part, (n, _, words) in zip(batch.column("part").to_pylist(), _item_words(batch.column("text")), strict=True)
            if n >= LEAST_ITEM_WORDS
        ]
        yield pa.RecordBatch.from_pylist(found, pa.schema([("part", pa.int64()), ("length", pa.int64()), ("words", pa.list_(pa.int64()))]))


def _finder(spark: SparkSession, items: ItemIndex):
    index = spark.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.in_slices(batches, "text"):
            doc_ids = batch.column("doc_id")
            out = [(doc_ids[r].as_py(), i, *values) for r, i, *values in index.value.find(batch.column("text"))]
            yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, x, strict=True)) for x in out], _FOUND)

    return run


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; rows with a null id are kept."""
    found = broadcast_if_bounded(contaminated(docs, items).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def documents_with_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a test item that it holds."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), items)
