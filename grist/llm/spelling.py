"""Spelling variants of frequent words, found with a bit-sliced position index.

Two words that differ by one inserted, deleted or replaced character agree
outside one of four pieces of equal length. So words are grouped by what is
left when a piece is taken out, once for each piece, and only the pieces of a
group's words are compared. The index of a group holds for each position and
letter the set of words with that letter there, as bits. A word is looked up
in all of them at once: letter by letter, the sets of words that match so far
with no error and with one error are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import cut_lineage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PIECES = 4
_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for every run of letters (A-Z, a-z and U+00C0 to U+00FF), A-Z lower-cased.

    Null texts have none; repeated rows count each time.
    """
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), _UPPER, _UPPER.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


class PositionIndex:
    """For each position and letter, the words with that letter there, as the bits of an integer."""

    def __init__(self, words: list[str]):
        self._at: list[dict[str, int]] = [{} for _ in range(max(map(len, words), default=0) + 2)]
        self._of_length: dict[int, int] = {}
        for i, word in enumerate(words):
            bit = 1 << i
            self._of_length[len(word)] = self._of_length.get(len(word), 0) | bit
            for at, letter in zip(self._at, word):
                at[letter] = at.get(letter, 0) | bit
        self._all = (1 << len(words)) - 1

    def one_error(self, word: str, not_first: bool = False) -> int:
        """The words that one replaced, inserted or deleted character turns ``word`` into.

        With ``not_first``, without those where it can be the first character
        that is inserted or deleted.
        """
        exact, first_more, first_less = self._all, self._all, self._all
        replaced = inserted = deleted = 0
        if len(word) >= len(self._at):
            return 0
        for i, letter in enumerate(word):
            here = self._at[i].get(letter, 0)
            after = self._at[i + 1].get(letter, 0)
            before = self._at[i - 1].get(letter, 0) if i else 0
            replaced = replaced & here | exact & ~here
            inserted = (inserted | exact) & after
            deleted = deleted & before | exact
            first_more &= after
            first_less &= before if i else self._all
            exact &= here
        inserted |= exact
        if not_first:
            inserted &= ~first_more
            deleted &= ~first_less
        n, of = len(word), self._of_length.get
        return replaced & of(n, 0) | inserted & of(n + 1, 0) | (deleted & of(n - 1, 0) if n else 0)


def _near_in_group(first: bool, rows: list[tuple[str, bool, str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Each word with its number of near words in the group and the most frequent of them."""
    rows.sort(key=lambda r: (-r[3], r[2]))
    index = PositionIndex([piece for piece, *_ in rows])
    longer = sum(1 << i for i, row in enumerate(rows) if row[1])
    for piece, is_longer, word, _ in rows:
        # Two words of the greater length are compared in the groups of that length.
        near = index.one_error(piece, not first) & ~(longer if is_longer else 0)
        if near:
            best = rows[(near & -near).bit_length() - 1]
            yield word, near.bit_count(), best[3], best[2]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found(key: str, rows: list) -> list:
        return list(_near_in_group(key.split(" ", 2)[1] == "0", rows)) if len(rows) > 1 else []

    key, rows = "", []
    for batch in batches:
        out = []
        for name, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "piece", "longer", "word", "n")), strict=True):
            if name != key:
                out += found(key, rows)
                key, rows = name, []
            rows.append(tuple(row))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 4, _NEAR)], schema=_NEAR)
    yield pa.RecordBatch.from_pylist([dict(zip(_NEAR.names, r, strict=True)) for r in found(key, rows)], _NEAR)


def spelling_variants(runs: DataFrame, least_length: int = 5, least_n: int = 3, least_ratio: int = 2) -> DataFrame:
    """Group the words of column ``run`` (one row an occurrence) under their usual spelling.

    Words are the distinct runs of at least ``least_length`` characters that
    occur ``least_n`` times. Returns for each: ``word``, ``form`` (the most
    frequent word that one inserted, deleted or replaced character away, ties
    to the smallest, if it occurs at least ``least_ratio`` times as often;
    else null), ``root`` (the last word when forms are followed), ``n``,
    ``n_near`` (number of words at that distance) and ``form_n``. Nulls are no
    words. A group is held by one task; it is bounded by the number of ways to
    fill a quarter of a word.
    """
    word = F.col("run").alias("word")
    counted = runs.where(F.char_length("run") >= least_length).groupBy(word).agg(F.count(F.lit(1)).alias("n"))
    words = cut_lineage(counted.where(F.col("n") >= least_n))

    # The shorter length m of a pair sets the pieces; a word is the shorter or the longer one.
    cut = f"cast(j * m div {_PIECES} as int)"
    rest = f"cast(m - (j + 1) * m div {_PIECES} as int)"
    group = f"""struct(concat_ws(' ', m, j, left(word, {cut}), right(word, {rest})) as key,
                       substring(word, {cut} + 1, char_length(word) - {cut} - {rest}) as piece, char_length(word) > m as longer)"""
    groups = f"""flatten(transform(filter(array(char_length(word), char_length(word) - 1), m -> m >= {least_length}),
                                   m -> transform(sequence(0, {_PIECES - 1}), j -> {group})))"""
    grouped = words.select("word", "n", F.explode(F.expr(groups)).alias("g")).select("g.*", "word", "n")
    near = grouped.repartition("key").sortWithinPartitions("key").mapInArrow(_near_words, "word string, n_near long, best_n long, best string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("best"))
    usual = -F.col("best.n") >= least_ratio * F.col("n")
    found = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _last(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no step is left; each round doubles the steps taken."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps
