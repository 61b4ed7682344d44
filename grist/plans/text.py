"""Word counts over text lines.

Two tokenizers are in use. *Space words* are the pieces between single
U+0020 spaces: trailing empty pieces are dropped, leading and inner empty
pieces are the empty word, and an empty line is one empty word; tabs and
other whitespace stay inside words. *Whitespace tokens* are maximal runs of
characters other than space, tab, LF, CR and form feed, never empty. Case and
punctuation are kept by both. Counts are aggregated partially on the map side,
so very common words cost one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.functions.case import convert_case
from grist.functions.text import space_words, whitespace_tokens
from grist.operators.aggregates import approx_heavy_hitters, count_by_key
from grist.operators.joins import broadcast_if_bounded, exclude_listed
from grist.plans import sqlbits as q
from grist.session import cut_lineage
from grist.sources.tables import read_table
from grist.sources.text import read_word_list

CORPUS_TABLE = "corpus_lines"
WORD_LIST_TABLE = "stop_words"
#: Pairs in the list of common phrases.
PHRASES = 100
#: Pairs listed for each file.
FILE_PHRASES = 20


def count_space_words(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``word, n`` (plus ``by`` columns) over space words of ``line``."""
    words = lines.select(*by, F.explode(space_words("line")).alias("word"))
    return count_by_key(words, *by, "word")


def count_tokens(lines: DataFrame) -> DataFrame:
    """``word, n`` over whitespace tokens of ``line``."""
    tokens = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    return count_by_key(tokens, "word")


def count_tokens_excluding(lines: DataFrame, word_list: DataFrame) -> DataFrame:
    """Token counts without the listed words.

    Counting first and excluding afterwards probes the side list once per
    distinct token instead of once per occurrence; the list is shipped to
    every task when its size is within the broadcast bound.
    """
    return exclude_listed(count_tokens(lines), read_word_list(word_list), "word")


def _corpus(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_TABLE).select(*cols)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space word over all lines, the empty word included."""
    return count_space_words(_corpus(spark, data_dir, "line"))


def word_count_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts leaving out the words of the side list."""
    words = read_table(spark, data_dir, WORD_LIST_TABLE)
    return count_tokens_excluding(_corpus(spark, data_dir, "line"), words)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-word counts per source file."""
    return count_space_words(_corpus(spark, data_dir, "file_name", "line"), by=("file_name",))


def top_words(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent tokens after exclusion, ties by word in byte order.

    ``orderBy(...).limit(top)`` runs as a per-task top-k merged once, so no
    task sorts the whole vocabulary.
    """
    counts = word_count_excluding(spark, data_dir)
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return best.select(rank.alias("rank"), "word", "n")


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.0015) -> DataFrame:
    """Tokens above about ``share`` of all tokens, with estimated counts, in one pass."""
    tokens = _corpus(spark, data_dir, "line").select(F.explode(whitespace_tokens("line")).alias("word"))
    return approx_heavy_hitters(tokens, "word", share, out_item="word", out_count="n_estimate")


def word_count_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts with tokens lower-cased by the case function (full Unicode mapping)."""
    tokens = _corpus(spark, data_dir, "line").select(F.explode(whitespace_tokens("line")).alias("t"))
    folded = tokens.select(convert_case(F.col("t")).alias("word"))
    return folded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _pair_counts(lines: DataFrame, *by: str) -> DataFrame:
    """``first_word, second_word, n`` (plus ``by`` columns) over neighbouring tokens of ``line``, case folded."""
    tokens = lines.select(*by, F.transform(whitespace_tokens("line"), lambda t: convert_case(t)).alias("t"))
    rest = F.greatest(F.size("t") - 1, F.lit(0))
    pair = F.zip_with(F.slice("t", 1, rest), F.slice("t", 2, rest), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    pairs = tokens.select(*by, F.explode(pair).alias("p"))
    return cut_lineage(pairs.groupBy(*by, "p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("n")))


def _likelihood_ratio(n: Column, a: Column, b: Column, every: Column) -> Column:
    """How far ``n`` joint cases of two traits, held by ``a`` and ``b`` of ``every`` case, are from independence."""
    groups = [(n, a, b), (a - n, a, every - b), (b - n, every - a, b), (every - a - b + n, every - a, every - b)]
    parts = [F.when(o > 0, o * F.ln(o * every / (x * y))).otherwise(0.0) for o, x, y in groups]
    return F.round(2 * (parts[0] + parts[1] + parts[2] + parts[3]), 3)


def phrases(lines: DataFrame, top: int = PHRASES) -> DataFrame:
    """Neighbouring tokens that stand together far more often than chance: ``rank, first_word, second_word, n, score``.

    The score is the log-likelihood ratio of the pair's counts against those
    expected if its words were independent. Case doesn't matter.
    """
    pairs = _pair_counts(lines)
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("b"))
    known = pairs.join(broadcast_if_bounded(firsts), "first_word").join(broadcast_if_bounded(seconds), "second_word")

    n, a, b, every = F.col("n"), F.col("a").cast("double"), F.col("b").cast("double"), F.lit(float(total))
    scored = known.where(n * every > a * b).withColumn("score", _likelihood_ratio(n, a, b, every))
    order = [F.col("score").desc(), "first_word", "second_word"]
    best = scored.orderBy(*order).limit(top)
    # The window sees the best pairs only.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "n", "score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred word pairs that are fixed phrases, names or boilerplate rather than chance."""
    return phrases(_corpus(spark, data_dir, "line"))


def file_phrases(lines: DataFrame, top: int = FILE_PHRASES) -> DataFrame:
    """The word pairs that mark each file: ``file_name, rank, first_word, second_word, n, n_elsewhere, score``.

    They are more frequent in the file than in all others; the score is the
    log-likelihood ratio of the pair's count there against an even spread over
    the files. Lines without a file name form a file of their own. A corpus of
    one file has no such pairs.
    """
    pairs = _pair_counts(lines, "file_name")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    files = pairs.groupBy(F.col("file_name").alias("file")).agg(F.sum("n").alias("a"))
    overall = pairs.groupBy("first_word", "second_word").agg(F.sum("n").alias("b"))
    known = pairs.join(overall, ["first_word", "second_word"])
    known = known.join(broadcast_if_bounded(files), F.col("file_name").eqNullSafe(F.col("file")))

    n, a, b, every = F.col("n"), F.col("a").cast("double"), F.col("b").cast("double"), F.lit(float(total))
    scored = known.where(n * every > a * b).withColumn("score", _likelihood_ratio(n, a, b, every))
    # Tasks keep only their own best pairs of a file before these meet.
    order = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "first_word", "second_word")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("file_name", "rank", "first_word", "second_word", "n", (F.col("b") - n).alias("n_elsewhere"), "score")


def common_phrases_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty word pairs that set each file apart from the others, such as boilerplate of a single source."""
    return file_phrases(_corpus(spark, data_dir, "file_name", "line"))


def stop_word_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side-list entries that take effect, with how many list rows hold each."""
    kept = read_word_list(read_table(spark, data_dir, WORD_LIST_TABLE))
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("copies"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: number of space words and of whitespace tokens."""
    lines = _corpus(spark, data_dir, "line_id", "line")
    return lines.select(
        "line_id",
        F.size(space_words("line")).cast("int").alias("space_words"),
        F.size(whitespace_tokens("line")).cast("int").alias("tokens"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``corpus_lines`` and ``stop_words`` views.

_SPACE_WORDS = q.split_fields("line", "' '")
_TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
_KEPT_WORDS = r"SELECT word FROM stop_words WHERE NOT regexp_full_match(word, '[\x{00}-\x{20}]*')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_SPACE_WORDS}) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_EXCLUDING_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM corpus_lines)
WHERE word NOT IN ({_KEPT_WORDS})
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS n
FROM (SELECT file_name, unnest({_SPACE_WORDS}) AS word FROM corpus_lines)
GROUP BY file_name, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_EXCLUDING_SQL})
ORDER BY n DESC, word ASC LIMIT 100
"""

STOP_WORD_LIST_LOAD_SQL = f"SELECT word, count(*) AS copies FROM ({_KEPT_WORDS}) GROUP BY word"

LINE_TOKEN_COUNTS_SQL = f"""
SELECT line_id, CAST(len({_SPACE_WORDS}) AS INTEGER) AS space_words,
       CAST(len({_TOKENS}) AS INTEGER) AS tokens
FROM corpus_lines
"""
