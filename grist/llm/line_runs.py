"""Removal of repeated runs of lines, found by prefix doubling over line ids.

Every line gets an id, and every position of a document a name for the 2, 4,
8, ... lines that follow it, made of the names of its two halves. Positions
with equal names are those that stand next to each other in a suffix array
and share at least so long a prefix. A run of any length has an identity in
two such names, that of its first and of its last lines.

Blank lines belong to no run, so every line of a run has a word, and a run is
made of overlapping pieces of just enough words. Each piece has at most
``min_words`` lines, which bounds the doubling at any corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.session import cut_lineage

MIN_WORDS = 50
_OF = ["doc_id", "version"]


def _positions(docs: DataFrame) -> DataFrame:
    """Each non-blank line with its id, number of words, and the words before it in its document."""
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "words")
    ).select(*_OF, "line", F.xxhash64("words").alias("id"), F.expr(r"regexp_count(words, '\\S+')").alias("n"))
    # A row that repeats as a whole is one document here.
    lines = lines.where("n > 0").repartition(*_OF).dropDuplicates([*_OF, "line"])
    before = Window.partitionBy(*_OF).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("n").over(before).alias("end")
    return lines.select("*", end).select("*", (F.col("end") - F.col("n")).alias("begin"))


def line_run_pieces(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For every line, the shortest runs of at least ``min_words`` words that begin and that end with it."""
    of_doc = Window.partitionBy(*_OF)
    levels = range(min_words.bit_length())
    named = _positions(docs).withColumn("name0", F.col("id"))
    for k in levels[1:]:
        half = F.lead(f"name{k - 1}", 1 << k - 1).over(of_doc.orderBy("line"))
        named = named.withColumn(f"name{k}", F.xxhash64(f"name{k - 1}", half))
    ahead = F.array(*[f"name{k}" for k in levels])
    behind = F.array(*[F.lag(f"name{k}", (1 << k) - 1).over(of_doc.orderBy("line")) for k in levels])
    named = named.select(*_OF, "line", "begin", "end", ahead.alias("ahead"), behind.alias("behind"))
    after = of_doc.orderBy("begin").rangeBetween(0, min_words - 1)
    until = of_doc.orderBy("end").rangeBetween(1 - min_words, 0)
    last = F.last(F.struct("line", "end", "behind")).over(after)
    first = F.first(F.struct("line", "begin", "ahead")).over(until)
    both = named.select(
        "*", last.alias("last"), F.count("*").over(after).alias("l1")
    ).select("*", first.alias("first"), F.count("*").over(until).alias("l2"))
    level = "length(bin({})) "
    forward = f"""if(last.end - begin >= {min_words}, named_struct('first_line', line, 'last_line', last.line,
        'begin', begin, 'end', last.end, 'lines', l1, 'a', element_at(ahead, {level.format("l1")}), 'b', element_at(last.behind, {level.format("l1")})), null)"""
    backward = f"""if(end - first.begin >= {min_words}, named_struct('first_line', first.line, 'last_line', line,
        'begin', first.begin, 'end', end, 'lines', l2, 'a', element_at(first.ahead, {level.format("l2")}), 'b', element_at(behind, {level.format("l2")})), null)"""
    pieces = F.explode(F.expr(f"array_compact(array_distinct(array({forward}, {backward})))"))
    return both.select(*_OF, pieces.alias("piece")).select(*_OF, "piece.*")


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The line ranges of each document that repeat an earlier run: ``doc_id``, ``version``, ``cuts``.

    Earlier means a smaller doc_id, or an earlier line of the same document.
    ``cuts`` lists disjoint ranges of line numbers, from 0, both ends included.
    """
    pieces = cut_lineage(line_run_pieces(docs, min_words))
    place = F.struct(*_OF, "first_line")
    key = ["lines", "a", "b"]
    origins = pieces.groupBy(*key).agg(F.min(place).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    later = pieces.join(origins, key).where(place > F.col("origin")).select(*_OF, "first_line", "last_line", "begin", "end")
    in_order = Window.partitionBy(*_OF).orderBy("begin", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = later.withColumn("new", F.coalesce((F.col("begin") > so_far).cast("int"), F.lit(1)))
    ranges = joined.withColumn("range", F.sum("new").over(in_order)).groupBy(*_OF, "range")
    ranges = ranges.agg(F.min("first_line").alias("first"), F.max("last_line").alias("last"))
    return ranges.groupBy(*_OF).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every later copy of a repeated run of lines deleted from ``text``.

    A run counts from ``min_words`` words; its first copy stays, as do shorter
    repeats. Blank lines go only where the lines on both sides do. ``removed_lines`` is added (in
    place of a column of that name). Null and empty texts stay as they are, a
    repeated row is treated like its first, and rows with a null id are told
    apart by their text.
    """
    cuts = repeated_line_runs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_words)
    cuts = cuts.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("cuts").alias("_cuts"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version"))
    kept = F.expr(r"""array_join(flatten(transform(sequence(0, size(_cuts)), i -> slice(split(text, '\n'),
        if(i = 0, 0, get(_cuts, i - 1).last + 1) + 1,
        if(i = size(_cuts), size(split(text, '\n')), get(_cuts, i).first) - if(i = 0, 0, get(_cuts, i - 1).last + 1)))), '\n')""")
    removed = F.expr("aggregate(_cuts, 0, (n, c) -> n + c.last - c.first + 1)")
    columns = [F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c)
               for c in docs.columns if c != "removed_lines"]
    return docs.join(cuts, same, "left").select(*columns, F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
