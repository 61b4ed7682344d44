"""Line-oriented inputs: plain text files, or Parquet tables with a ``line`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.text import is_blank_word_entry


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read a file or folder of UTF-8 text, one row per line, as ``line``.

    A path ending in ``.parquet`` is read as a table and its ``column`` is
    taken as the line; other columns are kept. Text input keeps empty lines
    and reads every file of a folder together.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        return df if column == "line" else df.withColumnRenamed(column, "line")
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_word_list(df_or_spark, path: str | None = None, column: str = "word") -> DataFrame:
    """The side list as the exclusion job uses it: one ``word`` per kept entry.

    Entries made only of characters up to U+0020 are dropped; the others are
    kept exactly as written, untrimmed and case-sensitive. Pass a DataFrame
    with a ``word`` column, or a session and the path of a text file.
    """
    if isinstance(df_or_spark, DataFrame):
        words = df_or_spark.select(F.col(column).alias("word"))
    else:
        words = read_lines(df_or_spark, path).select(F.col("line").alias("word"))
    return words.where(~is_blank_word_entry("word"))
