"""Writers: key/value text, plain lines, and tables replaced on rerun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class OutputExistsError(RuntimeError):
    """Raised when a job would write into an output folder that already exists."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _refuse_existing(df: DataFrame, path: str) -> None:
    if path_exists(df.sparkSession, path):
        raise OutputExistsError(f"output folder already exists: {path}")


def write_key_values(
    df: DataFrame, path: str, key: Column | str, value: Column | str, sep: str = "\t"
) -> None:
    """Write ``key<TAB>value`` lines; refuses an existing output folder.

    Rows are written in the DataFrame's order; sort before calling for
    ordered output.
    """
    _refuse_existing(df, path)
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    line = F.concat(key.cast("string"), F.lit(sep), value.cast("string"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as plain text lines, with no key; refuses an existing folder."""
    _refuse_existing(df, path)
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as the complete new contents of the table at ``path``.

    Uses Spark's overwrite mode, so a rerun replaces the previous output
    instead of adding to it. With ``partition_by`` the folder is laid out as
    ``col=value`` sub-folders, which lets readers prune partitions.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
