"""Parquet tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; later projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
