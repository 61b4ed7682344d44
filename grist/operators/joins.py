"""Joins: side lists shared with every task when provably small, shuffle otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import cut_lineage

# Largest side, in rows and in bytes of data, that is shipped to every task.
# Above either bound the join falls back to a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(side: DataFrame):
    """Approximate bytes of one row: string/binary lengths, 8 bytes for other values."""
    parts = []
    for f in side.schema.fields:
        kind = f.dataType.typeName()
        if kind in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def is_bounded(
    side: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """Whether ``side`` has at most ``max_rows`` rows and ``max_bytes`` of data.

    Every task counts its own rows and their approximate size; only those
    sums are brought together.
    """
    size = side.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_row_bytes(side)), F.lit(0)).alias("b")
    ).first()
    return size["n"] <= max_rows and size["b"] <= max_bytes


def broadcast_if_bounded(
    side: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    materialised: bool = False,
) -> DataFrame:
    """``side``, computed once, and hinted for broadcast only when :func:`is_bounded` holds.

    Otherwise Spark plans a shuffle join (or its own broadcast, when its
    measured size allows). The rows that were counted are the rows joined.
    Pass ``materialised`` for a side that already reads from a checkpoint.
    """
    side = side if materialised else cut_lineage(side)
    return F.broadcast(side) if is_bounded(side, max_rows, max_bytes) else side


def exclude_listed(
    df: DataFrame,
    listed: DataFrame,
    on: str,
    listed_column: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Drop rows of ``df`` whose ``on`` equals an entry of ``listed`` (exact match).

    Duplicate list entries change nothing; surviving duplicates in ``df`` stay.
    """
    listed_column = listed_column or on
    keys = listed.select(F.col(listed_column).alias(on)).distinct()
    return df.join(broadcast_if_bounded(keys, max_broadcast_rows), on, "left_anti")
