"""Positional records: splitting, routing by field count, ordered validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grist.functions.text import split_fields


def with_fields(df: DataFrame, sep: str, line: str = "line", out: str = "fields") -> DataFrame:
    """Add ``out``, the fields of ``line`` split on ``sep`` with trailing empties dropped."""
    return df.withColumn(out, split_fields(line, sep))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds (null counts as false).

    Unlike ``where``, this is not pushed below the projection that computed
    the condition's inputs. Spark moves an ordinary filter next to the scan
    by inlining the columns it reads, so a filter on split fields would
    split every line again for each field it touches (filters get no common
    subexpression elimination). Emitting each row zero or one times with
    ``explode`` keeps the condition where it is written, over columns that
    were computed once.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).drop("_keep")


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based), or null when the record is shorter."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, index)


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, or null when none does.

    ``rules`` is an ordered list of ``(reason, failed)`` pairs. Later rules
    are only reached by rows that passed every earlier rule, so conditions
    may assume the earlier ones held (for example that a field exists).
    """
    if not rules:
        return F.lit(None).cast("string")
    reason, failed = rules[0]
    expr = F.when(failed, F.lit(reason))
    for reason, failed in rules[1:]:
        expr = expr.when(failed, F.lit(reason))
    return expr


def route_kind(fields: Column | str, layouts: dict[int, str], other: str = "other") -> Column:
    """Record kind by field count: ``layouts`` maps a count to a kind name."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    n = F.size(fields)
    expr = None
    for count, kind in layouts.items():
        expr = F.when(n == count, kind) if expr is None else expr.when(n == count, kind)
    return expr.otherwise(other) if expr is not None else F.lit(other)


def require(condition: Column, value: Column, message: str) -> Column:
    """``value`` when ``condition`` holds, else fail the whole job with ``message``."""
    return F.when(condition, value).otherwise(F.raise_error(F.lit(message)))
