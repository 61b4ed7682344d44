"""As-of joins: for each moment, the newest version that isn't later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grist.operators.joins import broadcast_if_bounded


def latest_at(
    requests: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, ts: str, value: str, slice_width: int
) -> DataFrame:
    """``requests`` with ``found``: ``(ts, value)`` of the key's newest version at or before ``at``, null if none.

    ``at`` and ``ts`` are whole numbers. Versions and moments of a key are
    merged in time order within slices of ``slice_width``; what a slice has no
    version for comes from the newest one of the slices before. So the history
    of a busy key is spread over many tasks, and equal requests are answered
    once. Every request stays, repeated ones too; a null moment or key finds
    nothing. Of several versions with the same key and ``ts`` the greatest
    value counts.
    """
    moments = requests.select(*keys, F.col(at).cast("long").alias("_at")).distinct()
    moments = moments.where(F.col("_at").isNotNull()).withColumn("_version", F.lit(None))
    version = F.struct(F.col(ts).cast("long").alias("ts"), F.col(value).alias("value"))
    named = broadcast_if_bounded(requests.select(*keys).distinct())
    known = versions.join(named, list(keys), "left_semi").groupBy(*keys, ts).agg(F.max(value).alias(value))
    merged = known.select(*keys, F.col(ts).cast("long").alias("_at"), version.alias("_version")).unionByName(moments)
    merged = merged.withColumn("_slice", F.floor(F.col("_at") / F.lit(slice_width)))

    # At the same moment, the version comes first.
    in_time = Window.partitionBy(*keys, "_slice").orderBy("_at", F.col("_version").isNull())
    last = F.last("_version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = merged.withColumn("_here", last).where(F.col("_version").isNull()).drop("_version")
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = merged.groupBy(*keys, "_slice").agg(F.max("_version").alias("_newest"))
    slices = slices.withColumn("_earlier", F.max("_newest").over(earlier)).drop("_newest")
    answers = asked.join(slices, [*keys, "_slice"]).select(
        *keys, F.col("_at").alias(at), F.coalesce("_here", "_earlier").alias("found")
    )
    return requests.join(broadcast_if_bounded(answers.where("found is not null")), [*keys, at], "left")
