"""Importance of the nodes of a weighted link graph."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.session import cut_lineage


def _blocks() -> Iterator[tuple[int, bool]]:
    """Number of steps in each block, and whether the block before had as many."""
    yield from [(1, True)] * 6
    length = 6
    while True:
        yield length, False
        yield from [(length, True)] * 8
        length *= 2


def link_importance(links: DataFrame, pages: DataFrame | None = None, follow: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``page, importance`` for every end of ``links`` (``source``, ``target``, ``n``); the sum is 1.

    ``pages`` may name further ones, which no link leads to or from.

    A visitor follows one of a page's links with probability ``follow``, in
    proportion to ``n``, and else goes to any page; so they do from a page
    without links. Importance is the share of time spent on a page, within a
    relative ``tolerance``.

    Up to a factor this is a sum over paths: 1 for each page, plus what arrives
    over one link, over two, and so on. Steps are added up in blocks. Once each
    page's part of a block lies between two multiples of its last one, so do
    all later blocks, which bounds what is still to come; that takes far fewer
    steps than adding them up. A block of six steps also evens out pages that
    link in circles of two or three, and longer blocks follow where that isn't
    enough. A step is a join with the links and a sum for each page.
    """
    weighed = links.groupBy("source", "target").agg(F.sum("n").alias("n"))
    out = weighed.groupBy("source").agg(F.sum("n").alias("out"))
    weighed = cut_lineage(weighed.join(out, "source").select("source", "target", (follow * F.col("n") / F.col("out")).alias("share")))
    ends = weighed.select(F.explode(F.array("source", "target")).alias("page"))
    ends = (ends.unionByName(pages.select("page")) if pages is not None else ends).distinct()
    one, none = F.lit(1.0), F.lit(None).cast("double")
    state = cut_lineage(ends.select("page", one.alias("total"), one.alias("step"), one.alias("block"), none.alias("before")))
    for length, follows_equal in _blocks():
        state = state.withColumn("before", F.col("block") if follows_equal else none).withColumn("block", F.lit(0.0))
        for _ in range(length):
            arriving = weighed.join(state.where("step > 0").select("page", "step"), weighed.source == F.col("page"))
            arriving = arriving.groupBy(F.col("target").alias("page")).agg(F.sum(F.col("share") * F.col("step")).alias("next"))
            new = F.coalesce("next", F.lit(0.0))
            state = state.join(arriving, "page", "left").select(
                "page", (F.col("total") + new).alias("total"), new.alias("step"), (F.col("block") + new).alias("block"), "before"
            )
            state = cut_lineage(state)
        ratio = F.when(F.col("before") > 0, F.col("block") / F.col("before"))
        low, high, part = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("block") / F.col("total"))).first()
        if not part:
            rest = 0.0
            break
        if high is not None and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if part * (most - least) < tolerance:
                rest = (least + most) / 2
                break
    found = state.select("page", (F.col("total") + rest * F.col("block")).alias("importance"))
    whole = found.agg(F.sum("importance")).first()[0]
    return found.withColumn("importance", F.col("importance") / F.lit(whole))
