"""The trie of shared conversation beginnings, built by union-find over sorted neighbours.

Conversations are sorted by their turns, so those that begin alike are
neighbours. Each block of the sorted order links neighbours by the number of
turns that they share and merges them along these links, deepest first: a
component is a node with all conversations below it, and a merge makes a node
that branches. Nodes that reach beyond a block are written as parts, which
later add up to the whole node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grist.operators.joins import broadcast_if_bounded
from grist.operators.ordering import sort_in_ranges
from grist.session import cut_lineage

#: Conversations in one block.
BLOCK = 50_000
#: Hexadecimal digits of a turn's digest in a path.
_TURN = 32
_NODES = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("part_of", pa.string()), ("parent", pa.string())]
)
_NODE_DDL = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, part_of string, parent string"


def _shared_turns(a: str, b: str) -> int:
    n, most = 0, min(len(a), len(b))
    while n < most and a[n : n + _TURN] == b[n : n + _TURN]:
        n += _TURN
    return n // _TURN


def _beginnings(path: str, depth: int) -> list[str]:
    """A name for each beginning of a path, from no turns to ``depth`` turns."""
    digest, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(digest.hexdigest())
        digest.update(path[d * _TURN : (d + 1) * _TURN].encode())
    return names


@dataclass(slots=True)
class _Component:
    """The conversations below a node, and what is known of the node so far."""

    first: int
    last: int
    depth: int
    conv_id: int
    n: int
    leaves: int
    ends: str | None
    below: int = 0
    n_children: int = 0
    children: list[int] = field(default_factory=list)


def _merged(a: _Component, b: _Component) -> _Component:
    """The node at which two neighbouring components of the same depth meet."""
    if len(a.children) < len(b.children):
        a.children, b.children = b.children, a.children
    a.children += b.children
    a.last, a.conv_id, a.ends = b.last, min(a.conv_id, b.conv_id), a.ends or b.ends
    a.n, a.leaves, a.below, a.n_children = a.n + b.n, a.leaves + b.leaves, a.below + b.below, a.n_children + b.n_children
    return a


def _forest(rows: list[dict], before: int, after: int) -> list[list]:
    """Nodes of a block of sorted conversations, and the parts of nodes that reach beyond it.

    ``before`` and ``after`` are the turns that the first and last row share
    with their neighbours outside the block, -1 if there is none.
    """
    links = [_shared_turns(a["path"], b["path"]) for a, b in zip(rows, rows[1:])]
    size = len(rows)
    left_names, right_names = _beginnings(rows[0]["path"], before), _beginnings(rows[-1]["path"], after)
    nodes: list[list] = []
    component = [
        _Component(i, i, len(r["sizes"]), r["conv_id"], r["n"], int(next_shared < len(r["sizes"])), r["ends"])
        for i, (r, next_shared) in enumerate(zip(rows, [*links, after], strict=True))
    ]
    above = list(range(size))

    def finish(c: _Component) -> None:
        """Write the component's node and go up to the turn before."""
        starts_before = c.first == 0 and c.depth <= before
        name = left_names[c.depth] if starts_before else right_names[c.depth] if c.last == size - 1 and c.depth <= after else None
        for child in c.children:
            nodes[child][2], nodes[child][9] = (c.conv_id, None) if name is None else (None, name)
        # A node that begins before the block is counted there; this adds its further conversations.
        new = not starts_before
        last_size = rows[c.first]["sizes"][c.depth - 1] if c.depth else 0
        c.below += (c.n - new) * last_size
        nodes.append([c.conv_id, c.depth, None, c.n, c.n_children, c.leaves, c.below, c.ends, name, None])
        c.depth, c.children, c.n_children, c.ends = c.depth - 1, [len(nodes) - 1], int(new), None

    def find(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for i in sorted(range(size - 1), key=links.__getitem__, reverse=True):
        a, b = find(i), find(i + 1)
        for c in (component[a], component[b]):
            while c.depth > links[i]:
                finish(c)
        above[b] = a
        component[a] = _merged(component[a], component[b])
    root = component[find(0)]
    while root.depth >= 0:
        finish(root)
    return nodes


def _read_blocks(block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def forest(rows: list[dict], before: int, after: int) -> Iterator[pa.RecordBatch]:
            nodes = _forest(rows, before, after)
            for at in range(0, len(nodes), 50_000):
                columns = zip(*nodes[at : at + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)

        rows, before = [], None
        for batch in batches:
            for row in batch.to_pylist():
                before = row["before"] if before is None else before
                if len(rows) == block:
                    shared = _shared_turns(rows[-1]["path"], row["path"])
                    yield from forest(rows, before, shared)
                    rows, before = [], shared
                rows.append(row)
        if rows:
            yield from forest(rows, before, rows[-1]["after"])

    return run


def _with_digests_of_ends(paths: DataFrame) -> DataFrame:
    """One row for each path: its smallest ``conv_id``, its number ``n`` and the digest ``ends`` of all its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, first, n, digest = None, 0, 0, hashlib.sha256()

        def row() -> dict:
            return {"conv_id": first, "n": n, "ends": digest.hexdigest()}

        for batch in batches:
            out = []
            for name, conv_id in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if name != same:
                    if n:
                        out.append(row())
                    same, first, n, digest = name, conv_id, 0, hashlib.sha256()
                digest.update(f"{',' if n else ''}{conv_id}".encode())
                n += 1
            yield pa.RecordBatch.from_pylist(out, schema)
        if n:
            yield pa.RecordBatch.from_pylist([row()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
    named = paths.select(F.md5("path").alias("name"), "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return named.mapInArrow(run, "conv_id long, n long, ends string").join(paths, "conv_id")


def _with_neighbours(ordered: DataFrame) -> DataFrame:
    """Add how many turns each partition's first and last path share with those before and after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            before = [-1 if r["previous"] is None else _shared_turns(r["previous"], r["first"]) for r in rows]
            after = [-1 if r["next"] is None else _shared_turns(r["last"], r["next"]) for r in rows]
            yield pa.RecordBatch.from_pydict({"part": batch.column("part"), "before": before, "after": after})

    # One row for each partition.
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_part = Window.orderBy("part")
    ends = ends.withColumn("previous", F.lag("last").over(by_part)).withColumn("next", F.lead("first").over(by_part))
    shared = ends.mapInArrow(run, "part int, before long, after long")
    return ordered.join(F.broadcast(shared), "part")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is the sequence of the first ``depth`` turns (role and text) of the
    conversations that begin so; the root (depth 0) is that of all. Returns
    ``conv_id`` (the smallest of them), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or
    below it), ``saved_tokens`` (text bytes, over the node and all below it,
    that needn't be repeated if its turn is stored once) and ``ends_sha256``
    (digest of the comma-joined ids, ascending, of conversations that end here).

    Turns come in order of ``turn``, null first; equal numbers in a fixed
    order. A null role or text is empty, rows with a null ``conv_id`` take no
    part. ``conversations`` may name ids without any turn. An empty table has
    no nodes. A task holds a conversation's turns as digests of 32 bytes, and
    ids of equal conversations pass through one task, as their digest demands.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.char_length(role), F.lit(" "), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    # Nulls, which stand for no turn, aren't collected.
    spoken = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = cut_lineage(spoken.select("conv_id", F.array_join("said.digest", "").alias("path"), F.col("said.size").alias("sizes")))
    distinct = _with_digests_of_ends(paths)
    ordered = sort_in_ranges(distinct, ["path"], split_ties=False).withColumn("part", F.spark_partition_id())
    nodes = cut_lineage(_with_neighbours(cut_lineage(ordered)).mapInArrow(_read_blocks(block), _NODE_DDL))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.where("part_of is not null").groupBy("part_of", "depth")
    merged = parts.agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent"))
    merged = cut_lineage(merged)
    whole = nodes.where("part_of is null").unionByName(merged.drop("part_of"), allowMissingColumns=True)
    parents = broadcast_if_bounded(merged.select(F.col("part_of").alias("parent"), F.col("conv_id").alias("merged")), materialised=True)
    return whole.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "merged").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
