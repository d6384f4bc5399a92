"""A manifest of a table as a Merkle tree, with a proof for each row and a check of rows that arrived changed.

Rows are the leaves, one tree for each group (such as a source), whose roots are
the leaves of one tree above. Every ``FANOUT`` consecutive nodes have a parent.

Trees are cut into aligned blocks of ``FANOUT ** HEIGHT`` nodes. A block is built
in one task and hands one node to the blocks above, so no task sees a whole tree,
however large its group. Built trees never change: a leaf that arrived changed
makes a new version, which copies only its ancestors within the block and shares
all other nodes. The version then goes on above its block, along the untouched
nodes of the upper blocks, until it has a root of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.remote import ship_package_with_tasks
from .positions import number_rows
from .store import stored

#: Nodes under one parent, and levels in a block.
FANOUT, HEIGHT = 3, 7
_BLOCK = FANOUT**HEIGHT

#: Rows of a sorted table whose trees are counted together.
_SLICE = 1 << 20


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


class Block:
    """All nodes of a tree, or of an aligned part of one, from its leaves up to its single top."""

    def __init__(self, leaves: list[str], height: int):
        self.levels = [leaves]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([digest(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def way(self, place: int) -> tuple[list[str], list[str]]:
        """The siblings before and after the leaf and each of its ancestors."""
        before, after = [], []
        for level in self.levels[:-1]:
            first = place - place % FANOUT
            before.append("".join(level[first:place]))
            after.append("".join(level[place + 1:first + FANOUT]))
            place //= FANOUT
        return before, after


def copied_path(node: str, before: list[str], after: list[str]) -> str:
    """The top of the version in which ``node`` replaces what stood in its place: only its ancestors are made anew."""
    for left, right in zip(before, after):
        node = digest(left, node, right)
    return node


def _height(size: int) -> int:
    """Levels from ``size`` nodes up to one."""
    height = 0
    while size > 1:
        size, height = -(-size // FANOUT), height + 1
    return height


def _placed(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with their ``index`` in their tree and its ``size``; a tree's rows stay spread over many tasks."""
    sort = [F.asc_nulls_first(c) for c in (tree, *order)]
    numbered = number_rows(nodes, *sort).withColumn("slice", F.floor(F.col("position") / _SLICE))
    # A tree's rows follow each other, so counts of slices place them without bringing them together.
    slices = numbered.groupBy(tree, "slice").agg(F.count("*").alias("n"), F.min("position").alias("first"))
    whole = Window.partitionBy(tree)
    slices = slices.select(F.col(tree).alias("_tree"), F.col("slice").alias("_slice"), F.min("first").over(whole).alias("start"), F.sum("n").over(whole).alias("size"))
    joined = numbered.join(slices, (F.col("slice") == F.col("_slice")) & F.col(tree).eqNullSafe(F.col("_tree")))
    return joined.withColumn("index", F.col("position") - F.col("start")).drop("position", "slice", "_tree", "_slice", "start")


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes above the blocks of ``nodes`` (``tree``, ``index``, ``size``, ``node``), in the same form."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        size = rows.column("size")[0].as_py()
        top = Block(rows.column("node").to_pylist(), min(HEIGHT, _height(size))).top
        tree = rows.column("tree").slice(0, 1)
        return pa.table([tree, pa.array([key[1].as_py()], pa.int64()), pa.array([-(-size // _BLOCK)], pa.int64()), pa.array([top])], names=["tree", "index", "size", "node"])

    kind = nodes.schema["tree"].dataType.simpleString()
    blocks = nodes.select("tree", "index", "size", "node").groupBy("tree", F.floor(F.col("index") / _BLOCK))
    return stored(blocks.applyInArrow(build, f"tree {kind}, index long, size long, node string"), "merkle-nodes")


def _below(nodes: DataFrame, above: DataFrame, visit: Callable[[pa.Table, Block, int, list[list[str]]], pa.Table], schema: str) -> DataFrame:
    """What ``visit`` makes of each block of ``nodes``, given its rows, nodes, tree's height and the way from its top up."""

    def descend(key: tuple, rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        height = _height(rows.column("size")[0].as_py())
        block = Block(rows.column("node").to_pylist(), min(HEIGHT, height))
        return visit(rows, block, height, [upper.column(side)[0].as_py() for side in ("before", "after")])

    blocks = nodes.groupBy("tree", F.floor(F.col("index") / _BLOCK).alias("block"))
    return stored(blocks.cogroup(above.groupBy("tree", F.col("index").alias("block"))).applyInArrow(descend, schema), "merkle-ways")


def _extend_ways(rows: pa.Table, block: Block, height: int, upper: list[list[str]]) -> pa.Table:
    ways = [block.way(place) for place in range(rows.num_rows)]
    sides = [pa.array([way[side] + upper[side] for way in ways], pa.list_(pa.string())) for side in (0, 1)]
    return pa.table([rows.column("tree"), rows.column("index"), *sides], names=["tree", "index", "before", "after"])


def _check_leaves(rows: pa.Table, block: Block, height: int, upper: list[list[str]]) -> pa.Table:
    """Each leaf's proof, and the root of the version that it makes if it arrived changed."""
    own = height - len(block.levels) + 1
    subroot = copied_path(block.top, *(side[:own] for side in upper))
    root = copied_path(subroot, *(side[own:] for side in upper))
    proofs, folded = [], []
    for place, (leaf, arrived) in enumerate(zip(rows.column("node").to_pylist(), rows.column("arrived").to_pylist())):
        before, after = (inside + outside for inside, outside in zip(block.way(place), upper))
        proofs.append(digest(*chain.from_iterable(zip(before, after))))
        folded.append(copied_path(arrived or leaf, before, after))
    columns = [rows.column("row_id"), rows.column("node"), *(pa.array([d] * rows.num_rows, pa.string()) for d in (subroot, root)), pa.array(proofs), pa.array(folded)]
    return pa.table(columns, names=["row_id", "leaf", "subroot", "root", "proof", "folded_root"])


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of these and so on, up to one node for each tree."""
    levels = [nodes, _tops(nodes)]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(_tops(levels[-1]))
    return levels


def _all_ways(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The ways from the nodes of the lowest of ``levels`` up, given those from the trees' tops."""
    for nodes in reversed(levels):
        kind = nodes.schema["tree"].dataType.simpleString()
        above = _below(nodes, above, _extend_ways, f"tree {kind}, index long, before array<string>, after array<string>")
    return above


def prove_rows(rows: DataFrame, row_id: str, group: str, leaf: Column, arrived: Column) -> DataFrame:
    """Per row its id, ``leaf``, ``subroot`` of its group, ``root``, ``proof``, ``folded_root`` and whether it is ``verified``.

    ``leaf`` is the digest of the row as it was, ``arrived`` that of the row as
    it came, null if it came unchanged. ``proof`` is the digest of all siblings
    on the way to the root. A group's rows are ordered by id, null first, those
    of equal id by leaf; groups are ordered by name, null first. Repeated rows
    are leaves of their own. A table of one row has that row's leaf as its root.
    An empty table gives no rows. Other columns are ignored.
    """
    ship_package_with_tasks()
    named = rows.select(F.col(row_id).alias("row_id"), F.col(group).alias("tree"), leaf.alias("node"), arrived.alias("arrived"))
    leaves = _placed(named, "tree", "row_id", "node")
    groups = _levels(leaves)
    tops = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "node")
    tops = stored(_placed(tops, "tree", "name"), "merkle-groups")
    roots = _levels(tops)
    nothing = F.array().cast("array<string>")
    ways = _all_ways(roots[:-1], roots[-1].select("tree", "index", nothing.alias("before"), nothing.alias("after")))
    to_groups = tops.join(ways, ["tree", "index"]).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("index"), "before", "after")
    ways = _all_ways(groups[1:-1], to_groups)
    kind = named.schema["row_id"].dataType.simpleString()
    names = f"row_id {kind}, leaf string, subroot string, root string, proof string, folded_root string"
    checked = _below(leaves, ways, _check_leaves, names)
    return checked.withColumnRenamed("row_id", row_id).withColumn("verified", F.col("folded_root") == F.col("root"))
