"""Merkle manifests of datasets: one root digest for all rows, and a proof for every row.

Rows are leaves of one tree a group, and the groups' roots are leaves of a last tree. Every
``FANOUT`` neighbouring nodes are hashed into one. Trees are cut into aligned subtrees of
a few levels. Each is one row whose nodes lie in van Emde Boas order: a tree is stored as
its upper half followed by its lower subtrees, each stored the same way, so a walk from leaf to
root touches few stretches of memory whatever their size. The roots of the subtrees are the
leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.session import stored

FANOUT = 3
HEIGHT = 7  # up to 2,187 leaves a subtree: 210 kB of digests
DIGEST = 64  # characters


def leaf(*fields: str | Column) -> Column:
    """The digest of a row: each field is ``-`` if null, else its length in bytes, ``:`` and its text."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in (F.col(f).cast("string") if isinstance(f, str) else f.cast("string")
                                          for f in fields)]), 256)


def siblings(path: Column) -> Column:
    """The digests along a path without the place of the node itself."""
    return F.translate(path, " .", "")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; null if the digest is."""
    steps = F.filter(F.split(path, " "), lambda step: step != "")
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.replace(step, F.lit("."), node), 256))


@lru_cache
def layout(levels: int) -> list[np.ndarray]:
    """By depth, where a tree of so many levels stores its nodes from left to right."""
    def size(n: int) -> int:
        return (FANOUT ** n - 1) // (FANOUT - 1)

    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper = levels // 2
    lower = levels - upper
    starts = size(upper) + size(lower) * np.arange(FANOUT ** upper)
    return [*layout(upper), *[(starts[:, None] + part).reshape(-1) for part in layout(lower)]]


def levels_above(leaves: int) -> int:
    """Levels between the leaves of a tree and its root."""
    levels = 0
    while FANOUT ** levels < leaves:
        levels += 1
    return levels


def build(leaves: list[str], levels: int) -> bytes:
    """The nodes of a tree in storage order; places without a node hold blanks."""
    places = layout(levels + 1)
    nodes = [" " * DIGEST] * (int(places[-1].max()) + 1)
    for depth in range(levels, -1, -1):
        for at, node in zip(places[depth].tolist(), leaves):
            nodes[at] = node
        leaves = [sha256("".join(leaves[i: i + FANOUT]).encode()).hexdigest() for i in range(0, len(leaves), FANOUT)]
    return "".join(nodes).encode()


def paths(nodes: str, levels: int, count: int, above: str) -> list[str]:
    """For each leaf, one step a level up to the root: the siblings, with a dot for the node itself."""
    places = [p.tolist() for p in layout(levels + 1)]
    counts = [count]
    for _ in range(levels):
        counts.append(-(-counts[-1] // FANOUT))
    found = [above]
    for depth in range(1, levels + 1):
        here = counts[levels - depth]
        level = [nodes[DIGEST * at: DIGEST * (at + 1)] for at in places[depth][:here]]
        found = [f"{''.join(level[first:i])}.{''.join(level[i + 1:first + FANOUT])} {found[i // FANOUT]}"
                 for i in range(here) for first in (i - i % FANOUT,)]
    return found


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the position in the tree's order from 0, and ``total``, the rows of the tree.

    The order is cut into ranges over the tasks, so a tree of any size is numbered by many.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "numbered").withColumn(
        "task", F.shiftright("at", 33))
    runs = ranges.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row a task
    runs = runs.select("tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("total"))
    return ranges.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def subtree(table: pa.Table, height: int) -> pa.Table:
    """Hash the nodes of one aligned subtree into one row."""
    table = table.sort_by("place")
    levels = min(height, levels_above(table["total"][0].as_py()))
    nodes = build(table["digest"].to_pylist(), levels)
    rows = table["rest"].combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    return pa.table({
        "tree": table["tree"][:1], "block": table["block"][:1], "total": table["total"][:1],
        "levels": pa.array([levels], pa.int32()), "digest": [nodes[:DIGEST].decode()], "nodes": [nodes.decode()],
        "rows": pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), rows)})


def proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per leaf of each subtree, with its path through the subtree and on to the root."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            rows = row.column("rows").flatten()
            nodes, levels, above, subroot, root = (
                row.column(c)[0].as_py() for c in ("nodes", "levels", "path", "subroot", "root"))
            own = [nodes[DIGEST * at: DIGEST * (at + 1)] for at in layout(levels + 1)[levels][:len(rows)].tolist()]
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(own), pa.array(paths(nodes, levels, len(rows), above)),
                 pa.array([subroot] * len(rows)), pa.array([root] * len(rows))],
                names=["rest", "digest", "path", "subroot", "root"])


def with_paths(nodes: DataFrame, height: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """From (tree, place, total, digest, rest) to (rest, digest, path, subroot, root).

    Each round replaces the nodes by the roots of their subtrees, until every tree has one node
    left; ``crown`` says how these go on.
    """
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return crown(nodes)
    rest = nodes.schema["rest"].dataType
    schema = T.StructType([T.StructField(name, kind) for name, kind in (
        ("tree", T.StringType()), ("block", T.LongType()), ("total", T.LongType()), ("levels", T.IntegerType()),
        ("digest", T.StringType()), ("nodes", T.StringType()), ("rows", T.ArrayType(rest)))])
    aligned = nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** height)).groupBy("tree", "block")
    blocks = stored(aligned.applyInArrow(lambda table: subtree(table, height), schema), "subtrees")
    roots = blocks.select("tree", F.col("block").alias("place"),
                          F.ceil(F.col("total") / FANOUT ** height).alias("total"), "digest",
                          F.struct("tree", "block").alias("rest"))
    above = with_paths(roots, height, crown).select("rest.*", "path", "subroot", "root")
    schema = T.StructType([T.StructField("rest", rest), *[T.StructField(c, T.StringType())
                                                          for c in ("digest", "path", "subroot", "root")]])
    return blocks.join(above, ["tree", "block"]).mapInArrow(proved, schema)


def prove(rows: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf",
          height: int = HEIGHT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a ``digest`` (see ``leaf``).

    ``subroot`` is the root of the row's group, ``root`` that of all groups in the order of their
    names as UTF-8 bytes. Null groups and null keys come first; rows with equal keys are ordered
    by digest. A group or table of one row is its own root. ``path`` holds the siblings of every
    level with a dot for the node itself: ``fold`` computes the root from it and any claimed
    digest. All rows and columns stay, except earlier columns of the three new names. ``height`` is
    that of the stored subtrees; results do not depend on it.
    """
    def last(nodes: DataFrame) -> DataFrame:
        return nodes.select("rest", "digest", F.lit("").alias("path"), F.col("digest").alias("subroot"),
                            F.col("digest").alias("root"))

    def forest(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "rest")
        return with_paths(numbered(named, ["name"]).drop("name"), height, last).withColumn("subroot", F.col("digest"))

    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        F.col(order).alias("key"), F.col(digest).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("rest")), "leaves")
    found = with_paths(numbered(leaves, ["key", "digest"]).drop("key"), height, forest)
    return found.select(*[F.col(f"rest.`{c}`").alias(c) for c in kept], "subroot", "root", "path")
