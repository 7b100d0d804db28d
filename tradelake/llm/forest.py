"""Nearest neighbours from a forest of random-projection trees.

The trees are fitted on a bounded sample and sent to every task; every row is then filed
under its leaf of each tree. A search walks all trees through one priority queue, best
margin first, until the leaves it has opened hold the wanted share of the distinct vectors and
enough rows. The rows in these leaves are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.session import stored

SAMPLE_ROWS = 16_384
TREES = 4
LEAF_ROWS = 64  # of the sample
SHARE = 1.4  # distinct vectors opened, summed over all trees, as a share of all
BLOCK_ROWS = 4096


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not zero."""
    return F.expr(f"coalesce(exists({vector}, x -> x <> 0) and forall({vector}, x -> x is not null"
                  f" and not isnan(x) and abs(x) < double('infinity')), false)")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Tree:
    """Inner node i splits at ``normals[i] . x = offsets[i]``; children below 0 are leaves ~c."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    shares: np.ndarray  # of the sample's rows, by leaf

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", rows[inner], self.normals[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(np.int64)]
        return ~at


def grow(sample: np.ndarray, seed: int) -> Tree:
    """Split at the median along the difference of two random rows, down to small leaves."""
    random = np.random.default_rng(seed)
    normals, offsets, children, shares = [], [], [], []

    # Nodes wait in a list, so deep trees need no deep recursion.
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        above = None
        if len(rows) > LEAF_ROWS or parent < 0:
            a, b = sample[random.choice(rows, 2)]
            normal = (a - b) / (np.linalg.norm(a - b) or 1)
            heights = sample[rows] @ normal
            middle = float(np.median(heights))
            above = heights > middle
        if above is None or parent >= 0 and not above.any():
            shares.append(len(rows) / len(sample))
            node = ~(len(shares) - 1)
        else:
            node = len(offsets)
            normals.append(normal)
            offsets.append(middle)
            children.append([0, 0])
            waiting += [(rows[~above], node, 0), (rows[above], node, 1)]
        if parent >= 0:
            children[parent][side] = node
    return Tree(np.array(normals), np.array(offsets), np.array(children), np.array(shares))


def search(forest: list[Tree], query: np.ndarray, share: float, counts: list[np.ndarray],
           least: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs to open for a query, nearest to its side of the splits first.

    ``counts`` has the rows of every leaf. Leaves of one tree have no row in common, so the
    search goes on until those of some tree hold ``least`` rows, or all leaves are open.
    """
    margins = [tree.normals @ query - tree.offsets for tree in forest]
    queue = [(-np.inf, t, 0) for t in range(len(forest))]
    opened, held, rows = [], 0.0, [0] * len(forest)
    while queue and (held < share or max(rows) < least):
        bound, t, node = heapq.heappop(queue)
        tree = forest[t]
        while node >= 0:  # go down on the query's side and keep the other side for later
            margin = margins[t][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(bound, abs(margin)), t, int(tree.children[node, 1 - near])))
            node = int(tree.children[node, near])
        opened.append((t, ~node))
        held += tree.shares[~node]
        rows[t] += counts[t][~node]
    return opened


def _filed(forest, vector: str, key: str, *wanted):
    """File rows under their leaf of each tree, or under all leaves that ``search`` opens for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(vector))
            if not len(rows):
                continue
            if not wanted:
                leaves = [(np.arange(len(rows)), np.full(len(rows), t), tree.leaves(rows))
                          for t, tree in enumerate(forest.value)]
            else:
                opened = [np.array(search(forest.value, row, *wanted)).T for row in rows]
                leaves = [(np.full(len(o[0]), i), *o) for i, o in enumerate(opened)]
            at, tree, leaf = map(np.concatenate, zip(*leaves))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()),
                 *batch.select([key, vector]).take(pa.array(at)).columns],
                names=["tree", "leaf", "id", "vector"])

    return run


def _ranked(k: int):
    """The k nearest rows of a leaf for each query that opened it."""

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(rows) and len(queries):
            x, ids = matrix(rows["vector"]), rows["id"].to_numpy()
            squares = (x ** 2).sum(1)
            parts = []
            for query, row in zip(queries["id"].to_pylist(), matrix(queries["vector"])):
                near = squares - 2 * (x @ row) + row @ row
                near[ids == query] = np.inf
                least = np.partition(near, min(k, len(near)) - 1)[min(k, len(near)) - 1]
                at = np.flatnonzero((near <= least + 1e-9 * (1 + squares)) & (near < np.inf))
                score = np.sqrt(((x[at] - row) ** 2).sum(1))
                best = np.lexsort((ids[at], score))[:k]
                parts.append((np.full(len(best), query), ids[at][best], score[best]))
            found = [np.concatenate(p) for p in zip(*parts)]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 10, share: float = SHARE,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other rows found for every row that fulfils ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance of
    the stored vectors in double precision; ties go to the smaller key. Vectors that are null
    or zero, or hold a null or non-finite component, and rows with a null key take no part.
    Vectors have one length. Repeated rows count once. The forest is fitted on the distinct
    vectors of the ``SAMPLE_ROWS`` rows with the smallest key hashes; every row is filed. Vectors
    without structure need a large ``share``; clustered ones far less. Fewer than k neighbours are
    returned only if there are no more.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias(key), vector)
    sample = rows.orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS).select(vector).toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    sample = matrix(sample[vector])
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    trees = [grow(sample, t) for t in range(TREES)]
    forest = spark.sparkContext.broadcast(trees)
    filed_schema = f"tree int, leaf int, id long, vector {rows.schema[vector].dataType.simpleString()}"
    filed = rows.mapInArrow(_filed(forest, vector, key), filed_schema)
    # A leaf with many rows (copies of one vector) is cut into blocks; queries go to all.
    sizes = stored(filed.groupBy("tree", "leaf").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.countDistinct("id").alias("n")), "leaves")
    counts = [np.zeros(len(tree.shares), np.int64) for tree in trees]
    for leaf in sizes.collect():  # as many as the sample gives, whatever the number of rows
        counts[leaf["tree"]][leaf["leaf"]] = leaf["n"]
    sizes = sizes.drop("n")
    asked = rows.where(queries).mapInArrow(_filed(forest, vector, key, share, counts, k + 1), filed_schema)
    cell, columns = ["tree", "leaf", "block"], ["tree", "leaf", "block", "id", "vector"]
    filed = filed.join(sizes, ["tree", "leaf"]).selectExpr(
        "tree", "leaf", "cast(pmod(xxhash64(id), blocks) as int) as block", "id", "vector").toDF(*columns)
    asked = asked.join(sizes, ["tree", "leaf"]).selectExpr(
        "tree", "leaf", "explode(sequence(0, blocks - 1)) as block", "id", "vector").toDF(*columns)
    found = filed.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(
        _ranked(k), "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
