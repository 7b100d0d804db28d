"""Near-duplicate vectors by hashing random projections to points of the E8 lattice.

Each table projects a vector to eight dimensions and takes the nearest lattice point as its
cell. A vector is filed in its own cell and in the nearest neighbouring ones, and vectors
that meet are compared by cosine. A pair may meet in several cells; only the first counts it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.arrays import mix
from tradelake.llm.components import connected_components, local_components, meeting_cells
from tradelake.llm.forest import matrix, usable
from tradelake.session import stored

TABLES = 8
PROBES = 2  # neighbouring cells; with eight tables, about 2 in 100,000 pairs at 0.95 never meet
SCALE = 2.0  # lattice spacing against projections of unit vectors

# The 240 shortest lattice vectors, which lead to the neighbouring cells.
NEIGHBOURS = np.array(
    [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0])


def _even_points(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    points = np.rint(x)
    error = x - points
    odd = np.flatnonzero(points.sum(1) % 2)
    worst = np.abs(error[odd]).argmax(1)
    points[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return points


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point: even points or the same shifted by one half."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Codes of each unit vector's own cell (first) and probed cells: rows x tables x cells."""
    random = np.random.default_rng(vectors.shape[1])
    out = np.empty((len(vectors), TABLES, 1 + PROBES), np.int64)
    for t in range(TABLES):
        x = vectors @ random.normal(size=(vectors.shape[1], 8)) / SCALE
        home = lattice_points(x)
        away = ((x - home) ** 2).sum(1)[:, None] - 2 * (x - home) @ NEIGHBOURS.T + 2
        near = np.argsort(away, axis=1, kind="stable")[:, :PROBES]
        points = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[near]], axis=1)
        code = np.full(points.shape[:2], vectors.shape[1] * TABLES + t, np.uint64)
        for axis in range(8):
            code = mix(code * np.uint64(31) + (2 * points[:, :, axis]).astype(np.int64).view(np.uint64))
        out[:, t] = code.view(np.int64)
    return out


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = matrix(column)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x ** 2).sum(1, keepdims=True))


def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and cell."""
    for batch in batches:
        lengths = np.diff(batch.column("vector").offsets.to_numpy())
        for size in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == size)))
            codes = cells(_unit(part.column("vector"))).reshape(len(part), -1)
            at = np.repeat(np.arange(len(part)), codes.shape[1])
            own = pa.ListArray.from_arrays(
                pa.array(np.arange(len(at) + 1, dtype=np.int32) * codes.shape[1]), pa.array(codes[at].reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.reshape(-1)), *part.select(["item", "copies", "vector"]).take(pa.array(at)).columns, own],
                names=["cell", "item", "copies", "vector", "codes"])


def _meets(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pair and table: whether a's own cell is among b's cells, and the reverse."""
    return (a[:, :, :1] == b).any(2), (b[:, :, :1] == a).any(2)


def linked(threshold: float):
    """Links of a cell's vectors: how many each one has that count here, and what connects them."""

    def run(table: pa.Table) -> pa.Table:
        item, copies, part = (table[c].to_numpy() for c in ("item", "copies", "part"))
        cell, across = table["cell"][0].as_py(), table["low"][0].as_py() != table["high"][0].as_py()
        x = _unit(table["vector"])
        codes = matrix_of_codes(table["codes"])
        home = (codes[:, :, 0] == cell).any(1)
        table_of = int(np.argmax((codes[0] == cell).any(1)))
        links, roots = np.zeros(len(item), np.int64), np.arange(len(item))
        pairs = []
        for low in range(0, len(item), 512):
            i, j = np.nonzero(x[low: low + 512] @ x.T >= threshold)
            i += low
            keep = (i < j) & (home[i] | home[j]) & ((part[i] != part[j]) | (not across))
            i, j = i[keep], j[keep]
            for start in range(0, len(i), 1 << 16):  # bounds the memory of the comparison
                a, b = i[start: start + (1 << 16)], j[start: start + (1 << 16)]
                mine, theirs = _meets(codes[a], codes[b])
                met = mine | theirs
                first = np.argmax(met, axis=1) == table_of
                own, other = codes[a, table_of, 0], codes[b, table_of, 0]
                least = np.minimum(np.where(mine[:, table_of], own, other), np.where(theirs[:, table_of], other, own))
                counts = first & (least == cell)
                np.add.at(links, a[counts], copies[b[counts]])
                np.add.at(links, b[counts], copies[a[counts]])
            pairs.append((i, j))
        i, j = (np.concatenate(p) for p in zip(*pairs))
        by = np.argsort(i, kind="stable")
        cuts, j = np.searchsorted(i[by], np.arange(len(item) + 1)), j[by]
        if len(j):
            roots = local_components(len(item), lambda a, rows: np.isin(rows, j[cuts[a]: cuts[a + 1]]))
        seen = np.flatnonzero((links > 0) | (roots != np.arange(len(item))))
        return pa.table({"item": item[seen], "links": links[seen], "root": item[roots[seen]]})

    return run


def matrix_of_codes(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), TABLES, 1 + PROBES)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Links between vectors of at least ``threshold`` cosine, for every vector.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    key reachable over links) and ``kept`` (whether that is the vector itself). Equal vectors
    are compared once and linked with each other. Vectors that are null or zero, or hold a
    null or non-finite component, and vectors of different lengths link with nothing; so do
    rows with a null key. Labels and other columns are ignored. The key is a whole number.
    """
    rows = vectors.select(F.col(key).cast("long").alias(key), F.col(vector).alias("vector"),
                          (usable(vector) & F.col(key).isNotNull()).alias("_valid"))
    classes = stored(rows.where("_valid").groupBy("vector").agg(
        F.min(key).alias("item"), F.count("*").alias("copies")), "vectors")
    places = classes.mapInArrow(filed, "cell long, item long, copies long, "
                                f"vector {vectors.schema[vector].dataType.simpleString()}, codes array<long>")
    found = stored(meeting_cells(places, "cell", "item").groupBy("cell", "low", "high").applyInArrow(
        linked(threshold), "item long, links long, root long"), "found")
    components = connected_components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    named = (classes.join(found.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
             .join(components, "item", "left")
             .select("vector", F.lit(True).alias("_valid"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "item").alias("component_id")))
    return rows.join(named, ["vector", "_valid"], "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", key).alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id")))
