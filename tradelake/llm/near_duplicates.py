"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

Every distinct shingle set is posted under its (coordinate, value) pairs. Two sets of the
wanted similarity agree in at least ``matches`` of ``COORDINATES`` values, so both are posted
under one of their rarest values even when the most frequent ``matches - 1`` are skipped.
Documents that share a posting are compared by counting equal coordinates; what stays above
the threshold is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.arrays import (IS_SPACE, LOWER, blocks, distinct, mix, prefix_sums, ranges, runs,
                                  span_hashes, text_bytes)
from tradelake.llm.components import connected_components, local_components, meeting_cells
from tradelake.session import stored

COORDINATES = 64
MISSED = 2e-8  # of the pairs at the wanted similarity, those with fewer equal coordinates
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
FOLD = np.uint64(0xD6E8FEB86659FD93)


def least_matches(percent: int) -> int:
    """The coordinates in which all but ``MISSED`` of the pairs of a similarity agree."""
    p = percent / 100
    chances = [comb(COORDINATES, i) * p ** i * (1 - p) ** (COORDINATES - i) for i in range(COORDINATES)]
    matches = int((np.cumsum(chances) <= MISSED).sum())
    if not matches:
        raise ValueError(f"sets that are {percent} percent similar may have no equal coordinate")
    return matches


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer
    words is one shingle; a text without words has none.
    """
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = runs((~IS_SPACE[data]).astype(np.uint8), bounds)
    words = span_hashes(prefix_sums(data), starts, ends)
    levels = [words]
    for k in range(1, width):
        levels.append(mix(levels[-1][:-1] * FOLD + words[k:]) if len(levels[-1]) else words[:0])
    sets = []
    for low, high in zip(rows[:-1].tolist(), rows[1:].tolist()):
        used = min(width, high - low)
        sets.append(distinct(levels[used - 1][low: high - used + 1]) if used else words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values of non-empty sets, one row a set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for k, factor in enumerate(FACTORS):
        out[:, k] = np.minimum.reduceat(joined * factor, starts) >> np.uint64(32)
    return out


def sketch(docs: DataFrame, key: str, width: int) -> DataFrame:
    """(key, shingles, two 64-bit fingerprints of the set, signature) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block.column("text"), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            values = [None] * len(sets)
            if full:
                for i, row in zip(full, signatures([sets[i] for i in full]).view(np.int32)):
                    values[i] = row
            prints = [[int(np.bitwise_xor.reduce(mix(s + np.uint64(k))).view(np.int64)) if len(s) else 0
                       for s in sets] for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [block.column(key), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints[0], pa.int64()), pa.array(prints[1], pa.int64()),
                 pa.array(values, pa.list_(pa.int32()))], names=schema.names)

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("print_a", T.LongType()), T.StructField("print_b", T.LongType()),
        T.StructField("signature", T.ArrayType(T.IntegerType()))])
    return docs.select(key, "text").mapInArrow(run, schema)


def candidate_groups(classes: DataFrame, matches: int) -> DataFrame:
    """(doc, hub): any two documents that can agree in ``matches`` coordinates share a hub.

    Documents posted under one value are grouped under the one of them whose values are the
    most frequent, so the many values that a family of near copies shares name few hubs.
    """
    posts = classes.select("doc", F.posexplode("signature").alias("i", "v")).select(
        "doc", (F.shiftleft(F.col("i").cast("long"), 32) + F.col("v")).alias("value"))
    common = posts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    kept = (posts.join(common, "value").groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("posts"),
                 F.sum("n").alias("weight"))
            .where(F.size("posts") >= matches))
    rare = kept.select("doc", "weight", F.explode(
        F.expr(f"slice(posts, 1, size(posts) - {matches - 1}).value")).alias("value"))
    rare = stored(rare, "postings")
    hubs = rare.groupBy("value").agg(F.max(F.struct("weight", "doc")).alias("hub"),
                                     F.count("*").alias("n")).where("n > 1")
    return rare.join(hubs, "value").select("doc", F.col("hub.doc").alias("hub")).distinct()


def _links(doc: np.ndarray, labels: np.ndarray) -> pa.Table:
    rows = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.table({"a": doc[rows], "b": doc[labels[rows]]})


def matching_signatures(matches: int):
    """Links that connect the documents of a cell that agree in enough coordinates."""

    def run(cell: pa.Table) -> pa.Table:
        doc = cell["doc"].to_numpy()
        rows = np.ascontiguousarray(cell["signature"].combine_chunks().flatten().to_numpy()
                                    .reshape(-1, COORDINATES))
        return _links(doc, local_components(
            len(doc), lambda i, others: (rows[others] == rows[i]).sum(1) >= matches))

    return run


def similar_sets(percent: int):
    """Links that connect the documents of a cell whose sets are similar enough."""

    def run(cell: pa.Table) -> pa.Table:
        doc, sets = cell["doc"].to_numpy(), cell["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        starts = np.cumsum(sizes) - sizes
        names, items = np.unique(sets.flatten().to_numpy(), return_inverse=True)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            others_size = sizes[others]
            close = 100 * np.minimum(others_size, sizes[i]) >= percent * np.maximum(others_size, sizes[i])
            near = others[close]
            out = np.zeros(len(others), bool)
            if len(near):
                mine = np.zeros(len(names), bool)
                mine[items[starts[i]: starts[i] + sizes[i]]] = True
                both = np.add.reduceat(mine[items[ranges(starts[near], sizes[near])]].astype(np.int64),
                                       np.cumsum(sizes[near]) - sizes[near])
                out[close] = 100 * both >= percent * (sizes[near] + sizes[i] - both)
            return out

        return _links(doc, local_components(len(doc), linked))

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    key: str = "doc_id") -> DataFrame:
    """The near-duplicate component of every document.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. Returns ``key``, ``n_shingles``, ``component_id`` (the
    smallest key reachable over links) and ``kept`` (whether that is the document itself).
    Equal sets are compared once. Null, empty and blank texts have no shingles and are their
    own components, and so are rows with a null key; repeated rows share a component; other
    columns are ignored. The key is a whole number. A ``percent`` so low that similar sets can
    have nothing in common in their signatures (below 25) is an error.
    """
    matches = least_matches(percent)
    sketches = stored(sketch(docs, key, width), "sketches")
    sets = ["n_shingles", "print_a", "print_b"]
    classes = stored(sketches.where(F.col(key).isNotNull() & (F.col("n_shingles") > 0)).groupBy(*sets)
                     .agg(F.min(F.struct(key, "signature")).alias("m"))
                     .select(*sets, F.col(f"m.{key}").cast("long").alias("doc"), "m.signature"), "classes")

    link = "a long, b long"
    groups = stored(candidate_groups(classes, matches), "groups")
    cells = meeting_cells(groups, "hub", "doc").join(classes.select("doc", "signature"), "doc")
    matched = cells.select("hub", "low", "high", "doc", "signature").groupBy(
        "hub", "low", "high").applyInArrow(matching_signatures(matches), link)
    families = stored(connected_components(matched), "families").withColumnsRenamed(
        {"item": "doc", "component": "family"})

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = [s.view(np.int64) for s in shingle_sets(block.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), block.column("family"), pa.array(found, pa.list_(pa.int64()))],
                names=["doc", "family", "shingles"])

    # Families grow with the documents, so they are never broadcast, however few there are.
    texts = docs.select(F.col(key).cast("long").alias("doc"), "text").join(
        families.hint("shuffle_hash"), "doc")
    full = stored(texts.select("doc", "family", "text").mapInArrow(
        shingles, "doc long, family long, shingles array<long>"), "shingles")
    cells = meeting_cells(full.select("doc", "family").distinct(), "family", "doc").join(
        full.drop("family"), "doc")
    similar = cells.select("family", "low", "high", "doc", "shingles").groupBy(
        "family", "low", "high").applyInArrow(similar_sets(percent), link)
    components = connected_components(similar).withColumnRenamed("item", "doc")

    named = classes.select(*sets, "doc").join(components, "doc", "left").select(
        *sets, F.coalesce("component", "doc").alias("component"))
    return sketches.drop("signature").join(named, sets, "left").select(
        key, "n_shingles",
        F.when(F.col(key).isNotNull(), F.coalesce("component", F.col(key))).alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
