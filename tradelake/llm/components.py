"""Linking of items in groups of any size, and connected components of the links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import stored

CELL_ITEMS = 2000


def meeting_cells(members: DataFrame, group: str, item: str, limit: int = CELL_ITEMS) -> DataFrame:
    """Spread groups over cells so that any two items of a group meet in one of them.

    A group of up to ``limit`` items is one cell. A larger one is cut into parts, and each
    pair of parts is a cell, so no task holds more than about twice ``limit`` items. Adds
    ``part`` (the item's own) and ``low``, ``high`` (the parts of the cell).
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").select(
        group, F.ceil(F.col("_n") / limit).cast("int").alias("_parts"))
    return (members.join(sizes, group)
            .withColumn("part", F.pmod(F.xxhash64(item), "_parts").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")})
            .drop("_other", "_parts"))


def local_components(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first item of each item's component; only items not yet connected are compared.

    ``linked(i, rows)`` tells which of ``rows`` have a link to item ``i``.
    """
    labels = np.arange(count)
    for i in range(count - 1):
        rows = i + 1 + np.flatnonzero(labels[i + 1:] != labels[i])
        if len(rows):
            hits = rows[linked(i, rows)]
            if len(hits):
                joined = np.unique(np.append(labels[hits], labels[i]))
                labels[np.isin(labels, joined)] = joined[0]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row per linked item: (item, component), its smallest item.

    Each round points the neighbours of an item to its smallest one and then each item to
    its neighbour's smallest one; the number of rounds grows with the logarithm of the
    longest path. Rounds are written to the shared folder, and only a checksum is collected.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        near = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least).where("a <> b").distinct()
        up = near.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "via")
        far = near.join(up, F.col("b") == F.col("via"), "left").select(
            "a", F.coalesce("root", "b").alias("b")).distinct()
        links = stored(far, "links")
