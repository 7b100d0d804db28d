"""Positions within very large ordered groups, without one task per group.

A window partitioned by a whole document would send that document to one task.
Here the order key ends in a numeric position (an element index), so the group
is cut into fixed-size blocks of that position: each block is ranked on its own
(bounded work per task) and block offsets come from a running sum over one small
row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def blocked_dense_rank(df: DataFrame, group: list[str], coarse: list[str], fine: str,
                       out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add `out`: the 1-based dense rank of (coarse..., fine) within `group`.

    Rows equal in group, coarse and fine share a position (copies of one
    element), and positions have no gaps. `fine` must be a non-null integer.
    """
    blk = "_blk"
    keyed = df.withColumn(blk, F.floor(F.col(fine) / F.lit(block_size)))
    in_block = Window.partitionBy(*group, *coarse, blk).orderBy(fine)
    ranked = keyed.withColumn("_r", F.dense_rank().over(in_block))
    blocks = ranked.groupBy(*group, *coarse, blk).agg(F.max("_r").alias("_n"))
    before = (Window.partitionBy(*group).orderBy(*coarse, blk)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(*group, *coarse, blk,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranked.join(offsets, [*group, *coarse, blk], "inner")
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("long"))
            .drop(blk, "_r", "_off"))


def positions_of(chosen: DataFrame, rows: DataFrame, group: list[str], coarse: dict[str, Column], fine: str,
                 out: str) -> DataFrame:
    """Add `out` to a few chosen rows: their 1-based dense rank of (coarse..., fine) in all rows.

    The same positions as :func:`blocked_dense_rank`, for rows among `rows`, without sorting or
    sending the others: a block of 32,768 values of `fine` becomes a bitmap of the values there
    are, built before the shuffle. A position is the number of values in the blocks before, plus
    the bits up to the row's own.
    """
    place = F.col(fine).cast("long") + 1
    keys = {**coarse, "_block": F.bitmap_bucket_number(place)}
    by = [*group, *keys]
    blocks = rows.withColumns(keys).groupBy(*by).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    before = Window.partitionBy(*group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_count", F.bitmap_count("_bits"))
    # The running count needs one small row a block, without its bitmap.
    counts = blocks.select(*by, F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    bit = F.bitmap_bit_position(place).cast("int")
    whole_bytes = F.substring(F.col("_bits"), F.lit(1), F.floor(bit / 8).cast("int"))
    last_byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    own = F.bitmap_count(whole_bytes) + F.bit_count(last_byte.bitwiseAND(
        F.expr("shiftleft(2, pmod(_bit, 8)) - 1")))
    return (chosen.withColumns(keys).withColumn("_bit", bit).join(blocks.drop("_count"), by).join(counts, by)
            .withColumn(out, (F.col("_before") + own).cast("long"))
            .drop("_block", "_bit", "_bits", "_before", *coarse))
