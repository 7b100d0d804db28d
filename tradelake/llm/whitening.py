"""Whitening of vectors with exact covariances counted from bit planes.

Components become whole numbers. A block of rows is stored by bits: for every dimension, each
binary digit of all rows is packed into words. The sum of products of two dimensions is then the
number of common bits of their planes, weighted by the digits' values, so sums over any number
of rows are exact and do not depend on how the rows are spread. They are centred as whole
numbers before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.arrays import ranges
from tradelake.session import stored

STEPS = 64  # whole numbers per unit
ORIGIN = 1_000_000
LARGEST = 1 << 40  # components beyond this are no numbers that a long could carry on with
COMPONENTS = 16
BLOCK_ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``count`` distinct vectors, their ``sums`` by dimension and the components.

    ``axes`` has one column per component: the unit eigenvector over the root of its eigenvalue.
    ``explained`` is each eigenvalue's share of the variance. ``error`` is the largest difference
    between the covariance of the whitened vectors and the identity.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    error: float


def whole_numbers(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, x): vectors as whole numbers, without those that hold anything but finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)) & ~F.isnan(c))
    return vectors.where(finite & (F.size(vector) > 0)).select(
        F.col(key), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("x"))


def products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns, counted from the columns' bit planes."""
    least = rows.min(axis=0)
    least[least == rows.max(axis=0)] -= 1  # every column has a bit
    shifted = rows - least
    digits = np.array([int(top).bit_length() for top in shifted.max(axis=0)])
    column, digit = np.repeat(np.arange(len(digits)), digits), ranges(np.zeros(len(digits), np.int64), digits)
    planes = np.zeros((len(column), -(-len(rows) // 64) * 8), np.uint8)
    for low in range(0, len(column), 64):
        part = slice(low, low + 64)
        planes[part, :-(-len(rows) // 8)] = np.packbits((shifted.T[column[part]] >> digit[part, None]) & 1, axis=1)
    words = planes.view(np.uint64)
    common = np.empty((len(words), len(words)), np.int64)
    for i, plane in enumerate(words):
        common[i, i:] = common[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    exact = np.int64 if 2 * digits.max() + len(rows).bit_length() < 63 else object
    value = np.array([1 << int(d) for d in digit], exact)
    heads = np.cumsum(digits) - digits
    sums = np.add.reduceat(common * value, heads, axis=1)
    sums = np.add.reduceat(sums * value[:, None], heads, axis=0).astype(object)
    # Undo the shift: the sum of (y + a) * (z + b).
    total = np.array([int(t) for t in shifted.sum(axis=0, dtype=object if exact is object else np.int64)], object)
    least = least.astype(object)
    return sums + np.outer(least, total) + np.outer(total, least) + len(rows) * np.outer(least, least)


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of products; column 0 is one in every row, so its sums are the columns' own."""
    every = 0
    for batch in batches:
        rows = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) - ORIGIN
        rows = np.concatenate([np.ones((len(rows), 1), np.int64), rows], axis=1)
        for low in range(0, len(rows), BLOCK_ROWS):
            every = every + products(rows[low: low + BLOCK_ROWS])
    if isinstance(every, np.ndarray):
        i, j = np.triu_indices(len(every))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in every[i, j]])],
                                         names=["i", "j", "value"])


def deviations(rows: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count * x - sums`` as exact whole numbers."""
    fits = count * int(np.abs(rows).max(initial=0)) < 1 << 62
    kind = np.int64 if fits else object
    return rows.astype(kind) * count - np.array(sums, kind)


def fit(numbers: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to each distinct ``x`` of ``whole_numbers`` once.

    Of vectors of several lengths, the most frequent length counts (the longer one of equals).
    Directions without variance have no component, so there are fewer components than asked for
    if the vectors are few or lie in a plane, and none without vectors. Only sums by pairs of
    dimensions reach the driver.
    """
    numbers = stored(numbers.select("x").distinct(), "distinct")
    sizes = numbers.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    width, count = sizes
    numbers = numbers.where(F.size("x") == width)
    parts = numbers.mapInArrow(summed, "i long, j long, value string")
    exact = np.zeros((width + 1, width + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        exact[i, j] = exact[j, i] = int(value)
    own = exact[0, 1:]
    centred = exact[1:, 1:] * count - np.outer(own, own)
    variance = np.array([[v / count ** 2 for v in row] for row in centred])
    values, vectors = np.linalg.eigh(variance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * width * np.finfo(float).eps]
    axes = vectors[:, order] / np.sqrt(values[order])
    sums = [int(s) + count * ORIGIN for s in own]
    fitted = Whitening(count, sums, axes, (values[order] / np.trace(variance)).tolist(), 0.0)
    return Whitening(count, sums, axes, fitted.explained, identity_error(numbers, fitted))


def identity_error(numbers: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((fitted.axes.shape[1],) * 2)
        for batch in batches:
            white = whitened(batch.column("x"), fitted)[1]
            total += white.T @ white
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.reshape(-1))],
                                         names=["i", "j", "value"])

    sums = numbers.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect()
    return max((abs(value / fitted.count - (i == j)) for i, j, value in sums), default=0.0)


def whitened(column: pa.Array, fitted: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Exact differences from the mean, times the count, and the whitened vectors."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    exact = deviations(rows, fitted.count, fitted.sums)
    return exact, (exact / fitted.count).astype(np.float64) @ fitted.axes


def whiten(numbers: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """(key, deviation, whitened) for every row of ``whole_numbers`` with the fitted length.

    ``deviation`` is the exact sum of ``(count * x - sums) ** 2``. Repeated rows and null keys stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, white = whitened(batch.column("x"), fitted)
            fits = int(np.abs(exact).max(initial=0)) ** 2 * exact.shape[1] < 1 << 63
            squares = exact ** 2 if fits else exact.astype(object) ** 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([str(v) for v in squares.sum(axis=1)]),
                 pa.array(list(white), pa.list_(pa.float64()))], names=[key, "deviation", "whitened"])

    schema = T.StructType([numbers.schema[key], T.StructField("deviation", T.StringType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    found = numbers.where(F.size("x") == len(fitted.sums)).mapInArrow(run, schema)
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
