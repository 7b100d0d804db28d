"""A text-quality classifier on hashed word n-grams, trained by follow the regularised leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.arrays import BYTE_CLASS, blocks, mix, prefix_sums, runs, span_hashes, text_bytes

SLOTS = 1 << 18
SAMPLE_ROWS = 20_000
THRESHOLD = 0.7
BIAS, REPEAT = 0, 1  # slots of the constant feature and of a word that follows itself

ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.001, 0.01


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's one- and two-word features, row by row, and the n + 1 row bounds.

    A word is a run of letters and digits, or of other characters. Its case counts.
    """
    data, bounds = text_bytes(column)
    starts, ends, rows = runs(BYTE_CLASS[data], bounds)
    words = span_hashes(prefix_sums(data), starts, ends)
    slots = np.empty((len(words), 2), np.int64)
    slots[:, 0] = words % np.uint64(SLOTS - 2) + np.uint64(2)
    before = np.roll(words, 1)
    letters = BYTE_CLASS[data[starts]] == 1 if len(starts) else np.zeros(0, bool)
    slots[:, 1] = np.where((before == words) & letters, REPEAT,
                           mix(before * np.uint64(31) + words) % np.uint64(SLOTS - 2) + np.uint64(2))
    heads = rows[:-1][np.diff(rows) > 0]
    slots[heads, 1] = BIAS
    return slots.reshape(-1), 2 * rows


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


class Leader:
    """Logistic regression whose weights follow the regularised leader of all updates."""

    def __init__(self) -> None:
        self.gradients, self.squares = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.gradients[at]
        rate = (BETA + np.sqrt(self.squares[at])) / ALPHA + L2
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / rate, 0.0)

    def update(self, slots: np.ndarray, label: int) -> None:
        at, counts = np.unique(slots, return_counts=True)
        values = np.append(counts / np.sqrt(len(slots)) if len(slots) else [], 1.0)
        at = np.append(at, BIAS) if not len(at) or at[0] != BIAS else np.append(at[1:], BIAS)
        values = values[-len(at):]
        weights = self.weights(at)
        gradient = (probability(weights @ values) - label) * values
        squares = self.squares[at]
        self.gradients[at] += gradient - (np.sqrt(squares + gradient ** 2) - np.sqrt(squares)) / ALPHA * weights
        self.squares[at] += gradient ** 2


def score(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of good quality: a sparse dot product for each text.

    Each text is added up on its own, so its score does not depend on the texts around it.
    """
    slots, rows = features(column)
    values = weights[slots]
    values[slots == BIAS] = 0
    sums, lengths = np.zeros(len(column)), np.diff(rows)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(values, rows[:-1][lengths > 0])
    return probability(weights[BIAS] + sums / np.sqrt(np.maximum(lengths, 1)))


def held_out(key: str) -> Column:
    """The fixed quarter of all keys whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> np.ndarray:
    """Learn from a bounded sample of the labelled texts outside the held-out quarter.

    The sample is the ``SAMPLE_ROWS`` labelled keys with the smallest hashes (all, if fewer),
    so a task can read it once in that order. Rows without a label or key are ignored. Without
    labelled documents all weights are 0, and every text then scores one half.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull() & ~held_out(key))
              .select(key, "quality").withColumn("_order", F.xxhash64(key))
              .orderBy("_order", key).limit(SAMPLE_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Leader()
        for block in blocks(batches, "text"):
            slots, rows = features(block.column("text"))
            for low, high, label in zip(rows[:-1], rows[1:], block.column("quality").to_pylist()):
                model.update(slots[low:high], label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().tobytes()], pa.binary())], names=["w"])

    # The sample is at most SAMPLE_ROWS short rows, so it may be sent to every task.
    rows = docs.select(key, "text").join(F.broadcast(sample), key).select("_order", "text", "quality")
    weights = rows.repartition(1).sortWithinPartitions("_order", "text").mapInArrow(run, "w binary").first()
    return np.frombuffer(weights[0]) if weights else np.zeros(SLOTS)


def classify(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) to every document.

    Whole texts are scored, and nothing but the text. Null and empty texts get the score of
    a text without words. All rows and columns stay; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rest = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            scores = pa.array(score(block.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([*block.columns, scores], names=[*block.schema.names, "score"])

    schema = T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType())])
    return rest.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
