"""Packing of tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm.arrays import blocks
from tradelake.llm.bpe import shared_encoder

CAPACITY = 4096
POOL_TOKENS = 4 << 20  # documents packed together: 16 MB of ids a task


def assign(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that pack all documents.

    A document's cost is ``linear * n + quadratic * n**2``. Whole sequences are cut from
    long documents; the rest goes, in descending order, to the lowest-cost sequence with
    room for it. A rest that fits nowhere is cut over the lowest-cost sequences with any
    room, so at most one sequence's worth of padding remains in all.
    """
    pieces = []
    full = lengths // capacity
    sequence = 0
    for doc in np.flatnonzero(full):
        for i in range(full[doc]):
            pieces.append((doc, i * capacity, capacity, sequence, 0))
            sequence += 1
    rest = lengths - full * capacity
    count = -(-int(rest.sum()) // capacity)
    cost, room = np.zeros(count), np.full(count, capacity)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc] * capacity), int(rest[doc])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            size = min(left, int(room[at]))
            pieces.append((doc, start, size, sequence + at, capacity - int(room[at])))
            cost[at] += linear * size + quadratic * size * size
            room[at] -= size
            start, left = start + size, left - size
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY,
         linear: float = 1.0, quadratic: float = 1 / 4096, key: str = "doc_id") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``key``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Tasks pack pools of about four million tokens on their own,
    without a shuffle; a sequence's rows come from one task. A null or empty text is the end
    id alone; repeated rows and null keys are packed like others; other columns are ignored.
    """
    ending = np.array([end_id], "<i4").tobytes()

    def packed(keys: list[pa.Array], ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        rows = assign(lengths, capacity, linear, quadratic)
        doc, start, size, sequence, offset = rows.T
        parts = [ids[d][4 * a: 4 * (a + n)] for d, a, n in zip(doc, start, size)]
        batch = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(keys).take(pa.array(doc)), pa.array(start), pa.array(size),
             pa.array(parts, pa.binary()), pa.array(lengths[doc]), pa.array(first + sequence),
             pa.array(offset)], names=schema.names)
        return batch, first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        encoder = shared_encoder(tokenizer_path)
        keys, ids, tokens = [], [], 0
        for block in blocks(batches, "text"):
            coded = [x + ending for x in encoder.encode(block.column("text"))]
            keys.append(block.column(key))
            ids += coded
            tokens += sum(map(len, coded)) // 4
            if tokens >= POOL_TOKENS:
                batch, first = packed(keys, ids, first)
                yield batch
                keys, ids, tokens = [], [], 0
        if ids:
            yield packed(keys, ids, first)[0]

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    return docs.select(key, "text").mapInArrow(run, schema)
