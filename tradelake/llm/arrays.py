"""Vectorised helpers over Arrow text columns: byte views, words and 64-bit hashes.

Everything works on blocks of a bounded number of bytes, so the memory of a task does
not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

# Byte classes: 0 white space, 1 letters, digits and all bytes of non-ASCII characters,
# 2 other printable or control characters.
_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BYTE_CLASS = np.where(IS_SPACE, 0, np.where(_ALNUM, 1, 2)).astype(np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a block's ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            base = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(low, high - low)
            low = high


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 row bounds in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]: bounds[-1]]
    return data, bounds - bounds[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))  # a new array, which the next steps change in place
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers much faster than the hashing of np.unique."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, for exponents below n."""
    if len(_POWERS[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors)
    return _POWERS


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of byte times power, from which the hash of any span follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = sums[1:]  # in place, as texts are long
    terms[:] = data
    terms += np.uint64(1)
    terms *= _powers(len(data))[0][: len(data)]
    return np.cumsum(sums, out=sums)


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A hash of each span of bytes that depends on its content only.

    Slices in place of arrays name evenly moving spans without looking each one up.
    """
    spans = sums[ends] - sums[starts]
    spans *= _powers(len(sums))[1][:len(sums)][starts]
    return mix(spans)


def window_hashes(data: np.ndarray, length: int, block: int = 1 << 16) -> np.ndarray:
    """The hash, as of :func:`span_hashes`, of the ``length`` bytes from each position on.

    A short block at a time stays in the processor's cache and needs no other long arrays.
    """
    hashes = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for low in range(0, len(hashes), block):
        sums = prefix_sums(data[low: low + block + length - 1])
        hashes[low: low + block] = span_hashes(sums, slice(None, -length), slice(length, None))
    return hashes


def runs(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of one non-zero class inside each row.

    Returns the starts and ends of the runs and the n + 1 bounds of the rows' runs.
    """
    change = np.ones(len(classes) + 1, bool)
    change[1:-1] = classes[1:] != classes[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    keep = classes[starts] != 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, bounds)
