"""Removal of byte strings that repeat an earlier document.

Documents are dealt to shards of a few megabytes. A string of ``LENGTH`` bytes is named by the
smallest hash of the ``SEED``-byte strings in it, so equal strings have equal names wherever
they are. Only text whose names occur more than once is sorted: each shard builds a suffix
array (prefix doubling that re-sorts unresolved groups only) and common prefixes, which show
its own repeats. What is left is merged between shards by binary search in sorted keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.arrays import distinct, ranges, text_bytes, window_hashes

LENGTH = 50
SEED = 20
SHARD_BYTES = 2 << 20  # a task needs about 80 times as much memory
STRIDE = 16
MERGED_STRINGS, COMPARED_STRINGS = 1 << 20, 1 << 16  # sorted, and compared, at a time


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text in the order of at least ``depth`` bytes that follow them.

    The first sort takes eight bytes at once. Then the sorted length doubles: groups of
    equal prefixes are sorted by the group of the position that many bytes further on.
    Also returns where in the order a new prefix begins.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys <<= np.uint64(8)
        keys |= padded[i: n + i]
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    new = np.ones(n, bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    del keys
    rows, done = np.arange(n, dtype=np.int32), 8
    group = np.maximum.accumulate(np.where(new, rows, np.int32(0)))
    rank = np.full(n + depth * 2, -1, np.int32)
    rank[order] = group
    while done < depth and len(rows):
        rows = rows[~(new[rows] & np.append(new[rows[1:]], True))]
        if not len(rows):
            break
        suffixes = order[rows]
        keys = group[rows].astype(np.int64)
        keys *= n + 1
        keys += rank[suffixes + done] + 1
        resort = np.argsort(keys)
        order[rows] = suffixes[resort]
        keys = keys[resort]
        del suffixes, resort
        new[rows] = np.append(True, keys[1:] != keys[:-1])
        del keys
        group[rows] = np.maximum.accumulate(np.where(new[rows], rows, np.int32(0)))
        rank[order[rows]] = group[rows]
        done *= 2
    return order, new


def common_prefixes(text: np.ndarray, order: np.ndarray, new: np.ndarray, depth: int) -> np.ndarray:
    """The length, up to ``depth``, that each position shares with the one sorted before it.

    A position shares at most one byte less than the position before it in the text did, so
    lengths carry on along the text; ``STRIDE`` interleaved walks do this for whole arrays.
    Positions the sort left equal share ``depth`` bytes, and nothing carries on from them.
    """
    n = len(text)
    padded = np.concatenate([text.astype(np.int16), np.full(depth + 1, -1, np.int16)])
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    equal = np.empty(n, bool)
    equal[order] = ~new
    shared = np.where(equal, np.int16(depth), np.int16(0))
    carried = np.zeros(n + 1, np.int16)
    for walk in range(STRIDE):
        at = np.arange(walk, n, STRIDE)
        at = at[~equal[at] & (before[at] >= 0)]
        length = np.maximum(carried[at - 1] - 1, 0).astype(np.int64) if walk else np.zeros(len(at), np.int64)
        live = np.arange(len(at))
        while len(live):
            a, b, have = at[live], before[at[live]], length[live]
            live = live[(have < depth) & (padded[a + have] == padded[b + have])]
            length[live] += 1
        shared[at] = carried[at] = length
    return shared


def names(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of every ``LENGTH``-byte string that lies inside a document."""
    sizes = np.diff(bounds)
    starts = ranges(bounds[:-1], np.maximum(sizes - LENGTH + 1, 0))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    least = window_hashes(data, SEED)
    width, want = 1, LENGTH - SEED + 1
    while width < want:  # the smallest of ever more neighbouring hashes
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:], out=least[:-step])
        width += step
    return starts, least[starts]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


class Shard:
    """The documents of one shard, in the order of their keys and texts; null keys come last.

    Rows equal in both have the same bytes, so a position in ``data`` means the same document
    whenever the shard is read.
    """

    def __init__(self, table: pa.Table, key: str):
        table = table.sort_by([(key, "ascending"), ("text", "ascending")])
        self.table, self.number = table, table["shard"][0].as_py()
        self.data, self.bounds = text_bytes(table["text"].combine_chunks())
        keys = table[key].combine_chunks()
        self.order = np.where(keys.is_null().to_numpy(zero_copy_only=False), np.iinfo(np.int64).max,
                              keys.fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)


def blobs(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def shard_names(key: str, bits: int):
    """Each shard's distinct names, by bucket: (bucket, shard, 32 bits of each name)."""

    def run(table: pa.Table) -> pa.Table:
        shard = Shard(table, key)
        name = names(shard.data, shard.bounds)[1]
        found = distinct(name[changes(name)])
        bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(changes(bucket)) if len(found) else np.zeros(0, np.int64)
        short = (found >> np.uint64(32 - bits)).astype(np.uint32)
        return pa.table({"bucket": bucket[cuts], "shard": np.full(len(cuts), shard.number, np.int64),
                         "names": blobs(np.split(short, cuts[1:]) if len(cuts) else [])})

    return run


def shared_names(table: pa.Table) -> pa.Table:
    """Of each shard's names in a bucket, those that another shard has too."""
    lists = [distinct(np.frombuffer(x, np.uint32)) for x in table["names"].to_pylist()]
    every = np.sort(np.concatenate(lists))
    twice = distinct(every[1:][every[1:] == every[:-1]])
    kept = [x[np.isin(x, twice, assume_unique=True)] for x in lists]
    return pa.table({"bucket": table["bucket"], "shard": table["shard"], "names": blobs(kept)})


def shard_repeats(key: str, bits: int):
    """Find the repeats inside a shard, and cut out what other shards may have earlier.

    Returns rows (bucket, shard, docs, starts, sizes, text). Rows without text are repeats
    already found: ``sizes`` bytes from ``starts`` on, counted in the whole shard. In the
    others each piece of text is a run of strings with one name, and ``docs`` has its key.
    """

    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        columns = ("bucket", "shard", "docs", "starts", "sizes", "text")
        if not len(texts):
            return pa.table([pa.array([], t) for t in PIECES.types], names=columns)
        shard = Shard(texts, key)
        starts, name = names(shard.data, shard.bounds)
        short = [(np.frombuffer(x, np.uint32).astype(np.uint64) << np.uint64(32 - bits))
                 | (np.uint64(b) << np.uint64(64 - bits))
                 for b, x in zip(shared["bucket"].to_pylist(), shared["names"].to_pylist())]
        heads = np.flatnonzero(changes(name, starts - np.arange(len(starts)))) if len(name) else starts
        value, times = np.unique(name[heads], return_counts=True)
        outside = np.isin(name[heads] >> np.uint64(32 - bits), np.concatenate(short) >> np.uint64(32 - bits)) \
            if short else np.zeros(len(heads), bool)
        lengths = np.diff(np.append(heads, len(name)))
        elsewhere = np.repeat(outside, lengths)
        wanted = np.repeat(outside | np.isin(name[heads], value[times > 1]), lengths)
        starts, name, elsewhere = starts[wanted], name[wanted], elsewhere[wanted]
        doc = (np.searchsorted(shard.bounds, starts, "right") - 1).astype(np.int32)
        del wanted, outside
        covered = np.zeros(len(starts), bool)
        if len(starts):
            # Copy the wanted stretches together, each a document's run of strings.
            new = np.flatnonzero(changes(starts - np.arange(len(starts))))
            lengths = np.diff(np.append(new, len(starts))) + LENGTH - 1
            text = shard.data[ranges(starts[new], lengths)]
            order, new_prefix = suffix_array(text, LENGTH)
            new_string = common_prefixes(text, order, new_prefix, LENGTH)[order] < LENGTH
            row = np.full(len(text), -1, np.int32)
            row[ranges(np.cumsum(lengths) - lengths, lengths - LENGTH + 1)] = np.arange(len(starts), dtype=np.int32)
            ordered = row[order]
            del text, order, new_prefix, row
            inside = ordered >= 0
            same = np.cumsum(new_string, dtype=np.int32)[inside]
            ordered = ordered[inside]
            first = np.full(int(same[-1]) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, same, shard.order[doc[ordered]])
            covered[ordered] = shard.order[doc[ordered]] > first[same]
        rows = [np.flatnonzero(covered), np.flatnonzero(~covered & elsewhere)]
        out = {c: [] for c in columns}
        for kind, at in enumerate(rows):
            if not len(at):
                continue
            new = np.flatnonzero(changes(starts[at] - np.arange(len(at)), *([name[at]] if kind else [])))
            sizes = np.diff(np.append(new, len(at))) + LENGTH - 1
            begin = at[new]
            bucket = (name[begin] >> np.uint64(64 - bits)).astype(np.int64) if kind \
                else np.full(len(begin), shard.number % (1 << bits), np.int64)
            by = np.argsort(bucket, kind="stable")
            begin, sizes, bucket = begin[by], sizes[by], bucket[by]
            cuts = np.flatnonzero(changes(bucket))
            for low, high in zip(cuts, np.append(cuts[1:], len(begin))):
                own = begin[low:high]
                out["bucket"].append(int(bucket[low]))
                out["shard"].append(shard.number)
                out["docs"].append(shard.order[doc[own]].tobytes() if kind else b"")
                out["starts"].append(starts[own].tobytes())
                out["sizes"].append(sizes[low:high].tobytes())
                out["text"].append(shard.data[ranges(starts[own], sizes[low:high])].tobytes() if kind else b"")
        return pa.table([pa.array(out[c], t) for c, t in zip(columns, PIECES.types)], names=columns)

    return run


PIECES = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("docs", pa.binary()),
                    ("starts", pa.binary()), ("sizes", pa.binary()), ("text", pa.binary())])


def merged_repeats(table: pa.Table) -> pa.Table:
    """Look every string up in the sorted strings of all shards: earlier documents' win.

    Strings are sorted by a hash, a part of all hash values at a time, and those that an earlier
    document seems to have are compared byte by byte.
    """
    rows = table.select(["shard", "docs", "starts", "sizes"]).to_pylist()
    data, bounds = text_bytes(table["text"].combine_chunks())
    pieces = np.flatnonzero(np.diff(bounds))
    if not len(pieces):
        return table.select(["shard", "starts", "sizes"])
    # All runs of strings, each with its document; what a string needs besides its hash follows from its run.
    sizes = np.concatenate([np.frombuffer(rows[r]["sizes"], np.int64) for r in pieces])
    owners = np.concatenate([np.frombuffer(rows[r]["docs"], np.int64) for r in pieces])
    begins = np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes - LENGTH + 1)
    edges = np.append(0, ends)[np.append(0, np.cumsum([len(rows[r]["sizes"]) // 8 for r in pieces]))]
    parts = int(ends[-1]) // MERGED_STRINGS + 1
    keys, part_of = np.empty(ends[-1], np.uint64), np.empty(ends[-1], np.uint16)
    for r, low, high in zip(pieces, edges, edges[1:]):
        own = np.frombuffer(rows[r]["sizes"], np.int64)
        keys[low:high] = window_hashes(data[bounds[r]: bounds[r + 1]], LENGTH)[
            ranges(np.cumsum(own) - own, own - LENGTH + 1)]
        part_of[low:high] = keys[low:high] % np.uint64(parts)
    covered = np.zeros(len(keys), bool)
    for part in range(parts):
        own = np.flatnonzero(part_of == part)
        run = np.searchsorted(ends, own, "right")
        owner, place = owners[run], begins[run] + own - (ends[run] - sizes[run] + LENGTH - 1)
        order = np.lexsort((owner, keys[own]))
        new = changes(keys[own[order]]) if len(own) else np.zeros(0, bool)
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]
        later = owner[first] < owner[order]
        first, order = first[later], order[later]
        for low in range(0, len(order), COMPARED_STRINGS):
            one, other = (place[x[low: low + COMPARED_STRINGS], None] + np.arange(LENGTH) for x in (first, order))
            covered[own[order[low: low + COMPARED_STRINGS]]] = (data[one] == data[other]).all(axis=1)
    del keys, part_of
    out = [r for r, text in zip(rows, np.diff(bounds)) if not text]
    for r, low, high in zip(pieces, edges, edges[1:]):
        hit = np.flatnonzero(covered[low:high])
        if len(hit):
            sizes = np.frombuffer(rows[r]["sizes"], np.int64)
            start = ranges(np.frombuffer(rows[r]["starts"], np.int64), sizes - LENGTH + 1)[hit]
            new = np.flatnonzero(changes(start - np.arange(len(hit))))
            out.append({"shard": rows[r]["shard"], "starts": start[new].tobytes(),
                        "sizes": (np.diff(np.append(new, len(hit))) + LENGTH - 1).tobytes()})
    return pa.table({"shard": pa.array([r["shard"] for r in out], pa.int64()),
                     **{c: pa.array([r[c] for r in out], pa.binary()) for c in ("starts", "sizes")}})


def remaining(key: str, characters: bool):
    """Take the found bytes out of a shard's documents, or all characters with such bytes."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table([pa.array([], t) for t in (texts.schema.field(key).type, pa.int64(),
                             pa.int64(), pa.int64(), pa.binary(), texts.schema.field("rest").type)],
                            names=[key, "n_bytes", "n_removed", "n_spans", "kept", "rest"])
        shard = Shard(texts, key)
        edges = np.zeros(len(shard.data) + 1, np.int64)
        for r in found.to_pylist():
            starts, sizes = (np.frombuffer(r[c], np.int64) for c in ("starts", "sizes"))
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + sizes, -1)
        gone = np.cumsum(edges[:-1]) > 0
        if characters and len(gone):
            first = (shard.data & 0xC0) != 0x80
            first[shard.bounds[:-1][np.diff(shard.bounds) > 0]] = True
            first = np.flatnonzero(first)
            gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(gone))))
        count = np.concatenate([[0], np.cumsum(gone)])
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        inner = shard.bounds[:-1][np.diff(shard.bounds) > 0]
        head[inner] = gone[inner]
        spans = np.concatenate([[0], np.cumsum(head)])
        low, high = shard.bounds[:-1], shard.bounds[1:]
        kept = [shard.data[a:b][~gone[a:b]].tobytes() for a, b in zip(low, high)]
        return pa.table({key: shard.table[key], "n_bytes": high - low, "n_removed": count[high] - count[low],
                         "n_spans": spans[high] - spans[low], "kept": pa.array(kept, pa.binary()),
                         "rest": shard.table["rest"]})

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", characters: bool = False) -> DataFrame:
    """Remove each byte covered by a 50-byte string that a document with a smaller key has.

    Texts are whole, as UTF-8; strings are judged on the input and never cross documents.
    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``
    (the remaining bytes) and ``rest`` (a struct of all other columns). Null text is empty. A
    null key counts as the largest. Rows with the same key, or with none, do not remove each
    other's text. The key is a whole number. ``docs`` is read several times and must have the
    same rows each time. With ``characters``, one that loses a byte is removed whole.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (key, "text")]
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // SHARD_BYTES))
    bits = min(24, max(3, int(count - 1).bit_length()))
    shards = docs.select(F.col(key).cast("long").alias(key), "text", F.struct(F.lit(0).alias("_"), *others).alias("rest"),
                         F.pmod(F.xxhash64(key, "text"), F.lit(count)).alias("shard")).repartition(count, "shard")
    by_shard = shards.groupBy("shard")
    listed = by_shard.applyInArrow(shard_names(key, bits), "bucket long, shard long, names binary")
    shared = listed.groupBy("bucket").applyInArrow(shared_names, "bucket long, shard long, names binary")
    pieces = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(
        shard_repeats(key, bits),
        "bucket long, shard long, docs binary, starts binary, sizes binary, text binary")
    repeats = pieces.groupBy("bucket").applyInArrow(
        merged_repeats, "shard long, starts binary, sizes binary")
    schema = T.StructType([
        T.StructField(key, T.LongType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
        T.StructField("kept", T.BinaryType()), T.StructField("rest", shards.schema["rest"].dataType)])
    return by_shard.cogroup(repeats.groupBy("shard")).applyInArrow(remaining(key, characters), schema)
