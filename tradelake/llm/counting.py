"""Token counts that follow edits: only the touched part of a document is encoded again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm.arrays import blocks
from tradelake.llm.bpe import shared_encoder

LEAF_CHARS = 512


def cut(text: str) -> list[str]:
    """Segments of about ``LEAF_CHARS`` characters; all but the last end in white space."""
    parts, start = [], 0
    while len(text) - start > LEAF_CHARS:
        end = start + LEAF_CHARS
        while end < len(text) and not text[end - 1].isspace():
            end += 1
        parts.append(text[start:end])
        start = end
    return [*parts, text[start:]]


class SegmentTree:
    """Characters and tokens of a document's segments, with their sums in a binary tree.

    No token reaches over white space, so segments are encoded on their own. Edits leave the
    segments they touch ``stale``, without tokens, until ``recount`` encodes them. ``encoded``
    counts the characters that were encoded since the tree was built.
    """

    def __init__(self, text: str, count, tokens: list[int] | None = None):
        self.encoded, self.stale = 0, set()
        parts = cut(text)
        self._build(parts, tokens if tokens and len(tokens) == len(parts) else count(parts))

    def _build(self, parts: list[str], tokens: list[int]) -> None:
        self.parts = parts
        self.first = 1 << (len(parts) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.first)
        for i, (part, n) in enumerate(zip(parts, tokens)):
            self.sums[self.first + i] = (len(part), n)
        for i in range(self.first - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, node: int) -> None:
        (a, m), (b, n) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = (a + b, m + n)

    def _change(self, leaves: dict[int, tuple[int, int]]) -> None:
        """Set some leaves' sums and update those above them."""
        for leaf, sums in leaves.items():
            self.sums[self.first + leaf] = sums
        changed = {self.first + leaf for leaf in leaves}
        while changed := {node // 2 for node in changed if node > 1}:
            for node in changed:
                self._add_up(node)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf_tokens(self) -> list[int]:
        return [n for _, n in self.sums[self.first: self.first + len(self.parts)]]

    def text(self) -> str:
        return "".join(self.parts)

    def _find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character position, and the position in it."""
        node = 1
        while node < self.first:
            node *= 2
            if position >= self.sums[node][0] and self.sums[node + 1][0]:
                position -= self.sums[node][0]
                node += 1
        return node - self.first, position

    def edit(self, start: int, stop: int, text: str) -> None:
        """Replace the characters from start to stop; positions outside the text are clamped."""
        length = self.sums[1][0]
        start = min(max(start, 0), length)
        stop = min(max(stop, start), length)
        low, before = self._find(start)
        high, after = self._find(stop)
        merged = self.parts[low][:before] + text + self.parts[high][after:]
        # If the white space before the next segment is gone, its first word joins this one.
        while high + 1 < len(self.parts) and merged and not merged[-1].isspace():
            high += 1
            merged += self.parts[high]
        # A segment that does not end in white space before this one does not occur.
        if len(merged) > 4 * LEAF_CHARS:
            known = self.leaf_tokens()
            new = cut(merged)
            moved = len(new) - (high - low + 1)
            self.stale = {i if i < low else i + moved for i in self.stale if not low <= i <= high}
            self.stale |= set(range(low, low + len(new)))
            self._build([*self.parts[:low], *new, *self.parts[high + 1:]],
                        [*known[:low], *[0] * len(new), *known[high + 1:]])
            return
        touched = range(low, high + 1)
        self.parts[low: high + 1] = [merged, *[""] * (high - low)]
        self._change({i: (len(self.parts[i]), 0) for i in touched})
        self.stale = self.stale - set(touched) | {low}


def recount(trees: list[SegmentTree], count) -> None:
    """Encode the stale segments of all trees in one go and update the sums above them."""
    stale = [sorted(tree.stale) for tree in trees]
    tokens = iter(count([tree.parts[i] for tree, leaves in zip(trees, stale) for i in leaves]))
    for tree, leaves in zip(trees, stale):
        tree.encoded += sum(len(tree.parts[i]) for i in leaves)
        tree._change({i: (len(tree.parts[i]), next(tokens)) for i in leaves})
        tree.stale = set()


def count_edited(revisions: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """Token counts of documents before and after their edits.

    ``revisions`` has ``key``, ``text`` and ``edits``, an array of (start, stop, text) in code
    points that apply one after another. It may have ``segment_tokens`` from an earlier run on
    this text, which then is not counted again. Returns ``key``, ``tokens_before``,
    ``tokens_after``, ``encoded_chars`` (encoded because of the edits), the edited ``text`` and
    its ``segment_tokens``. Null text is empty; null edits and null edit texts change or insert
    nothing; repeated rows and null keys are kept; other columns are ignored.
    """
    known = "segment_tokens" in revisions.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)

        def count(parts: list[str]) -> list[int]:
            return [len(ids) // 4 for ids in encoder.encode(parts)]

        for block in blocks(batches, "text"):
            texts = [t or "" for t in block.column("text").to_pylist()]
            if known:
                leaves = block.column("segment_tokens").to_pylist()
            else:  # count the segments of all documents of the block together
                parts = [cut(t) for t in texts]
                counts = iter(count([p for doc in parts for p in doc]))
                leaves = [[next(counts) for _ in doc] for doc in parts]
            trees = [SegmentTree(text, count, tokens) for text, tokens in zip(texts, leaves)]
            before = [tree.tokens for tree in trees]
            for tree, edits in zip(trees, block.column("edits").to_pylist()):
                for e in edits or []:
                    if e and e["start"] is not None and e["stop"] is not None:
                        tree.edit(e["start"], e["stop"], e["text"] or "")
            recount(trees, count)
            after = [tree.text() for tree in trees]
            rows = [(n, tree.tokens, tree.encoded, text, tree.leaf_tokens() if tree.parts == cut(text) else None)
                    for n, tree, text in zip(before, trees, after)]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [block.column(key), *(pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()))))],
                names=schema.names)

    schema = T.StructType([
        T.StructField(key, revisions.schema[key].dataType), T.StructField("tokens_before", T.LongType()),
        T.StructField("tokens_after", T.LongType()), T.StructField("encoded_chars", T.LongType()),
        T.StructField("text", T.StringType()), T.StructField("segment_tokens", T.ArrayType(T.IntegerType()))])
    columns = [key, "text", "edits", *(["segment_tokens"] if known else [])]
    return revisions.select(*columns).mapInArrow(run, schema)
