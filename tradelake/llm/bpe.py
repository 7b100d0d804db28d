"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

The encoding of every prefix of a word ends in exactly one token. An automaton that reads
backwards reports all tokens that are suffixes of a prefix; the right one is the token that
stays separate from the last token of the prefix before it. Following these tokens back
from the end of the word gives the same ids as merging pairs by rank, without merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tradelake.llm.arrays import blocks, prefix_sums, ranges, span_hashes, text_bytes

WORD_END = " "  # never part of a pre-token: the byte alphabet has no space
NEVER = 1 << 40  # later than any merge
KNOWN_WORDS = 500_000

# Arrow also splits at these four controls, which the tokenizer keeps inside words.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")


def split_words(texts: pa.Array) -> pa.Array:
    """The parts of each text between white space; no token reaches over white space."""
    if pc.any(pc.match_substring_regex(texts, f"[{_CONTROLS}]")).as_py():
        return pa.array([_WHITE.split(t) for t in texts.to_pylist()], pa.list_(pa.large_string()))
    return pc.utf8_split_whitespace(texts)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairTable:
    """A hash table from pairs of small integers to integers, looked up by whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray, missing: int):
        self.bits = max(10, int(4 * len(values)).bit_length())
        size = 1 << self.bits
        self.keys, self.values, self.missing = np.full(size, -1), np.full(size, missing), missing
        key = left << 32 | right
        slot = self._slot(key)
        while len(key):  # one pair takes a free slot; the others try the next
            free = self.keys[slot] < 0
            self.keys[slot[free]] = key[free]
            won = self.keys[slot] == key
            self.values[slot[won]] = values[won]
            key, values, slot = key[~won], values[~won], (slot[~won] + 1) & (size - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        spread = key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).view(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        slot = self._slot(key)
        there = self.keys[slot]
        out = np.where(there == key, self.values[slot], self.missing)
        rows = np.flatnonzero((there != key) & (there >= 0))
        while len(rows):
            slot[rows] = (slot[rows] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[rows]]
            same = there == key[rows]
            out[rows[same]] = self.values[slot[rows[same]]]
            rows = rows[~same & (there >= 0)]
        return out


class KnownIds:
    """The ids of strings encoded before, in flat arrays, which need far less memory than objects.

    Strings are looked up by a hash and then compared byte by byte. ``encode`` gives the ids of
    new ones and how many each has. Beyond ``KNOWN_WORDS`` strings all are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear(0)

    def __len__(self) -> int:
        return len(self.hashes)

    def clear(self, count: int) -> None:
        """Forget all strings and make room for at least ``count`` new ones."""
        self.bits = (2 * max(count, KNOWN_WORDS)).bit_length()
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.hashes, self.text, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, np.int32)
        self.text_ends, self.id_ends = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _find(self, data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each string, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        rows, slot = np.arange(len(hashes)), (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(rows):
            at = self.slots[slot]
            there = at >= 0
            rows, slot, at = rows[there], slot[there], at[there]
            same = self.hashes[at] == hashes[rows]
            found[rows[same]] = at[same]
            rows, slot = rows[~same], (slot[~same] + 1) & (len(self.slots) - 1)
        rows = np.flatnonzero(found >= 0)
        start, size = self.text_ends[found[rows]], np.diff(bounds)[rows]
        equal = self.text_ends[found[rows] + 1] - start == size
        found[rows[~equal]] = -1
        rows, start, size = rows[equal], start[equal], size[equal]
        differ = np.flatnonzero(self.text[ranges(start, size)] != data[ranges(bounds[rows], size)])
        found[rows[np.searchsorted(np.cumsum(size), differ, "right")]] = -1
        return found

    def _add(self, data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, rows: np.ndarray,
             ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Remember the strings of some rows and return their numbers."""
        numbers = np.arange(len(self), len(self) + len(rows))
        lengths = np.diff(bounds)[rows]
        self.hashes = np.append(self.hashes, hashes[rows])
        self.text = np.append(self.text, data[ranges(bounds[rows], lengths)])
        self.text_ends = np.append(self.text_ends, self.text_ends[-1] + np.cumsum(lengths))
        self.ids = np.append(self.ids, ids)
        self.id_ends = np.append(self.id_ends, self.id_ends[-1] + np.cumsum(sizes))
        left, slot = numbers, (hashes[rows] >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(left):  # one string takes a free slot; the others try the next
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            lost = self.slots[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & (len(self.slots) - 1)
        return numbers

    def get(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the strings, one string after another, and how many each has."""
        coded = strings.dictionary_encode()
        data, bounds = text_bytes(coded.dictionary)
        hashes = span_hashes(prefix_sums(data), bounds[:-1], bounds[1:])
        found = self._find(data, bounds, hashes)
        new = np.flatnonzero(found < 0)
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear(len(found))
            new = np.arange(len(found))
        if len(new):
            words = coded.dictionary.take(pa.array(new)).to_numpy(zero_copy_only=False).tolist()
            found[new] = self._add(data, bounds, hashes, new, *self.encode(words))
        used = found[coded.indices.to_numpy()]
        start = self.id_ends[used]
        sizes = self.id_ends[used + 1] - start
        return self.ids[ranges(start, sizes)], sizes


class PrefixEncoder:
    """Encoder for a tokenizers file whose words end in a suffix and split at white space.

    All new words of a block are encoded together, and so are all new parts of words.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, suffix = settings["model"], settings["model"]["end_of_word_suffix"]
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        if settings["decoder"] is not None or not suffix or not split["invert"]:
            raise ValueError("needs a word-end suffix, matched pre-tokens and no decoder")
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.pieces_of = regex.compile(f"{split['pattern']['Regex']}|{WORD_END}").findall
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        special = re.compile(f"({'|'.join(map(re.escape, self.special)) or '$^'})")
        self.special_split, self.special_marks = special.split, special.search
        self.alphabet = np.array([ord(c) for _, c in sorted(byte_alphabet().items())])
        self.alphabet[ord(WORD_END)] = ord(WORD_END)
        vocab = model["vocab"]
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        count = max(names) + 1
        self.names = pa.array([names.get(i, "") for i in range(count)])
        self.size = np.zeros(count, np.int64)
        self._load_suffixes({name.removesuffix(suffix) + WORD_END if name.endswith(suffix) else name:
                             token for name, token in vocab.items()})
        self._load_merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], count)
        self.words, self.pieces = KnownIds(self._encode_words), KnownIds(self._encode_pieces)

    def _load_suffixes(self, tokens: dict[str, int]) -> None:
        """An automaton that reads backwards and accepts the tokens that end at a position."""
        states: dict[tuple[int, int], int] = {}
        accepts = {}
        for key, token in tokens.items():
            self.size[token], state = len(key), 0
            for char in reversed(key):
                state = states.setdefault((state, ord(char)), len(states) + 1)
            accepts[state] = token
        before, char = np.array(list(states), np.int64).T
        self.steps = PairTable(before, char, np.arange(1, len(states) + 1), -1)
        self.accepts = np.full(len(states) + 1, -1)
        self.accepts[list(accepts)] = list(accepts.values())

    def _suffix_tokens(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All reachable tokens in a text, as their ends and ids."""
        ends, tokens = [], []
        end, state, back = np.arange(1, len(text) + 1), np.zeros(len(text), np.int64), 0
        while len(end):
            back += 1
            state = self.steps.get(state, text[end - back])
            go = (state >= 0)
            end, state = end[go], state[go]
            token = self.accepts[state]
            hit = (token >= 0) & self.reachable[token]
            ends.append(end[hit])
            tokens.append(token[hit])
            more = end > back
            end, state = end[more], state[more]
        return np.concatenate(ends), np.concatenate(tokens)

    def _load_merges(self, merges: list[tuple[int, int, int]], count: int) -> None:
        """Ranks of merges by pair, and of each token the parts on its left and right border."""
        left, right, token = np.array(merges, np.int64).reshape(-1, 3).T
        self.ranks = PairTable(left, right, np.arange(len(token)), NEVER)
        parts, made = np.full((2, count), -1), np.full(count, NEVER)
        parts[0, token], parts[1, token], made[token] = left, right, np.arange(len(token))
        self.borders = []
        for side in parts:  # a part exists until the token it belongs to is made
            part, until = np.arange(count), np.full(count, NEVER)
            levels = []
            while (part >= 0).any():
                levels.append((part, until))
                until = np.where(part >= 0, made[part], NEVER)
                part = np.where(part >= 0, side[part], -1)
            self.borders.append(levels)
        # A token is reachable if its parts are, and stay apart until they merge into it.
        self.reachable = np.ones(count, bool)
        clean = np.ones(count, bool)
        clean[token] = ~self._meet(left, right, skip_whole=True)
        for a, b, t in merges:
            self.reachable[t] = clean[t] and self.reachable[a] and self.reachable[b]

    def _meet(self, left: np.ndarray, right: np.ndarray, skip_whole: bool = False) -> np.ndarray:
        """Whether some merge joins the texts of two tokens over their common border.

        A merge of two border parts happens if its rank comes before the tokens that would
        use either part up; of equal pairs, the left one merges first.
        """
        meets = np.zeros(len(left), bool)
        for i, (a_part, a_until) in enumerate(self.borders[1]):
            rows = np.flatnonzero((a_part[left] >= 0) & ~meets)
            if not len(rows):
                break
            a, a_ends = a_part[left[rows]], a_until[left[rows]]
            for j, (b_part, b_until) in enumerate(self.borders[0]):
                b = b_part[right[rows]]
                more = b >= 0
                if not more.all():
                    rows, a, a_ends, b = rows[more], a[more], a_ends[more], b[more]
                if not len(rows):
                    break
                if i or j or not skip_whole:
                    rank = self.ranks.get(a, b)
                    meets[rows[(rank < a_ends) & (rank <= b_until[right[rows]]) & (rank < NEVER)]] = True
        return meets

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of pre-tokens, and how many each has; the end of a word has none."""
        if WORD_END in pieces:
            at = pieces.index(WORD_END)
            ids, sizes = self._encode_pieces(pieces[:at] + pieces[at + 1:])
            return ids, np.insert(sizes, at, 0)
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        text = np.frombuffer((WORD_END.join(pieces) + WORD_END).encode(), np.uint8)
        stops = np.flatnonzero(text == ord(WORD_END)) + 1
        lengths = np.diff(stops, prepend=0)
        end, token = self._suffix_tokens(self.alphabet[text])
        start = end - self.size[token]
        first = np.repeat(stops - lengths, lengths)  # where the piece of each position begins
        depth = end - first[start]
        order = np.argsort(depth, kind="stable")
        start, end, token = start[order], end[order], token[order]
        steps = np.searchsorted(depth[order], np.arange(1, int(lengths.max()) + 2))
        last = np.full(len(text) + 1, -1)  # the last token of the prefix that ends here
        for low, high in zip(steps[:-1], steps[1:]):
            s, e, t = start[low:high], end[low:high], token[low:high]
            fits = s == first[s]
            inner = np.flatnonzero(~fits & (last[s] >= 0))
            fits[inner] = ~self._meet(last[s[inner]], t[inner])
            last[e[fits]] = t[fits]
        used, at, begin = np.zeros(len(text) + 1, bool), stops, stops - lengths
        while len(at):
            used[at] = True
            at = at - self.size[last[at]]
            more = at > begin
            at, begin = at[more], begin[more]
        ends = np.flatnonzero(used)
        return last[ends].astype(np.int32), np.diff(np.searchsorted(ends, stops, "right"), prepend=0)

    def _marked_ids(self, word: str) -> np.ndarray:
        """Ids of a word that holds special tokens."""
        parts = [p for p in self.special_split(word) if p]
        return np.concatenate([np.array([self.special[p]], np.int32) if p in self.special else
                               self._encode_words([p])[0] for p in parts])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words, and how many each has.

        Words are normalised and split as one text: nothing reaches over a space.
        """
        letters, plain, other, marked = [], [], [], []
        for i, word in enumerate(words):
            if "<" in word and self.special_marks(word):
                marked.append(i)
            elif word.isascii():
                (letters if word.isalpha() else plain).append(i)
            else:
                other.append(i)
        pieces = [words[i].lower() for i in letters]
        pieces += self.pieces_of("".join([words[i] + WORD_END for i in plain]).lower())
        pieces += self.pieces_of(self.normalize("".join([words[i] + WORD_END for i in other])))
        ids, sizes = self.pieces.get(pa.array(pieces, pa.large_string()))
        last = np.fromiter(map(WORD_END.__eq__, pieces), bool, len(pieces))
        last[:len(letters)] = True
        ends = np.cumsum(sizes)[last]
        special = [self._marked_ids(words[i]) for i in marked]
        ids = np.concatenate([ids, *special])
        ends = np.append(ends, len(ids) - sum(map(len, special)) + np.cumsum([len(x) for x in special], dtype=np.int64))
        order = np.argsort(np.array(letters + plain + other + marked))
        sizes = np.diff(ends, prepend=0)
        return ids[ranges((ends - sizes)[order], sizes[order])], sizes[order]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers; null is an empty text."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.large_string())
        split = split_words(pc.fill_null(texts, ""))
        ids, sizes = self.words.get(split.flatten())
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        ends = np.append(0, np.cumsum(sizes))[ends].tolist()
        data = ids.astype("<i4", copy=False).tobytes()
        return [data[4 * a: 4 * b] for a, b in zip([0, *ends[:-1]], ends)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token texts joined by a space, as a tokenizer without a decoder does."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PrefixEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PrefixEncoder(path)


def list_array(chunks: list[bytes]) -> pa.ListArray:
    """A list column of 32-bit integers from one byte string a row."""
    bounds = np.zeros(len(chunks) + 1, np.int32)
    np.cumsum([len(c) // 4 for c in chunks], out=bounds[1:])
    values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(chunks))])
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def encode_decode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``key``, ``token_ids`` (the ids the tokenizer gives without its own special
    tokens, truncation or padding) and ``decoded``. A null or empty text has no ids and an
    empty decoding; repeated rows and null keys are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for block in blocks(batches, "text"):
            ids = list_array(encoder.encode(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column(key), ids, encoder.decode(ids)],
                                             names=[key, "token_ids", "decoded"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return docs.select(key, "text").mapInArrow(run, schema)
