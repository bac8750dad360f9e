"""Byte-pair encoding and decoding with a public tokenizer file.

Words are merged on contiguous rank arrays.  The words that a task has not met yet are
stacked, one a row, with the parts of each and the merge rank of each adjacent pair; a
scan finds every row's lowest rank, the boundary there is deleted and the two
neighbouring ranks are refreshed, until no row has a merge left.  Words over LONG_WORD
parts use a heap of ranks instead, as scans would take quadratic time.  Each task
remembers the ids of the words it has met.

Odd input: a NULL text is empty and encodes to no ids; ids outside the
vocabulary and NULLs decode to nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from hashlib import sha256
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_WORD = 64
CACHED_WORDS = 500_000
STACKED_PARTS = 1 << 20  # parts of new words merged at once
CHUNK_CHARACTERS = 1 << 20  # texts split into words at once; a longer text is a chunk of its own
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes text by the vocabulary, merges and word pattern of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        tokens = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.by_id = np.array([tokens.get(i, "") for i in range(max(tokens) + 1)], object)
        self.markers = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special)) if self.special else None
        splitter = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(splitter["pattern"]["Regex"])
        # For texts of ASCII and Latin-1 letters alone, whose classes are easily listed, the faster engine splits alike.
        letters = "a-zß-öø-ÿ"
        self.plain = re.compile(rf"[\t-\r -~{letters}]*")
        self.plain_words = re.compile(
            parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\p{L}", letters).replace(r"\p{N}", "0-9")
        )
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self._number_parts(merges)

    def _number_parts(self, merges: list[tuple[str, str]]) -> None:
        """Number all parts: each byte inside a word, each byte at a word's end, then what merges make."""
        parts = dict.fromkeys([*self.letters, *(letter + self.end for letter in self.letters)])
        parts = {part: i for i, part in enumerate(dict.fromkeys([*parts, *(p for pair in merges for p in (*pair, "".join(pair)))]))}
        self.last_byte = np.array([parts[letter + self.end] for letter in self.letters], np.int64)
        self.n_parts = len(parts)
        self.part_ids = np.array([self.ids.get(part, -1) for part in parts], np.int64)
        self.joined = np.array([parts[a + b] for a, b in merges], np.int64)
        pairs = np.array([parts[a] * self.n_parts + parts[b] for a, b in merges], np.int64)
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, or NO_RANK; parts below 0 have none."""
        pairs = left * self.n_parts + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK).astype(np.int32)

    def _merge_stacked(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of short words, as 32-bit integers."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max()) + 1  # the last column stays empty
        column = np.arange(width)
        inside = column < sizes[:, None]
        parts = np.full(inside.shape, -1, np.int64)
        parts[inside] = np.frombuffer(b"".join(words), np.uint8)
        rows = np.arange(len(words))
        parts[rows, sizes - 1] = self.last_byte[parts[rows, sizes - 1]]
        ranks = np.full(inside.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        after, before = (np.broadcast_to(column + step, inside.shape).copy() for step in (1, -1))
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            lowest = ranks[rows, at]
            rows, at, lowest = (x[lowest < NO_RANK] for x in (rows, at, lowest))
            gone = after[rows, at]
            beyond = after[rows, gone]
            parts[rows, at], parts[rows, gone] = self.joined[lowest], -1
            ranks[rows, gone] = NO_RANK
            after[rows, at], before[rows, beyond] = beyond, at
            ranks[rows, at] = self._ranks(parts[rows, at], parts[rows, beyond])
            some = before[rows, at] >= 0
            row, left = rows[some], before[rows, at][some]
            ranks[row, left] = self._ranks(parts[row, left], parts[row, at[some]])
        ids = np.where(parts >= 0, self.part_ids[parts], -1)
        counts = np.concatenate([[0], np.cumsum((ids >= 0).sum(axis=1))]) * 4
        flat = ids[ids >= 0].astype("<u4").tobytes()
        return (flat[a:b] for a, b in zip(counts[:-1].tolist(), counts[1:].tolist()))

    def learn(self, words: Iterable[str]) -> None:
        """Find the ids of the words not known yet; forget the oldest ones when there are too many."""
        words = set(words)
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        new = sorted(((w.encode(), w) for w in words.difference(self.known)), key=lambda w: len(w[0]))
        short = [w for w in new if len(w[0]) <= LONG_WORD]
        at = 0
        while at < len(short):
            # Words of about equal length share a stack, as rows are as wide as the longest.
            some = short[at : at + max(1, STACKED_PARTS // (2 * len(short[at][0]) + 8))]
            some = [w for w in some if len(w[0]) <= 2 * len(some[0][0]) + 7]
            self.known.update(zip((w for _, w in some), self._merge_stacked([b for b, _ in some])))
            at += len(some)
        for _, word in new[len(short) :]:
            self.known[word] = np.array([self.ids[p] for p in self._merged_long(word) if p in self.ids], "<u4").tobytes()

    def _merged_long(self, word: str) -> list[str]:
        """The parts of a word once no merge applies."""
        parts = [self.letters[b] for b in word.encode()]
        parts[-1] += self.end
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], "", after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := (parts[a], parts[b])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[found], a, found))
        return [p for p in parts if p]

    def _split(self, text: str) -> list[str]:
        """The words of a text and its special tokens, which stand between words as they are."""
        if self.markers is None or "<" not in text:
            return self._plain(text)
        pieces = (p for p in self.markers.split(text) if p)
        return [w for p in pieces for w in ([p] if p in self.special else self._plain(p))]

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
        text = text.lower()
        return (self.plain_words if self.plain.fullmatch(text) else self.words).findall(text)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(self._split(text))
            size += len(text)
            if size >= CHUNK_CHARACTERS:
                yield from self._encode_split(held)
                held, size = [], 0
        yield from self._encode_split(held)

    def _encode_split(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn(set().union(*texts).difference(self.special))
        self.known.update((token, np.uint32(i).tobytes()) for token, i in self.special.items())
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, separated by spaces, as the tokenizer file defines no decoder."""
        return " ".join(self.by_id[ids[(ids >= 0) & (ids < len(self.by_id))].astype(np.int64)].tolist())


class Tokenizer:
    """A tokenizer file's text, from which each Python worker makes its encoder once.

    Workers drop a broadcast when they turn to other functions, and the encoder with it.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition)


def load(spark: SparkSession, path: str):
    """Read a tokenizer file on the driver and share it with all tasks (about 2 MB)."""
    return spark.sparkContext.broadcast(Tokenizer(Path(path).read_text(encoding="utf-8")))


def encode(text: Column, tokenizer) -> Column:
    """Token ids of a text column, an array of integers."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.value.encoder
        found = list(encoder.encode(t or "" for t in texts.to_pylist()))
        bounds = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return encoded(text)


def decode(ids: Column, tokenizer) -> Column:
    """Text of an array of token ids."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        encoder = tokenizer.value.encoder
        values = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))])
        return pa.array([encoder.decode(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())

    return decoded(ids)


def round_trip(docs: DataFrame, tokenizer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_tokens, and digests of its ids (as 32-bit integers) and of the text decoded from them."""

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.value.encoder
        rows = [
            (len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(np.frombuffer(ids, "<u4")).encode()).hexdigest())
            for ids in encoder.encode(t or "" for t in texts.to_pylist())
        ]
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, list(kinds))

    return docs.select(key, digests(F.col(text)).alias("__digests")).select(key, "__digests.*")
