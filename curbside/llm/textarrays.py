"""Vectorised word hashing for Arrow string columns.

Python tasks receive texts as Arrow batches.  These helpers turn a batch into
numpy arrays of 64-bit word hashes without a Python loop over words, so
counting shingles or n-grams costs a few nanoseconds per byte.  Text is handled
as UTF-8 bytes; every word class here is a class of ASCII bytes plus, where
stated, all non-ASCII bytes, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # texts hashed at once; a longer text is a chunk of its own

SPACES = b" \t\n\x0b\x0c\r"
_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, np.frombuffer(SPACES, np.uint8))
NOT_NEWLINE = _BYTES != 10
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
AS_IS = _BYTES.astype(np.uint8)
LOWER_ASCII = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Words of consecutive texts: those of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's bounds in them (NULL: empty)."""
    texts = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and len(texts) else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about CHUNK_BYTES together."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_starts(raw: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where the maximal runs of bytes in class ``inside`` start; a run ends with its text."""
    word = inside[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    at = bounds[:-1][bounds[:-1] < len(raw)]
    first[at] = word[at]
    return np.flatnonzero(first)


def hash_words(raw: np.ndarray, bounds: np.ndarray, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS) -> Words:
    """Hash the maximal runs of bytes in class ``inside``, after mapping each byte by ``fold``."""
    raw = fold[raw]
    starts = run_starts(raw, bounds, inside)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    values = _BYTE_VALUES[raw] * _powers(_BASE, len(raw))
    values[~inside[raw]] = 0
    hashes = np.add.reduceat(values, starts) * _powers(_BASE_INVERSE, len(raw))[starts]
    return Words(mix(hashes), np.searchsorted(starts, bounds))


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` that start a run of k words inside one text, and the hash of each run."""
    n = len(words.hashes)
    if n < k:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    at = np.flatnonzero(np.arange(n) + k <= ends)
    total = np.zeros(len(at), np.uint64)
    for i in range(k):
        total = mix(total + words.hashes[at + i])
    return at, total


def hash_word(text: str, fold: np.ndarray = AS_IS) -> int:
    """The hash that ``hash_words`` gives to a single word."""
    raw = np.frombuffer(text.encode(), np.uint8)
    return int(hash_words(raw, np.array([0, len(raw)]), np.ones(256, bool), fold).hashes[0])
