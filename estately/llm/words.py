"""Words of whole texts as arrays: positions and 64-bit hashes, computed per Arrow batch.

A word is a run of bytes other than ASCII white space (space, \\t, \\n, \\v, \\f, \\r), the same as
the pattern ``[^\\x20\\x09-\\x0D]+`` over the text. Texts are read in slices of a few megabytes, so
a task's memory depends on its longest text, not on how many texts it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_HASH_BYTES = 256 << 10
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for i below at least ``n`` (``base`` is odd)."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        both = []
        for value in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, value, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        have = _powers[base] = (both[0], both[1])
    return have


@dataclass
class Words:
    """The words of ``n_docs`` texts, in order; ``first[i]:first[i+1]`` are those of text i."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.n_docs), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A-Z first."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            begin = self.starts[at]
            upto = max(at + 1, int(np.searchsorted(self.starts, begin + _HASH_BYTES)))
            end = self.ends[upto - 1]
            part = self.data[begin:end]
            value = part.astype(np.uint64)
            if lower:
                value += ((part >= 65) & (part <= 90)).astype(np.uint64) << np.uint64(5)
            value += np.uint64(1)
            value[_IS_SPACE[part]] = 0
            up, down = powers(_BASE, len(part))
            where = self.starts[at:upto] - begin
            value *= up[:len(part)]
            out[at:upto] = mix(np.add.reduceat(value, where) * down[where])
            at = upto
        return out


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One Arrow string array, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column, "") if column.null_count else column


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds of each."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array) -> Words:
    return words_in(*text_bytes(texts))


def words_in(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts given as bytes and the bounds of each."""
    word = ~_IS_SPACE[data]
    begin = word.copy()
    begin[1:] &= ~word[:-1]
    cut = bounds[:-1][bounds[:-1] < bounds[1:]]  # a text's first byte begins a word anew
    begin[cut] = word[cut]
    after = np.ones(len(data), bool)
    after[:-1] = ~word[1:]
    after[cut[1:] - 1] = True
    starts = np.flatnonzero(begin)
    return Words(data, bounds, starts, np.flatnonzero(word & after) + 1, np.searchsorted(starts, bounds))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts have about ``limit`` bytes together (one text at least)."""
    _, bounds = text_bytes(texts_of(batch.column(column)))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the text of each.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    n = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    doc = np.repeat(np.arange(words.n_docs), n)
    at = words.first[:-1][doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    last = words.first[1:][doc]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(doc), np.uint64)
    short = np.repeat(words.counts < size, n)
    for j in range(size):
        part = padded[at + j]
        if short.any():
            part = np.where(at + j < last, part, np.uint64(0))
        total = mix(total + part) if j == 0 else total * np.uint64(0xD1342543DE82EF95) + part
    return mix(total), doc
