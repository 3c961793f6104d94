"""Vectorised hashing of words, word windows and character windows in batches of texts.

A batch of texts is one UTF-8 byte buffer with offsets. One running sum over the buffer,
``C[i] = sum(T[byte_j] * p**j for j < i)`` modulo 2**64, gives the hash of any byte range as
``(C[end] - C[start]) * p**-start``, so words and character windows of any length are hashed
without a Python loop. Words are ``[^\\x20\\x09-\\x0D]+``; those separators are single ASCII bytes,
so scanning bytes finds the same words as scanning characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 & ~3 | 3  # 3 modulo 4, which keeps reordered letters apart
_LETTER_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _LETTER_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _LETTER_VALUES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """p**i and p**-i modulo 2**64 for i below ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(size, np.uint64(base), np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """The value that :func:`mix` turned into ``x``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x *= np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x ^= (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x *= np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    x ^= (x >> np.uint64(30)) ^ (x >> np.uint64(60))
    return x


class TextSlice:
    """Some neighbouring texts of a batch, with the hashes of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, lower: bool):
        self.first, self.count = first, len(offsets) - 1
        self.data, self.offsets = data, offsets
        size = 1 << max(20, int(len(data)).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = (_LOWER_VALUES if lower else _LETTER_VALUES)[data]
        values *= power[:len(data)]
        np.cumsum(values, out=self._sums[1:])
        blank = np.ones(len(data) + 1, bool)
        blank[:-1] = (data == 0x20) | (data - np.uint8(9) < 5)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.ones(len(data) + 1, bool)
        before[1:] = blank[:-1]
        self.starts = np.flatnonzero(~blank & (before | edge))
        self.ends = np.flatnonzero(~before & (blank | edge))
        #: Words of text d are numbers ``word_offsets[d]`` to ``word_offsets[d + 1]``.
        self.word_offsets = np.searchsorted(self.starts, offsets)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal content has equal hashes wherever it stands."""
        x = self._sums[ends]
        x -= self._sums[starts]
        x *= self._inverse[starts]
        return mix(x)

    def words(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    def windows(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-word windows that lie in one text, and the offsets per text."""
        inside, offsets = _inside(self.word_offsets, size)
        n = len(inside)
        out = words[:n].copy()
        for k in range(1, size):
            out *= np.uint64(0x9FB21C651E98DF25)
            out += words[k:n + k]
        return mix(out[inside]), offsets

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions at which characters start, and the offsets per text."""
        heads = np.flatnonzero((self.data & 0xC0) != 0x80)
        return heads, np.searchsorted(heads, self.offsets)

    def character_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-character windows that lie in one text, and the offsets per text."""
        heads, offsets = self.characters()
        inside, kept = _inside(offsets, size)
        first = np.flatnonzero(inside)
        bounds = np.append(heads, len(self.data))
        return self.hash_ranges(bounds[first], bounds[first + size]), kept

    def tagged(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The hashes made distinct between texts, so that one sort finds repeats inside each."""
        return hashes ^ np.repeat(mix(np.arange(1, self.count + 1, dtype=np.uint64)), np.diff(offsets))


def _inside(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of ``size`` neighbouring items lie in one text, and their offsets per text."""
    kept = np.maximum(np.diff(offsets) - size + 1, 0)
    edges = np.zeros(int(offsets[-1]) + 1, np.int64)
    some = kept > 0
    edges[offsets[:-1][some]] += 1
    np.subtract.at(edges, (offsets[:-1] + kept)[some], 1)
    return np.cumsum(edges)[:max(int(offsets[-1]) - size + 1, 0)] > 0, np.concatenate([[0], np.cumsum(kept)])


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` per text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def slices(texts: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES, max_texts: int | None = None) -> Iterator[TextSlice]:
    """Cut an Arrow string column into slices of whole texts, at most ``max_texts`` each; null counts as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + (max_texts or len(texts)), len(texts))
        yield TextSlice(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, lower)
        first = last
