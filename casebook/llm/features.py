"""Hashed word and character n-grams of texts, shared by the learned text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casebook.llm.hashing import TextSlice, slices

#: Characters per window; windows run across spaces, so they also see word ends.
CHARACTER_SIZES = (2, 4)
#: A word whose three-word window stands more than once in its text counts as this extra feature.
REPEATED = 1


def repeated_windows(s: TextSlice, words: np.ndarray, size: int = 3) -> np.ndarray:
    """For each word, whether it lies in a ``size``-word window found twice or more in its text."""
    windows, offsets = s.windows(words, size)
    tagged = s.tagged(windows, offsets)
    order = np.argsort(tagged)
    same = tagged[order][1:] == tagged[order][:-1]
    twice = np.zeros(len(tagged), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    # Window i of text d starts at word i - offsets[d] + word_offsets[d].
    first = np.flatnonzero(twice)
    text = np.searchsorted(offsets, first, "right") - 1
    first += s.word_offsets[text] - offsets[text]
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[first + k] = True
    return covered


def hashed_features(s: TextSlice, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers below ``2**bits`` and their offsets per text, one pair for each kind."""
    shift = np.uint64(64 - bits)
    words = s.words()
    repeated = repeated_windows(s, words)
    yield np.where(repeated, REPEATED, 0), s.word_offsets
    yield (words >> shift).astype(np.int64), s.word_offsets
    pairs, offsets = s.windows(words, 2)
    yield (pairs >> shift).astype(np.int64), offsets
    for size in CHARACTER_SIZES:
        grams, offsets = s.character_windows(size)
        yield (grams >> shift).astype(np.int64), offsets


def feature_shares(texts: pa.Array, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text as distinct feature numbers with their shares of its features, for training."""
    out = []
    for s in slices(texts):
        kinds = list(hashed_features(s, bits))
        for d in range(s.count):
            ids, n = np.unique(np.concatenate([x[o[d]:o[d + 1]] for x, o in kinds]), return_counts=True)
            out.append((ids, (n / max(n.sum(), 1)).astype(np.float32)))
    return out


def mean_weights(s: TextSlice, weights: np.ndarray, bits: int) -> np.ndarray:
    """The mean of ``weights`` over each text's features (0 for a text without any)."""
    total, count = np.zeros(s.count), np.zeros(s.count, np.int64)
    for ids, offsets in hashed_features(s, bits):
        sums = np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])
        total += sums[offsets[1:]] - sums[offsets[:-1]]
        count += np.diff(offsets)
    return total / np.maximum(count, 1)
