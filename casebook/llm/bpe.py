"""Byte-pair encoding of whole texts by a depth-first walk over a trie of their distinct words.

In a byte-pair encoding the last token of a prefix is fixed by the prefix alone: it is the one
token that ends the prefix and does not merge with the last token of what stands before it. So each
trie node needs one state, its last token, found from the states above it. Words that share a prefix
share those states. Sorted words are the trie's leaves in depth-first order, which makes the walk a
stack that is cut back to the prefix shared with the word before.

A vocabulary file is read as data: lower-casing, canonical composition, the split into letters,
single digits and symbol runs, and the word-end suffix follow the format's settings.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "</w>"
#: Stands for ``WORD_END`` inside the encoder, so that a word's last letter is two characters, not five.
_END = "\n"
#: Encoded words a worker remembers before it starts anew.
MAX_REMEMBERED = 400_000
#: Texts whose distinct words are gathered into one trie.
TEXTS_PER_TRIE = 500

_ENDINGS = r"'s|'t|'re|'ve|'m|'ll|'d"
_ASCII_PIECES = re.compile(_ENDINGS + r"|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
_PIECES = regex.compile(_ENDINGS + r"|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


class WordTrieEncoder:
    """Encodes and decodes with one vocabulary (the JSON text of a tokenizer file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab: dict[str, int] = spec["model"]["vocab"]
        #: A bare end mark is no token: it always goes with the letter before it.
        self.ids = {t.replace(WORD_END, _END): i for t, i in vocab.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._letters = _byte_letters()
        self._merged: dict[tuple[int, int], int] = {}
        self._longest = max(map(len, self.ids))
        self._made: dict[int, tuple[int, int, int]] = {}  # token: its rank and the two it was merged from
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self._merged[a, b] = rank
            self._made.setdefault(vocab[left + right], (rank, a, b))
        self._names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self._apart: dict[int, bool] = {}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._packed: dict[str, bytes] = {}
        self._spelled: dict[str, str] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are.

        They join if a part at the right edge of ``left`` and one at the left edge of ``right``
        have a merge that comes before either part is used up by its own token. Of equal merges
        the leftmost is done first.
        """
        never = len(self._merged)
        ends, used = [], never
        part = left
        while part is not None:
            ends.append((part, used))
            used, _, part = self._made.get(part, (0, 0, None))
        apart, part, used = True, right, never
        while part is not None and apart:
            for end, end_used in ends:
                rank = self._merged.get((end, part), never)
                if rank < end_used and rank <= used and rank < never:
                    apart = False
                    break
            used, part, _ = self._made.get(part, (0, None, 0))
        self._apart[left << 20 | right] = apart
        return apart

    def _last_token(self, text: str, end: int, last: list[int], guess: int) -> tuple[int, int]:
        """The last token of ``text[:end]`` and where it starts, from the last tokens of its prefixes.

        Only one start is right, so the order of trial is free: first ``guess``, where the last
        token of the text without its last letter starts.
        """
        ids, apart = self.ids, self._apart
        for start in chain((guess,), range(end - 1, guess, -1), range(guess - 1, max(end - self._longest, 0) - 1, -1)):
            token = ids.get(text[start:end])
            if token is not None:
                if not start:
                    return token, start
                known = apart.get(last[start] << 20 | token)
                if known or known is None and self._stay_apart(last[start], token):
                    return token, start
        raise ValueError(f"the vocabulary cannot spell {text[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its token ids, in depth-first order of the trie."""
        spelled = sorted(("".join(map(self._letters.__getitem__, w.encode())), w) for w in set(words))
        path, last, starts = "", [-1], [0]
        for text, word in spelled:
            shared, limit = 0, min(len(path), len(text) - 1)
            while shared < limit and path[shared] == text[shared]:
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            for depth in range(shared + 1, len(text)):
                token, start = self._last_token(text, depth, last, starts[depth - 1])
                last.append(token)
                starts.append(start)
            path = text[:-1]
            token, at = self._last_token(text + _END, len(text) + 1, last, starts[-1])
            tokens = [token]
            while at:
                tokens.append(last[at])
                at = starts[at]
            yield word, tokens[::-1]

    def _pieces(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII_PIECES.findall(text.lower())
        # Letters are lowered one by one: a sigma that ends a word is not a special case.
        return _PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def pieces(self, text: str) -> list[str]:
        """Words to encode, with special tokens kept whole."""
        if self._special is None or "<|" not in text:
            return self._pieces(text)
        return [p for k, part in enumerate(self._special.split(text)) for p in ([part] if k % 2 else self._pieces(part))]

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids (little-endian unsigned 32-bit integers) and decoded text of each text."""
        for first in range(0, len(texts), TEXTS_PER_TRIE):
            split = [self.pieces(t) for t in texts[first:first + TEXTS_PER_TRIE]]
            if len(self._packed) > MAX_REMEMBERED:
                self._packed.clear()
                self._spelled.clear()
                self._apart.clear()
            new = set().union(*split).difference(self._packed)
            whole = new & self.special.keys()
            for word, tokens in [*((w, [self.special[w]]) for w in whole), *self.encode_words(new - whole)]:
                self._packed[word] = b"".join(map(int.to_bytes, tokens, repeat(4), repeat("little")))
                self._spelled[word] = self.decode(tokens)
            for pieces in split:
                yield b"".join(map(self._packed.__getitem__, pieces)), " ".join(map(self._spelled.__getitem__, pieces))

    def decode(self, tokens: Iterable[int]) -> str:
        """Token strings joined by spaces, word-end marks and special tokens included."""
        return " ".join(map(self._names.__getitem__, tokens))


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded`` for every row.

    The vocabulary is read once through Spark, so it may lie in any store, and broadcast; its size
    is fixed by the file. A null text is encoded as the empty one. Repeated ids give repeated rows,
    and columns other than the two named ones are not read.
    """
    spark = docs.sparkSession
    path = vocabulary_path if "://" in vocabulary_path else f"file://{vocabulary_path}"
    vocabulary = spark.sparkContext.broadcast(_read_text(spark, path))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTrieEncoder(vocabulary.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_TRIE):
                part = batch.slice(first, TEXTS_PER_TRIE)
                done = list(encoder.encode_batch([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x for x, _ in done], pa.binary()),
                                                  pa.array([x for _, x in done], pa.string())], ["id", "ids", "decoded"])

    return (docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids binary, decoded string")
            .withColumnRenamed("id", id_col))


def _read_text(spark, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]
