"""Byte-level byte-pair encoding with the tiktoken library and a local rank file.

The library splits a text into pieces by a pattern that looks ahead after white space. On a long
text the pattern's stack can overflow, so long texts are first cut where the pattern always ends
a piece: between a visible character and white space. A long run of white space is one piece but
for its last character, which may belong to the next word, and goes to an encoder without look-ahead.
Decoding joins the tokens' bytes, so it gives back every text exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How texts are split before merging: contractions, words, numbers and symbols with the blank before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts longer than this are cut into chunks of about so many characters.
CHUNK_CHARACTERS = 50_000
#: Rows whose texts have about so many bytes leave a task together.
BYTES_AT_ONCE = 1 << 20

_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
_LONG_BLANK = regex.compile(rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{CHUNK_CHARACTERS},}}+")


def chunks(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that can be encoded apart, and whether a part is one piece of white space."""
    start = 0
    while start < len(text):
        blank = _LONG_BLANK.match(text, start)
        if blank:
            stop = blank.end() - (blank.end() < len(text))
        elif len(text) - start <= CHUNK_CHARACTERS:
            stop = len(text)
        else:
            cut = _CUT.search(text, start + CHUNK_CHARACTERS)
            blank = _LONG_BLANK.search(text, start + 1, cut.start() if cut else len(text))
            # A long blank inside the chunk begins at a cut too.
            stop = blank.start() if blank else cut.start() if cut else len(text)
        yield text[start:stop], blank is not None and blank.start() == start
        start = stop


class ByteEncoder:
    """Encodes and decodes with the ranks of one vocabulary (the text of a ``.tiktoken`` file)."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self._pieces = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts = [(self._whole if blank else self._pieces).encode_to_numpy(part, disallowed_special=()) for part, blank in chunks(text)]
        return np.concatenate(parts or [np.zeros(0, np.uint32)]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._pieces.decode_bytes(ids.tolist())


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array of int) and ``decoded`` (binary, the bytes of the ids) for every row.

    The rank file is read once through Spark, so it may lie in any store, and broadcast; its size
    is fixed by the file. A null text is encoded as the empty one, which has no ids. Repeated ids
    give repeated rows, and columns other than the two named ones are not read.
    """
    spark = docs.sparkSession
    path = ranks_path if "://" in ranks_path else f"file://{ranks_path}"
    ranks = spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first()[0])
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks.value)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            edges = np.unique([0, *np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1, len(ends)])
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(first, last - first)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                                                  pa.array([encoder.decode(x) for x in ids], pa.binary())], ["id", "ids", "decoded"])

    return (docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col))
