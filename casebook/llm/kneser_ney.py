"""An interpolated modified Kneser-Ney model of word pairs, in memory-mapped sorted hash arrays.

Counting: the hashes of all words, then of all word pairs, are counted over the corpus and stored in
the model's folder as sorted arrays beside their counts (see ``hash_arrays``). Each word also has a row
that says how many followers and predecessors it has.

Scoring: workers map the files into memory and look up the hashes of their texts in sorted order,
touching only the ranges that hold one. The operating system shares the mapped pages and loads only
those that are read. The folder must therefore be a file system that every worker mounts.

Every text ends with an end token, and its first token follows a start mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.llm.components import keep
from casebook.llm.hash_arrays import BLOCK_SCHEMA, OPEN_PARTS, StoredCounts, counted, merged, new_folder, pack, part_count, store, store_counts
from casebook.llm.hashing import TextSlice, mix, slices, unmix

END = np.uint64(0xE7037ED1A0B428DB)


def _with_ends(s: TextSlice, words: np.ndarray, end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with ``end`` after each text, and the new offsets."""
    return np.insert(words, s.word_offsets[1:], end), s.word_offsets + np.arange(s.count + 1)


@dataclass
class PairModel:
    """Where the model's files are, and the few numbers that hold for all of it."""

    folder: str
    texts: int
    word_sizes: list[int]      # entries in each range of word hashes
    pair_sizes: list[int]      # and of pair hashes
    tokens: int = 0
    words: int = 0             # distinct
    pairs: int = 0             # distinct
    discounts: list[float] = field(default_factory=list)        # of pairs counted once, twice, more often
    word_discounts: list[float] = field(default_factory=list)   # of words with one, two, more distinct predecessors
    word_backoff: float = 1.0

    @property
    def row_width(self) -> int:
        """Words whose rows are stored together."""
        return max(1, -(-(self.words + 1) // len(self.word_sizes)))


def _discounts(n: np.ndarray) -> list[float]:
    """Modified Kneser-Ney discounts from how many entries are counted 1, 2, 3 and 4 times.

    Where a tiny corpus has none of some count, the usual formula breaks down; such a discount is
    kept between 0 and what it is subtracted from, and 0.5 without any single counts.
    """
    n1, n2, n3, n4 = (float(x) for x in n)
    if not n1:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]


def train(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Count all texts (null: empty) and write the model to a new folder of ``spark.checkpoint.dir``."""
    folder = new_folder(docs.sparkSession, "pairs")
    texts = docs.select(text_col)
    pair_parts = part_count(texts, text_col)
    parts = max(1, pair_parts // 4)
    model = PairModel(folder, texts.count(), [0] * parts, [0] * pair_parts)

    def merge_words(key: tuple, table: pa.Table) -> pa.Table:
        part, keys, counts = store_counts(folder, "words", table)
        return pa.table({"part": pa.array([part], pa.int32()), "entries": [len(keys)], "total": [int(counts.sum())]})

    with_ends = lambda: lambda s: _with_ends(s, s.words(), END)[0]
    for row in keep(counted(texts, with_ends, parts, lower=True).groupBy("part").applyInArrow(merge_words, "part int, entries long, total long"), "words").collect():
        model.word_sizes[row["part"]] = row["entries"]
        model.tokens += row["total"]
    model.words = sum(model.word_sizes)

    def pair_hashes():
        words = StoredCounts(folder, "words", model.word_sizes)
        return lambda s: _pair_keys(model, words, s)[0]

    width = model.row_width

    def merge_pairs(key: tuple, table: pa.Table) -> pa.Table:
        """Store the pairs; pass on, by range of words, what each word's row gains from them."""
        part, keys, counts = store_counts(folder, "pairs", table)
        pairs = unmix(keys)
        out = {"part": [], "keys": [], "counts": []}
        # Kinds 0 to 2: followers seen once, twice, more often; kind 3: distinct predecessors.
        kinds = [((pairs >> np.uint64(32)).astype(np.int64), np.minimum(counts, 3) - 1), ((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), 3)]
        cells, n = np.unique(np.concatenate([w * 4 + kind for w, kind in kinds]), return_counts=True)
        owner = cells // 4 // width
        for rows in np.unique(owner):
            own = owner == rows
            out["part"].append(int(rows))
            out["keys"].append(pack(np.diff(cells[own].astype(np.uint64), prepend=np.uint64(0))))
            out["counts"].append(pack(n[own].astype(np.uint32)))
        out["part"].append(-1)
        out["keys"].append(b"")
        out["counts"].append(np.array([*np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(keys), part], np.int64).tobytes())
        return pa.table([pa.array(out["part"], pa.int32()), pa.array(out["keys"], pa.binary()), pa.array(out["counts"], pa.binary())], ["part", "keys", "counts"])

    gains = keep(counted(texts, pair_hashes, pair_parts, lower=True).groupBy("part").applyInArrow(merge_pairs, BLOCK_SCHEMA), "gains")
    total = np.zeros(4, np.int64)
    for row in gains.where("part = -1").select("counts").collect():
        *singles, entries, part = np.frombuffer(bytes(row["counts"]), np.int64).tolist()
        model.pair_sizes[part] = entries
        total += singles
    model.pairs, model.discounts = sum(model.pair_sizes), _discounts(total)

    def merge_gains(key: tuple, table: pa.Table) -> pa.Table:
        cells, n = merged(table)
        part = table.column("part")[0].as_py()
        rows = np.zeros((width, 4), np.uint32)
        rows.reshape(-1)[cells.astype(np.int64) - part * width * 4] = n
        store(folder, f"rows-{part}", rows)
        before = np.bincount(np.minimum(rows[:, 3], 5), minlength=6)
        return pa.table({"n": [[*before[1:5].tolist(), int((rows[:, 3] > 2).sum())]]}, schema=pa.schema([("n", pa.list_(pa.int64()))]))

    stored = keep(gains.where("part >= 0").groupBy("part").applyInArrow(merge_gains, "n array<long>"), "rows")
    found = [r["n"] for r in stored.collect()]
    n = np.sum(found, axis=0) if found else np.zeros(5, np.int64)
    model.word_discounts = _discounts(n[:4])
    model.word_backoff = float(np.dot(model.word_discounts, [n[0], n[1], n[4]])) / model.pairs if model.pairs else 1.0
    return model


def _pair_keys(model: PairModel, words: StoredCounts, s: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair hashes of all tokens with their predecessors, then word number, count, predecessor and text offsets.

    A pair's hash mixes the two word numbers and can be undone. The start mark is the number after the last word.
    """
    tokens, offsets = _with_ends(s, s.words(), END)
    number, count = words.find(tokens)
    before = np.empty_like(number)
    before[1:] = number[:-1]
    before[offsets[:-1]] = model.words
    return mix((before.astype(np.uint64) << np.uint64(32)) | (number.astype(np.uint64) & np.uint64(0xFFFFFFFF))), number, count, before, offsets


class _Scorer:
    def __init__(self, model: PairModel):
        self.model = model
        self.words, self.pairs = (StoredCounts(model.folder, name, sizes) for name, sizes in (("words", model.word_sizes), ("pairs", model.pair_sizes)))
        self._open: dict[int, np.ndarray] = {}

    def _part(self, part: int) -> np.ndarray:
        if part not in self._open:
            if len(self._open) >= OPEN_PARTS:
                self._open.clear()
            path = os.path.join(self.model.folder, f"rows-{part}.npy")
            self._open[part] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros((self.model.row_width, 4), np.uint32)
        return self._open[part]

    def _rows(self, numbers: np.ndarray) -> np.ndarray:
        """What is stored for each word; zeros for unknown ones. Only ranges that hold one are touched."""
        out = np.zeros((len(numbers), 4))
        order = np.argsort(numbers)
        order = order[np.searchsorted(numbers[order], 0):]
        part = numbers[order] // self.model.row_width
        for own in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            if len(own):
                first = int(numbers[own[0]]) // self.model.row_width
                out[own] = self._part(first)[numbers[own] - first * self.model.row_width]
        return out

    def score(self, s: TextSlice) -> list[np.ndarray]:
        """Per text: tokens, known tokens, base score and model score."""
        m = self.model
        keys, number, count, before, offsets = _pair_keys(m, self.words, s)
        together = np.where((number >= 0) & (before >= 0), self.pairs.find(keys)[1], 0)
        less = np.array([0.0, *m.discounts])[np.minimum(together, 3)]
        less_word = np.array([0.0, *m.word_discounts])
        preceded = self._rows(number)[:, 3]
        alone = (preceded - less_word[np.minimum(preceded, 3).astype(np.int64)]) / max(m.pairs, 1) + m.word_backoff / (m.words + 1)
        # Every word is followed by a token, so a word's count is also the count of its pairs.
        context = np.concatenate([[0], count[:-1]])
        context[offsets[:-1]] = m.texts
        backoff = self._rows(before)[:, :3] @ np.array(m.discounts or [0.0] * 3)
        seen = context > 0
        chance = np.where(seen, (together - less + backoff * alone) / np.maximum(context, 1), alone)
        base = np.log10((count + 1) / (m.tokens + m.words + 1))
        total = lambda x: np.add.reduceat(x, offsets[:-1])
        return [np.diff(offsets), total((count > 0).astype(np.int64)), total(base), total(np.log10(chance))]


def score(docs: DataFrame, model: PairModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the log10 probability of the text, its end token included; the perplexity is
    ``10 ** (-score / n_tokens)``. ``base_score`` is that of single words with one added to each
    count. A null text is the end token alone. Repeated ids give repeated rows, and columns
    other than the two named ones are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            for s in slices(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(s.first, s.count), *map(pa.array, scorer.score(s))], ["id", *names])

    return (docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("id", id_col))
