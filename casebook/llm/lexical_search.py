"""Ranked lexical search with a sharded inverted index and Block-Max MaxScore.

Indexing: each task cuts its documents into shards of bounded size. A shard has one row per term with
the term's postings in compressed blocks, the highest impact of the list and that of every block,
and one row without a term for its documents.

Searching: the rows of the wanted terms meet by shard. A shard takes an item's lists from the highest
bound down. While the bounds that are left could still lift an unseen document into the best k, a list
is essential and is read whole. After that only the documents found so far matter: the bound of the
block that would hold a document rejects most of them before the block is decompressed. The best k
of the shards are merged.

The impact of a term with ``tf`` occurrences in a document is ``10**9 * tf div (1000 * tf + 8 * m)``,
where m grows from 10 with the document's length against the average. A document's score is the sum
of the impacts times the weights of the terms, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.components import keep
from casebook.llm.hashing import TextSlice, slices

#: Runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Term occurrences in a shard; a longer document is a shard of its own.
SHARD_TERMS = 1 << 22
BLOCK = 128
#: Terms of items that are searched for together.
QUERY_TERMS = 1 << 19
_INDEX = "shard long, term long, df int, top int, lasts array<int>, tops array<int>, ends array<int>, data binary"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_slices(texts: pa.Array) -> Iterator[TextSlice]:
    """Slices whose words are the terms of the texts: letters folded, everything between terms blank."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if data is not None and len(texts):
        folded = _FOLDED[np.frombuffer(data, np.uint8)]
        texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(folded)], offset=texts.offset)
    return slices(texts)


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class Index:
    """The written index and the two numbers that hold for all of it."""

    rows: DataFrame
    texts: int        # documents with a term
    occurrences: int  # of all terms in all documents

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.texts + 2) / (2 * df + 1)))


def _packed(diffs: np.ndarray, tfs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of postings as bytes, and where each ends; a block's first byte has its two number widths."""
    counts = np.diff(starts, append=len(diffs))
    owner = np.repeat(np.arange(len(starts)), counts)
    inside = np.arange(len(diffs)) - starts[owner]
    width = lambda x: np.array([1, 2, 4, 4])[np.searchsorted([1 << 8, 1 << 16, 1 << 32], np.maximum.reduceat(x, starts), "right")]
    widths = width(diffs), width(tfs)
    ends = np.cumsum(1 + counts * (widths[0] + widths[1]))
    begins = np.concatenate([[0], ends[:-1]])
    out = np.zeros(ends[-1], np.uint8)
    out[begins] = widths[0] * 8 + widths[1]
    for values, own, base in ((diffs, widths[0], begins + 1), (tfs, widths[1], begins + 1 + counts * widths[0])):
        at = base[owner] + inside * own[owner]
        for byte in range(4):
            some = own[owner] > byte
            out[at[some] + byte] = values[some] >> 8 * byte & 255
    return out, ends


def _shard(number: int, ids: list[int], terms: np.ndarray, docs: np.ndarray, texts: int, occurrences: int) -> Iterator[pa.RecordBatch]:
    """The rows of one shard, from all term occurrences in order of document."""
    lengths = np.bincount(docs, minlength=len(ids))
    # In Python's whole numbers, which have no upper limit.
    distinct, which = np.unique(lengths, return_inverse=True)
    m = np.array([10 + 90 * int(n) * texts // max(occurrences, 1) for n in distinct], np.int64)[which]
    table = np.stack([np.array(ids, np.int64), m])
    one = lambda kind, *values: pa.array(values, kind)
    ints = pa.list_(pa.int32())
    names = [part.split()[0] for part in _INDEX.split(", ")]
    yield pa.RecordBatch.from_arrays([one(pa.int64(), number), one(pa.int64(), None), one(pa.int32(), len(ids)), one(pa.int32(), 0),
                                      *[one(ints, [])] * 3, one(pa.binary(), table.tobytes())], names)
    if not len(terms):
        return
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], docs[order]
    new_term = np.concatenate([[True], terms[1:] != terms[:-1]])
    first = np.flatnonzero(new_term | np.concatenate([[True], docs[1:] != docs[:-1]]))
    tfs, docs, new_term = np.diff(first, append=len(terms)), docs[first].astype(np.int64), new_term[first]
    lists = np.flatnonzero(new_term)
    dfs = np.diff(lists, append=len(docs))
    blocks = np.flatnonzero((np.arange(len(docs)) - np.repeat(lists, dfs)) % BLOCK == 0)
    lasts = docs[np.append(blocks[1:], len(docs)) - 1]
    impacts = impact(tfs, m[docs])
    data, ends = _packed(np.repeat(lasts, np.diff(blocks, append=len(docs))) - docs, tfs, blocks)
    of_list = np.searchsorted(blocks, np.append(lists, len(docs)))  # a list's first block
    begins = np.concatenate([[0], ends])[of_list]
    near_ends = ends - np.repeat(begins[:-1], np.diff(of_list))
    per_block = lambda x: pa.ListArray.from_arrays(of_list.astype(np.int32), pa.array(x.astype(np.int32)))
    rows = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(lists), number)), pa.array(terms[first][lists].view(np.int64)), pa.array(dfs.astype(np.int32)),
        pa.array(np.maximum.reduceat(impacts, lists).astype(np.int32)), per_block(lasts), per_block(np.maximum.reduceat(impacts, blocks)),
        per_block(near_ends), pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data)])], names)
    for at in range(0, rows.num_rows, 1 << 16):
        yield rows.slice(at, 1 << 16)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_terms: int = SHARD_TERMS) -> Index:
    """Index every row with an id; a null text has no terms.

    Ids are whole numbers. Rows that repeat an id are documents of their own, and columns other
    than the two named ones are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TERM)).cast("long")
    texts, occurrences = rows.select(size.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of one task follow each other, apart from those of all other tasks.
        number = TaskContext.get().partitionId() << 32
        ids, held, owners, n = [], [], [], 0
        for batch in batches:
            own = batch.column(0).to_pylist()
            for s in term_slices(batch.column(1)):
                held.append(s.words())
                owners.append(np.repeat(np.arange(len(ids), len(ids) + s.count, dtype=np.int32), np.diff(s.word_offsets)))
                ids += own[s.first:s.first + s.count]
                n += len(held[-1])
                if n >= shard_terms:
                    yield from _shard(number, ids, np.concatenate(held), np.concatenate(owners), texts, occurrences)
                    number, ids, held, owners, n = number + 1, [], [], [], 0
        if ids:
            yield from _shard(number, ids, np.concatenate(held), np.concatenate(owners), texts, occurrences)

    return Index(keep(rows.mapInArrow(run, _INDEX), "index"), texts, occurrences)


class Shard:
    """The lists of one shard that hold wanted terms."""

    def __init__(self, rows: pa.Table):
        known = pc.is_valid(rows.column("term"))
        self.ids, self.m = np.frombuffer(rows.filter(pc.invert(known)).column("data")[0].as_py(), np.int64).reshape(2, -1)
        lists = rows.filter(known).sort_by("term").combine_chunks()
        self.terms, self.tops = (lists.column(c).to_numpy() for c in ("term", "top"))
        self._columns = [lists.column(c) for c in ("lasts", "tops", "ends", "data")]
        self._lists: dict[int, tuple] = {}
        self._blocks: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def list_of(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, memoryview]:
        """Last document and highest impact of each block, where it ends, and the bytes."""
        if row not in self._lists:
            lasts, tops, ends, data = (c[row] for c in self._columns)
            self._lists[row] = (*(x.values.to_numpy() for x in (lasts, tops, ends)), memoryview(data.as_buffer()))
        return self._lists[row]

    def block(self, row: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a block."""
        key = row, number
        if key not in self._blocks:
            lasts, _, ends, data = self.list_of(row)
            start = int(ends[number - 1]) if number else 0
            widths = divmod(data[start], 8)
            count = (int(ends[number]) - start - 1) // sum(widths)
            diffs = np.frombuffer(data, f"<u{widths[0]}", count, start + 1)
            tfs = np.frombuffer(data, f"<u{widths[1]}", count, start + 1 + count * widths[0]).astype(np.int64)
            docs = int(lasts[number]) - diffs.astype(np.int64)
            self._blocks[key] = docs, impact(tfs, self.m[docs])
        return self._blocks[key]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest-scoring documents, equal scores by id."""
        rows = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        some = (self.terms[rows] == terms) & (weights > 0) if len(self.terms) else np.zeros(len(terms), bool)
        rows, weights = rows[some], weights[some].astype(np.int64)
        bounds = weights * self.tops[rows]
        order = np.argsort(-bounds, kind="stable")
        rows, weights, bounds = rows[order], weights[order], bounds[order]
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what this list and all after it can add
        scores = np.zeros(len(self.ids), np.int64)
        # A document whose score can't reach the k-th best one so far is out.
        least = lambda x: max(int(np.partition(x, len(x) - k)[len(x) - k]), 1) if len(x) >= k else 1
        limit, at = 1, 0
        while at < len(rows) and left[at] >= limit:
            for number in range(len(self.list_of(rows[at])[0])):
                docs, impacts = self.block(rows[at], number)
                scores[docs] += weights[at] * impacts
            limit, at = least(scores), at + 1
        found = np.flatnonzero(scores + left[at] >= limit) if at else np.zeros(0, np.int64)
        for row, weight, after in zip(rows[at:], weights[at:], left[at + 1:], strict=True):
            lasts, tops, _, _ = self.list_of(row)
            place = np.searchsorted(lasts, found)
            more = np.where(place < len(lasts), tops[np.minimum(place, len(lasts) - 1)], 0)
            open_ = scores[found] + weight * more + after >= limit
            found, place = found[open_], place[open_]
            for number in np.unique(place[place < len(lasts)]):
                docs, impacts = self.block(row, number)
                own = found[place == number]
                hit = np.minimum(np.searchsorted(docs, own), len(docs) - 1)
                scores[own] += np.where(docs[hit] == own, weight * impacts[hit], 0)
            limit = max(limit, least(scores[found]))
        found = found[scores[found] >= limit]
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in term_slices(batch.column(1)):
            terms = pa.ListArray.from_arrays(s.word_offsets.astype(np.int32), pa.array(s.words().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(s.first, s.count), terms], ["item", "terms"])


def search(index: Index, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents with a score above 0.

    Equal scores rank by ascending document id. Rows that repeat an item's id, null included, are
    one item with the terms of all of them. An item without terms, or whose terms no document has,
    gives no rows. Items are searched for in blocks of bounded size.
    """
    kind = items.schema[id_col].dataType.simpleString()
    terms = (items.select(id_col, text_col).mapInArrow(_item_terms, f"item {kind}, terms array<long>")
             .select("item", F.explode("terms").alias("term")).distinct())
    wanted = keep(terms.groupBy("item").agg(F.sort_array(F.collect_list("term")).alias("terms")), "items")
    blocks = max(1, -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS))
    best = [_search_block(index, wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k, kind) for b in range(blocks)]
    found = best[0]
    for more in best[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(id_col), "rank", "doc_id", "score")


def _search_block(index: Index, wanted: DataFrame, k: int, kind: str) -> DataFrame:
    spark = wanted.sparkSession
    terms = wanted.select(F.explode("terms").alias("term")).distinct()
    # The row without a term has a shard's documents.
    named = terms.union(spark.sql("SELECT CAST(NULL AS bigint)")).toDF("wanted")
    lists = index.rows.join(F.broadcast(named), F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
    dfs = lists.where("term IS NOT NULL").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    weights = {t: index.weight(df) for t, df in zip(*(c.to_pylist() for c in dfs.columns), strict=True)}
    items = wanted.toArrow()
    texts = [(item, np.array([t for t in own if t in weights], np.int64)) for item, own in zip(*(c.to_pylist() for c in items.columns), strict=True)]
    shared = spark.sparkContext.broadcast([(item, own, np.array([weights[t] for t in own.tolist()], np.int64)) for item, own in texts if len(own)])
    item_type = items.schema.field("item").type

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        shard = Shard(rows)
        out = [(item, *shard.best(own, weight, k)) for item, own, weight in shared.value]
        counts = [len(ids) for _, ids, _ in out]
        none = [np.zeros(0, np.int64)]
        return pa.table({"item": pa.array([item for (item, _, _), n in zip(out, counts, strict=True) for _ in range(n)], item_type),
                         "doc_id": np.concatenate([x[1] for x in out] or none), "score": np.concatenate([x[2] for x in out] or none)})

    return lists.groupBy("shard").applyInArrow(run, f"item {kind}, doc_id long, score long")
