"""How corpus filters act together: what each removes, alone and after the others, in every order.

Words are numbered by a dictionary of the whole corpus, and the documents become rows of a sparse
document-term matrix, written in shards of neighbouring rows (compressed sparse rows). A row's sum is the
number of words and its non-zero cells are the distinct ones, which decides the two word filters. The
other filters are flags from the texts. Documents that fail the same filters are then counted
together, and every order of the filters is worked out on those few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.components import keep
from casebook.llm.hash_arrays import StoredCounts, count_words
from casebook.llm.hashing import slices

#: The filters by letter; a document fails A with fewer than 100 words, B if under 80% of its words are
#: distinct, C if over 10% of its characters are capitals A-Z, D with any of the symbols, and E as a copy of
#: the text of a smaller id.
FILTERS = "ABCDE"
LEAST_WORDS = 100
DISTINCT_PERCENT = 80
CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
_ROW = "struct<id:bigint,part:string,digest:string,capitals:boolean,symbols:boolean>"


def term_matrix(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Shards of the document-term matrix: ``rows`` describes the documents, whose cells are
    ``columns`` (word numbers) and ``counts`` from ``bounds[i]`` to ``bounds[i + 1]``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > CAPITALS_PERCENT * F.char_length(text)
    rows = docs.select(text.alias("text"), F.struct(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), capitals.alias("capitals"), text.rlike(SYMBOLS).alias("symbols")).alias("row"))
    folder, sizes = count_words(rows, "text", "dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = StoredCounts(folder, "words", sizes)
        for batch in batches:
            for s in slices(batch.column(0)):
                column = dictionary.find(s.words())[0]
                row = np.repeat(np.arange(s.count), np.diff(s.word_offsets))
                order = np.lexsort((column, row))
                column, row = column[order], row[order]
                first = np.flatnonzero((np.diff(column, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
                counts = np.diff(first, append=len(column)).astype(np.int32)
                bounds = np.searchsorted(row[first], np.arange(s.count + 1)).astype(np.int32)
                one = lambda values: pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), pa.array(values))
                described = batch.column(1).slice(s.first, s.count)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.array([0, s.count], np.int32), described),
                                                  one(bounds), one(column[first]), one(counts)], ["rows", "bounds", "columns", "counts"])

    return keep(rows.mapInArrow(run, f"rows array<{_ROW}>, bounds array<int>, columns array<long>, counts array<int>"), "matrix")


def _row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in range(batch.num_rows):
            rows, bounds, counts = (batch.column(c)[shard].values for c in range(3))
            sums, bounds = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)]), bounds.to_numpy()
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(sums[bounds])), pa.array(np.diff(bounds).astype(np.int64))],
                                             ["row", "words", "distinct_words"])


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``failed`` (bit k for the k-th of ``FILTERS``) for every row.

    A null text is empty and a null part the empty string. Of equal texts, the rows with the
    smallest id pass filter E; rows without an id pass it too.
    """
    measured = (term_matrix(docs, id_col, text_col, part_col).select("rows", "bounds", "counts")
                .mapInArrow(_row_sums, f"row {_ROW}, words long, distinct_words long").select("row.*", "words", "distinct_words"))
    # Rows meet the first of their text by text and id, so a text with many copies is not one group.
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    measured = measured.join(first, ["digest", "id"], "left")
    fails = [F.col("words") < LEAST_WORDS, 100 * F.col("distinct_words") < DISTINCT_PERCENT * F.col("words"),
             F.col("capitals"), F.col("symbols"), F.col("first").isNull() & F.col("id").isNotNull()]
    return measured.select("id", "part", sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0)).alias("failed"))


def _steps() -> Column:
    """Every step of every order of the filters: the order, the step, its filter's bit and the earlier ones' bits."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[k] for k in order)
        steps += [f"named_struct('filter_order', '{name}', 'step', {i + 1}, 'own', {1 << k}, 'earlier', {sum(1 << j for j in order[:i])})"
                  for i, k in enumerate(order)]
    return F.expr(f"explode(array({', '.join(steps)}))")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``: what the step's filter does to the part's documents.

    ``kept`` pass this and all earlier steps, ``removed`` fail here, ``redundant`` fail the filter but were
    removed earlier, ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` are removed here and
    labelled so, and ``shapley`` adds up what the filter removes over all orders. ``labels`` has the
    id, ``quality`` and ``toxic``; of labels that repeat an id the largest values count. An empty table
    gives no rows, and other columns are not read.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    n = lambda condition: F.coalesce(F.count_if(condition), F.lit(0))
    counts = (failed_filters(docs, id_col, text_col, part_col).join(known, "id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), n(F.col("quality") == 1).alias("good"), n(F.col("toxic") == 1).alias("toxic")))
    counts = keep(counts, "failed-together").withColumn("at", _steps()).select("part", "failed", "n", "good", "toxic", "at.*")
    own, earlier = (F.col("failed").bitwiseAND(F.col(c)) != 0 for c in ("own", "earlier"))
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).alias
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.col("n") * (F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    return counts.groupBy("part", "filter_order", "step").agg(
        total(~own & ~earlier)("kept"), total(own & ~earlier)("removed"), total(own & earlier)("redundant"),
        total(F.col("failed") == F.col("own"))("unique_fails"), total(own & ~earlier, "good")("good_lost"),
        total(own & ~earlier, "toxic")("toxic_lost"), F.sum(F.when(own, share).otherwise(0)).alias("shapley"))
