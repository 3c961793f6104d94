"""Bounded, repeatable samples of labelled texts for fitting models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

T = TypeVar("T")
#: Parts in which each label's first rows are found before they are put together.
PARTS_PER_LABEL = 256


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split that needs no stored state."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str = "doc_id",
                   text_col: str = "text", max_per_label: int | None = None) -> pa.Table:
    """At most ``max_rows`` labelled texts as an Arrow table (id, text, label), sorted by id.

    See :func:`labelled_sample`.
    """
    return _sorted(labelled_sample(docs, labels, max_rows, id_col, text_col, max_per_label).toArrow())


def _sorted(sample: pa.Table) -> pa.Table:
    return sample.sort_by([("id", "ascending"), ("text", "ascending")])


def fit_in_task(sample: DataFrame, train: Callable[[pa.Table], T]) -> T:
    """Train on a bounded sample in one task, so that only the model comes to the driver.

    ``train`` gets the rows sorted by id, an empty table included.
    """
    schema = sample.limit(0).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(_sorted(rows)))], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(bytes(found["model"])) if found else train(schema.empty_table())


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text", max_per_label: int | None = None) -> DataFrame:
    """At most ``max_rows`` labelled texts (id, text, label).

    ``labels`` has the id and ``label``. A hash of the id chooses the rows, so reruns agree and no
    source or label is preferred. Only the chosen ids, bounded by ``max_rows``, are broadcast to
    the scan of the texts.

    With ``max_per_label``, the labels give rows in turn, each at most so many, until there are
    ``max_rows``. A rare label is then in the sample unless there are more labels than ``max_rows``.
    """
    known = labels.select(F.col(id_col).alias("id"), "label").dropna().groupBy("id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    if max_per_label is not None:
        # No task gets all rows of a frequent label: its parts are cut to the limit first.
        known = known.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS_PER_LABEL)))
        for group in (["label", "part"], ["label"]):
            turn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
            known = known.withColumn("turn", turn).where(F.col("turn") <= max_per_label)
        order = [F.col("turn"), *order]
    chosen = known.orderBy(*order).limit(max_rows).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")
