"""From raw documents to token ids: a training-corpus pipeline in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Stages before the last keep
the columns of ``documents``; their results are written as Parquet and read again, so a stage
starts from files and not from a long plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import bpe, mixing, near_duplicates, personal_data, quality_classifier
from casebook.llm.components import keep
from casebook.llm.shipping import ship_package
from casebook.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, read_table(ship_package(spark), data_dir, "labels"))
    return docs.where(quality_classifier.scorer(spark, model)(F.col("text")) >= quality_classifier.KEEP_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicate texts: the one with the smallest id.

    Texts are compared as such, whatever ids they share: of rows with equal id and text one stays,
    and different texts under one id are judged apart. A row without an id stays only where no
    row of its group has one.
    """
    ship_package(spark)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    single = docs.select("doc_id", digest.alias("digest"), F.struct(*docs.columns).alias("row")).groupBy("doc_id", "digest").agg(F.min("row").alias("row"))
    # Written at once, so that the numbers stay the same for all later reads.
    rows = keep(single.withColumn("row_no", F.monotonically_increasing_id()), "single-rows")
    found = near_duplicates.near_duplicates(rows.select("row_no", "row.text"), "row_no").select("row_no", "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest", "row_no")
    first = rows.select("row_no", place.alias("place")).join(found, "row_no").groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(first.select(F.col("first.row_no").alias("row_no")), "row_no", "left_semi").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target weights."""
    ship_package(spark)
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text they decode to."""
    ship_package(spark)
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
