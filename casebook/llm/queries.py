"""Corpus jobs over the ``documents``, ``labels`` and ``pages`` tables of a data folder.

Each takes ``(spark, data_dir)``, runs one operator of this package over the whole table with its
production settings, and returns one row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import (bpe, byte_bpe, filter_audit, fingerprints, kneser_ney, language, lexical_search, mixing, near_duplicates,
                          personal_data, quality_classifier, quality_rules, web_archive)
from casebook.llm.samples import id_remainder
from casebook.llm.shipping import ship_package
from casebook.session import checkpoint_dir
from casebook.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(ship_package(spark), data_dir, "documents")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group to keep."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def _held_out() -> Column:
    return id_remainder("doc_id", 4) == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by the subword-embedding classifier.

    Documents whose id hashes to remainder 2 are held out of the training, for measuring it.
    """
    docs = _documents(spark, data_dir)
    model = quality_classifier.fit(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    return quality_classifier.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= quality_classifier.KEEP_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text they decode to.

    Uses ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(_documents(spark, data_dir), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; those that hash to remainder 2 are held out."""
    docs = _documents(spark, data_dir)
    model = language.fit(docs.where(~_held_out()))
    return language.identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted measures and the verdict of the quality rules for each document."""
    docs = _documents(spark, data_dir)
    model = quality_rules.fit(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(docs, model)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document, with counts per kind of the strictly matched ones."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("strict", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(text("strict").cast("binary"), 256).alias("base_sha256"),
                        text(F.array_sort(F.concat("strict", "added"))).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprint of each document, tried against an edited text and the next document."""
    return fingerprints.compare_with_edits(_documents(spark, data_dir))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2 and 1 takes."""
    _, summary = mixing.mix_sources(_documents(spark, data_dir))
    return summary.select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and describe the records read back."""
    path = os.path.join(checkpoint_dir(spark), f"pages-{uuid.uuid4().hex}")
    web_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "verified")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a word-pair model of the corpus.

    Documents whose id hashes to remainder 2 of 7 are held out of the counts, for measuring the model.
    """
    docs = _documents(spark, data_dir)
    held_out = id_remainder("doc_id", 7) == 2
    model = kneser_ney.train(docs.where(~held_out))
    return kneser_ney.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five corpus filters remove from each language, at every step of every order."""
    return filter_audit.audit_filters(_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the corpus that are closest to each benchmark item by their terms."""
    return lexical_search.search(lexical_search.build_index(_documents(spark, data_dir)), read_table(spark, data_dir, "benchmark"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token count of each document and digests of its ids and of the bytes they decode to.

    Uses ``byte_bpe_50k.tiktoken`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_bpe.encode(_documents(spark, data_dir), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
