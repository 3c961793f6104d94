"""Corpus jobs and the pipeline over the given tables."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casebook.llm import queries
from casebook.llm.bpe import WordTrieEncoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_trie_encoder_equals_the_library(sf01, vocabulary):
    texts = pq.read_table(f"{sf01}/documents.parquet", columns=["text"])["text"].to_pylist()[:300]
    texts += ["", "ΟΔΟΣ İstanbul ﬁ", "aaaaaaaaaaaaaa hahahahaha", "x<|endoftext|>y", "it's 'll 12½", "日本語 👨‍👩‍👧", "a\x85b\xa0c\x1cd"]
    library, own = Tokenizer.from_file(vocabulary), WordTrieEncoder(open(vocabulary).read())
    for (ids, decoded), want in zip(own.encode_batch(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids
        assert decoded == library.decode(want.ids, skip_special_tokens=False)


def test_trie_encoder_takes_very_long_words(vocabulary):
    letters = np.random.default_rng(1).choice(list("etaoinshrdlu"), 200_000)
    texts = ["".join(letters), "a" * 100_001, "ab" * 3 + "".join(letters[:50_000])]
    library, own = Tokenizer.from_file(vocabulary), WordTrieEncoder(open(vocabulary).read())
    for (ids, _), want in zip(own.encode_batch(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids


@pytest.mark.parametrize(("job", "label", "column", "least"), [
    ("document_quality", "quality", "predicted", 0.95), ("document_languages", "lang", "lang_pred", 0.97)])
def test_held_out_accuracy(spark, sf01, job, label, column, least):
    found = getattr(queries, job)(spark, sf01).where("held_out")
    known = spark.read.parquet(f"{sf01}/{'labels' if label == 'quality' else 'documents'}.parquet").select("doc_id", label)
    right = found.join(known, "doc_id").selectExpr(f"avg(int({column} = {label}))").first()[0]
    assert right >= least


def test_pair_model_beats_single_words_on_held_out_texts(spark, sf01):
    base, model = queries.document_perplexity(spark, sf01).where("held_out").selectExpr("sum(base_score)", "sum(score)").first()
    assert model > base


def test_near_duplicate_stage_judges_rows_not_ids(spark, tmp_path):
    # Made-up texts: each letter stands for words that no other text has.
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (3, text("b")), (3, text("c")), (None, text("c")), (None, text("d")), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], "doc_id long, text string, lang string, digest string, row_no int")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    want = [(1, text("a")), (2, text("b")), (3, text("c")), (None, text("d")), (4, None), (5, "")]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in got.collect()))) == sorted(map(str, want))


def test_pipeline_stages_keep_clean_documents_once(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, docs, sf01)
    assert kept.columns == docs.columns
    clean = labels.where("quality = 1")
    assert kept.join(clean, "doc_id").count() >= 0.99 * docs.join(clean, "doc_id").count()
    result = corpus_pipeline.run(spark, sf01)
    assert set(result.columns) == {"doc_id", "ids", "decoded"} and result.count() > 0


def test_pipeline_stages_take_an_empty_table_and_extra_columns(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("*", "1 AS row", "'x' AS _id", "2 AS spans", "3 AS digest").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, sf01)
        assert got.columns == docs.columns and got.isEmpty()
    assert corpus_pipeline.encode_tokens(spark, docs, sf01).isEmpty()
