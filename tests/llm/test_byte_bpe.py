"""Byte-level encoding: cutting long texts changes no id, and decoding gives the text back."""

import os
import random

import pytest

from casebook.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_cut_texts_have_the_ids_of_whole_ones(ranks, monkeypatch):
    encoder = byte_bpe.ByteEncoder(open(ranks).read())
    whole = encoder.encode
    draw = random.Random(3)
    letters = [" ", " ", "\n", "\t", "a", "b", "'s", "'re", "1", "#", "é", "　", "\x1c", "\x85", "日", "½"]
    texts = ["".join(draw.choice(letters) * draw.choice([1, 1, 1, 9]) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    want = [whole(t).tolist() for t in texts]
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARACTERS", 7)
    monkeypatch.setattr(byte_bpe, "_LONG_BLANK", byte_bpe.regex.compile(byte_bpe._LONG_BLANK.pattern.replace("50000", "7")))
    assert [encoder.encode(t).tolist() for t in texts] == want


def test_odd_rows_round_trip(spark, ranks):
    texts = ["", None, "hello  world\n", "<|endoftext|>", "\n" * 700_000 + "x", " " * 400_000, "a" * 300_000, ("ab " + "\n" * 60_000) * 3, "👨‍👩‍👧 ½"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = byte_bpe.encode(docs, ranks)
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert sorted((r["doc_id"], bytes(r["decoded"])) for r in got.collect()) == sorted((i // 2, (t or "").encode()) for i, t in enumerate(texts))
    assert byte_bpe.encode(docs.where("false"), ranks).isEmpty()
