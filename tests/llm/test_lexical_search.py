"""Ranked search against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from casebook.llm import lexical_search
from casebook.llm.lexical_search import build_index, search

TERM = re.compile(lexical_search.TERM)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return [t.translate(_LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, k=10):
    counted = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    texts, occurrences = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * texts // max(occurrences, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("shard_terms", [lexical_search.SHARD_TERMS, 3000])
def test_search_equals_brute_force(spark, monkeypatch, shard_terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 150)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(30000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(700)]
    # Copies, ties, repeated and missing ids, other scripts, separators, nothing at all, and one very long text.
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(7, docs[7][1]), (None, text(20)), (2000, None), (2001, ""), (2002, "...  !"),
             (2003, "Ünï-côde, W1_w2'W3 日本語"), (2004, "w1 " * 70_000 + text(30_000)), (-5, "w2 w3")]
    items = [(i, text(draw.randint(1, 40))) for i in range(40)] + [(50, "W1 w1 W1"), (51, None), (52, "unheard-of"), (53, "日本語 CôDE"), (None, "w2"), (3, "w9")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = search(build_index(frame, shard_terms=shard_terms), spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(docs, items), key=str)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(build_index(docs.where("false")), items).isEmpty()
    assert search(build_index(docs), items.where("false")).isEmpty()
