"""Corpus operators on small built rows, against plain computations of the same results."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from casebook.llm import (fingerprints, kneser_ney, language, mixing, near_duplicates, personal_data, quality_classifier,
                          quality_rules, web_archive)
from casebook.llm.hashing import mix, slices, unmix
from casebook.llm.shipping import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string, id string, n_words string, source string, lang string"


def sentence(seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(words))


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for p in places:
        words[p] = "CHANGED"
    return " ".join(words)


BASE = sentence(1, 100)
#: Made-up rows: copies, near copies, null, empty, blank, short and very long texts. Several extra
#: columns carry names that the operators use themselves.
TEXTS = [BASE, BASE.upper(), edited(BASE, 10), edited(BASE, 10, 50), edited(BASE, 3, 20, 40, 60, 80), sentence(2), None, "", " \n\t ",
         "one", "One", "two words", "é à ü ñ\né à ü ñ\n\né", sentence(3, 20_000), "x " * 3000, "a\x00b", sentence(4) + "\n\n" + sentence(5)]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "s", "x", "n", None if i % 5 == 4 else f"src{i % 3}", "en") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    rows = [r.asDict() for r in df.collect()]
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def words(text):
    return WORD.findall(text or "")


def test_mix_can_be_undone():
    x = np.random.default_rng(0).integers(0, 1 << 63, 1000, dtype=np.uint64)
    assert np.array_equal(unmix(mix(x)), x)


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    got = by_id(near_duplicates.near_duplicates(docs))
    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == component
    assert [got[i]["n_shingles"] for i in range(len(TEXTS))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_in_one_large_group(spark):
    """Hundreds of edited copies of one text, many just under the limit with each other.

    Some have a single link, which leads to no pivot; all must have the component of all pairs.
    """
    ship_package(spark)
    rng = np.random.default_rng(9)
    base = sentence(7, 150)
    texts = [edited(base, *rng.choice(150, rng.integers(0, 9), replace=False)) for _ in range(300)]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = root(a), root(b)
                component[max(x, y)] = min(x, y)
    got = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["component_id"] for i in range(len(texts))] == [root(i) for i in range(len(texts))]


def test_fingerprints_compare_texts_with_edits(docs, empty):
    got = by_id(fingerprints.compare_with_edits(docs))
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == sha256(changed.encode()).hexdigest()
        assert got[i]["fingerprint"] == fingerprints.fingerprint(text)
        assert got[i]["edited_fingerprint"] == fingerprints.fingerprint(changed)
        assert 0 <= got[i]["near_next"] <= 1 and (got[i]["near_edited"] == 1) == (changed == text)
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_fingerprints_cross_ranges_and_locate_edits(docs, spark):
    ids = [5, 1023, 1024, 5000, -3]
    got = by_id(fingerprints.compare_with_edits(spark.createDataFrame([(i, f"text of {i}") for i in ids], "doc_id long, text string")))
    order = sorted(ids)
    for a, b in zip(order, order[1:] + order[:1], strict=True):
        text, following = f"text of {a}", f"text of {b}"
        half = len(text) // 2
        assert got[a]["edited_sha256"] == sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    left, right = (fingerprints.fingerprint(t) for t in ("a.\nb.\n\nc.", "a.\nB.\n\nc.\nd."))
    assert fingerprints.differing_paragraphs(left, right) == [(0, 1), (1, 1)]


def test_fingerprint_ranges_are_even_however_the_ids_lie(spark):
    ids = [int(x) for x in np.unique(np.random.default_rng(3).integers(-2**63, 2**63 - 1, 3000))] + list(range(7000, 10_000))
    df = spark.createDataFrame([(i, f"text of {i}") for i in ids], "doc_id long, text string")
    sizes = [r["count"] for r in fingerprints._with_ranges(df.withColumnRenamed("doc_id", "id")).groupBy("range").count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 3 * fingerprints.ROWS_PER_RANGE
    got, order = by_id(fingerprints.compare_with_edits(df)), sorted(ids)
    assert len(got) == len(ids)
    for a, b in zip(order, order[1:] + order[:1], strict=True):
        text, following = f"text of {a}", f"text of {b}"
        half = len(text) // 2
        assert got[a]["edited_sha256"] == sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()


def test_rule_measures_match_plain_counts(docs, empty):
    texts, labels = pa.array([sentence(i) for i in range(20)] + [sentence(i) + " ### $$$" for i in range(20)]), [1] * 20 + [0] * 20
    model = quality_rules.train(texts, np.array(labels))
    got = by_id(quality_rules.apply_rules(docs, model))
    for i, text in enumerate(TEXTS):
        w, seen, repeated = words(text), set(), 0
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        for line in (text or "").split("\n"):
            if words(line):
                repeated += line in seen
                seen.add(line)
        want = [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)]
        assert [got[i][k] for k in quality_rules.MEASURES] == want
        assert got[i]["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert quality_rules.apply_rules(empty, model).count() == 0


def test_quality_classifier_scores_odd_rows(docs, empty):
    one_label = quality_classifier.train(pa.array(["a", "b"]), np.array([1, 1]))
    assert one_label.scores(pa.array(["c", None]))[0] > 0.5
    model = quality_classifier.train(pa.array([sentence(i) for i in range(30)] + [sentence(i).upper() for i in range(30)]), np.array([1] * 30 + [0] * 30))
    got = by_id(quality_classifier.score(docs, model))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert got[0]["score"] > 0.7 > got[1]["score"]
    assert quality_classifier.score(empty, model).count() == 0


def test_language_of_texts_without_letters_is_unknown(docs, empty, spark):
    model = language.train(pa.array(["the cat and the dog " * 3, "der hund und die katze " * 3] * 5), ["en", "de"] * 5)
    rows = [(0, "the dog and the cat"), (1, "die katze und der hund"), (2, None), (3, "12 :-) 34"), (4, "")]
    got = by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [got[i]["lang_pred"] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert language.identify(empty, model).count() == 0
    nothing = language.fit(empty)
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_thousands_of_tiny_texts_make_small_matrices(spark):
    texts = pa.array(["ab", "é", None, ""] * 2500)
    parts = list(slices(texts, lower=True, max_texts=language.MATRIX_TEXTS))
    assert sum(s.count for s in parts) == len(texts) and max(s.count for s in parts) == language.MATRIX_TEXTS
    model = language.train(pa.array(["abab", "éé"]), ["x", "y"])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts.to_pylist())], "doc_id long, text string")
    counts = {r["lang_pred"]: r["count"] for r in language.identify(df, model).groupBy("lang_pred").count().collect()}
    assert counts == {"x": 2500, "y": 2500, "und": 5000}


def test_rare_language_is_learned(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(400)] + [(i, "der hund und die katze", "de") for i in range(400, 403)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.identify(df, language.fit(df, max_rows=8)))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)


def test_pair_model_matches_the_formula(docs, empty):
    texts = [[w for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))] + ["</s>"] for t in TEXTS]
    model = kneser_ney.train(docs)
    got = by_id(kneser_ney.score(docs, model))
    count = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(["<s>", *t], t))
    before = Counter(w for _, w in pairs)
    assert (model.tokens, model.words, model.pairs) == (count.total(), len(count), len(pairs))
    discount, word_discount = [0, *model.discounts], [0, *model.word_discounts]
    followed = Counter()
    for (v, _), n in pairs.items():
        followed[v] += discount[min(n, 3)]
    rest = sum(word_discount[min(n, 3)] for n in before.values()) / len(pairs)
    alone = lambda w: (before[w] - word_discount[min(before[w], 3)]) / len(pairs) + rest / (len(count) + 1)
    for i, t in enumerate(texts):
        chance = [(pairs[v, w] - discount[min(pairs[v, w], 3)] + followed[v] * alone(w)) / (len(texts) if v == "<s>" else count[v])
                  for v, w in zip(["<s>", *t], t)]
        assert got[i]["n_tokens"] == len(t) == got[i]["n_known"]
        assert math.isclose(got[i]["score"], sum(map(math.log10, chance)), rel_tol=1e-9)
    untrained = kneser_ney.train(empty)
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in kneser_ney.score(docs, untrained).collect())


def test_mix_meets_targets_and_repeats(docs, empty):
    mix_rows, summary = mixing.mix_sources(docs)
    got = by_id(summary)
    taken, target = Counter(), {}
    for i, r in got.items():
        assert r["size"] == len(words(TEXTS[i])) and r["taken"] <= 3 * r["size"]
        taken[r["source_no"]] += r["taken"]
        target[r["source_no"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert math.isclose(sum(target.values()), sum(r["size"] for r in got.values()))
    again = by_id(mixing.mix_sources(docs)[1])
    assert again == got
    assert mix_rows.groupBy().sum("words").first()[0] == sum(taken.values())
    assert mixing.mix_sources(empty)[1].count() == 0
    sizes = docs.sparkSession.createDataFrame([("a", 100), ("b", 10), (None, 0)], "source string, size long")
    assert [r["target"] for r in mixing.plan_targets(sizes, [1, 1, 1]).orderBy("source_no").collect()] == [80.0, 30.0, 0.0]


def test_blocks_of_very_large_sources(spark):
    cases = [(10**12 + 7, 10**9 + 1, 10**12), (3 * 10**14, 3 * 10**11 - 1, 2 * 10**14 + 5), (10, 3, 9)]
    got = spark.createDataFrame(cases, "length long, n_slots long, word long").withColumn("block", mixing.block_of("word"))
    for r in got.withColumns({"start": mixing.first_word("block"), "stop": mixing.first_word("block + 1")}).collect():
        assert r["block"] == ((r["word"] + 1) * r["n_slots"] - 1) // r["length"]
        assert r["start"] == r["block"] * r["length"] // r["n_slots"] <= r["word"] < r["stop"]


def test_archive_gives_records_back(spark, tmp_path):
    rows = [(1, "http://a.example.org", "same"), (2, None, "same"), (3, "http://b.example.org", None), (4, "x", ""), (5, "y", "é" * 1000)]
    path = f"{tmp_path}/archive"
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in web_archive.read_archive(spark, path).collect()}
    assert [bytes(got[i]["payload"]) for i, _, _ in rows] == [(h or "").encode() for _, _, h in rows]
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in range(1, 6)] == [
        ("response", None), ("revisit", "1"), ("response", None), ("revisit", "3"), ("response", None)]
    assert got[3]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert all(r["verified"] for r in got.values())
    assert bytes(got[1]["record"]).endswith(b"Content-Length: 4\r\n\r\nsame\r\n\r\n")
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_archive_measures_the_rebuilt_record(spark, tmp_path):
    path, damaged = f"{tmp_path}/archive", f"{tmp_path}/damaged"
    web_archive.write_archive(spark.createDataFrame([(1, "u", "page"), (2, "u", "page"), (3, "u", "other")], "page_id long, url string, html string"), path)
    # Damaged on purpose for the test: page 1's header gives a wrong length for its content.
    headers = spark.read.parquet(f"{path}/headers")
    headers.selectExpr("page_id", "digest", "if(page_id = 1, replace(header, 'Content-Length: 4', 'Content-Length: 5'), header) AS header").write.parquet(f"{damaged}/headers")
    spark.read.parquet(f"{path}/payloads").write.parquet(f"{damaged}/payloads")
    verified = lambda folder: {r["page_id"]: r["verified"] for r in web_archive.read_archive(spark, folder).select("page_id", "verified").collect()}
    assert verified(path) == {1: True, 2: True, 3: True}
    assert verified(damaged) == {1: False, 2: True, 3: True}


def test_archive_keeps_pages_without_id_and_repeated_rows(spark, tmp_path):
    rows = [(None, "own"), (None, "shared"), (7, "shared"), (None, "twice"), (None, "twice"), (1, "again"), (1, "again"), (1, "again"),
            (2, "again"), (3, "first"), (3, "second"), (None, None)]
    path = f"{tmp_path}/archive"
    web_archive.write_archive(spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string"), path)
    got = web_archive.read_archive(spark, path).collect()
    assert Counter((r["page_id"], bytes(r["payload"])) for r in got) == Counter((i, (h or "").encode()) for i, h in rows)
    assert all(r["verified"] and r["record"] for r in got)
    assert {(r["page_id"], bytes(r["payload"]), r["refers_to"]) for r in got if r["record_type"] == "revisit"} == {
        (None, b"shared", "7"), (2, b"again", "1")}
    assert spark.read.parquet(f"{path}/payloads").count() == len({h for _, h in rows})


def test_personal_data_is_found_and_redacted(spark, docs, empty):
    # Addresses and numbers are made up for the test; the card number only passes the checksum.
    text = "mail a.b@x.example.org, 10.0.0.256 or 10.0.0.25 é +1 (555) 123-4567 and 4111 1111 1111 1111 end"
    df = spark.createDataFrame([(1, text), (2, None), (3, "nothing 4111 1111 1111 1112"), (4, "@" * 5000 + "1" * 5000)], "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(df))
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in got[1]["strict"]] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 123-4567"), ("card", "4111 1111 1111 1111")]
    assert [len(got[i]["strict"]) for i in (2, 3, 4)] == [0, 0, 0]
    clean = by_id(personal_data.redact(df))
    assert clean[1]["text"] == "mail [email], 10.0.0.256 or [ip] é [phone] and [card] end"
    assert clean[2]["text"] is None and clean[3]["text"] == "nothing 4111 1111 1111 1112"
    assert personal_data.redact(docs).columns == docs.columns
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_in_loose_forms_is_added(spark):
    # Addresses and numbers are made up for the test; the card numbers only pass or fail the checksum.
    known = [f"{sentence(i, 4)} u{i}@host{i}.example.org or +1 (555) 123-{1000 + i} or 4111 1111 1111 1111 {sentence(i, 4)}" for i in range(900)]
    failed = [f"{sentence(i, 4)} 4111111111111112 and {sentence(i, 1)}{1234567 + i}ab and lunch @ {i}.50 {sentence(i, 4)}" for i in range(900)]
    loose = ["write to jo.doe (at) example.org.", "ring (555) 123-4567 now", "paid 4111.1111.1111.1111 now", "paid 4111.1111.1111.1112 now", "lunch @ 7.50"]
    df = spark.createDataFrame(list(enumerate(loose + known + failed)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(df))
    assert [[(s["kind"], t[s["start"]:s["end"]]) for s in got[i]["added"]] for i, t in enumerate(loose)] == [
        [("email", "jo.doe (at) example.org")], [("phone", "(555) 123-4567")], [("card", "4111.1111.1111.1111")], [], []]
    assert all(not got[i]["added"] for i in range(len(loose), len(got)))


def test_slices_hold_whole_texts():
    texts = pa.array(TEXTS * 3)
    assert sum(s.count for s in slices(texts, slice_bytes=100)) == len(texts)
    assert [n for s in slices(texts, slice_bytes=100) for n in np.diff(s.word_offsets)] == [len(words(t)) for t in TEXTS * 3]


def test_held_out_split_is_crc32(spark):
    from casebook.llm.samples import id_remainder
    got = spark.range(50).select("id", id_remainder("id", 4).alias("r")).collect()
    assert [r["r"] for r in got] == [zlib.crc32(str(r["id"]).encode()) % 4 for r in got]


def test_rows_without_an_id_or_with_a_shared_one_are_mixed_apart(spark):
    ship_package(spark)
    text = lambda letter, n: " ".join(f"{letter}{i}" for i in range(n))
    # Source a weighs 5 and b 2: b gives less than it has. Row 1 of b shares its id with a long one.
    rows = [(None, text("a", 400), "a"), (None, text("b", 300), "a"), (1, text("c", 5000), "b"), (1, text("d", 10), "b"), (2, None, "b"), (3, "", None)]
    rows += [(3, text("e", 600), "a")] * 2
    df = spark.createDataFrame([(*r, "k", 1, "t") for r in rows], "doc_id long, text string, source string, key string, copies int, row string")
    got = mixing.mixed_documents(df)
    assert got.columns == df.columns
    texts = [r["text"] for r in got.collect()]
    # 3 times the size of a is below its share, so every text of a comes 3 times, whatever its id.
    assert all(texts.count(t) == 3 for t in (text("a", 400), text("b", 300), text("e", 600)))
    assert texts.count(text("c", 5000)) <= 1


def test_any_number_of_sources(spark):
    ship_package(spark)
    df = spark.range(120_000).selectExpr("id AS doc_id", "repeat('w ', 1 + int(id % 3)) AS text", "concat('s', id) AS source")
    summary = mixing.mix_sources(df)[1]
    rows, size, target, taken, worst = summary.selectExpr("count(*)", "sum(size)", "sum(target)", "sum(taken)", "max(taken / size)").first()
    assert rows == 120_000 and abs(target - size) < 1 and worst <= 3
    assert abs(taken - summary.selectExpr("sum(floor(target))").first()[0]) < 0.001 * size
