"""The filter audit against a plain computation, document by document and order by order."""

import re
from itertools import permutations

from casebook.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(docs, row):
    doc_id, text, _ = row
    text = text or ""
    words = WORD.findall(text)
    copies = [i for i, t, _ in docs if i is not None and (t or "") == text]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and min(copies) < doc_id}


def brute_force(docs, labels):
    quality, toxic = ({i: max((x[k] or 0) for x in labels if x[0] == i) for i, _, _ in labels} for k in (1, 2))
    out = {}
    fails = [(part or "", doc_id, _fails(docs, (doc_id, text, part))) for doc_id, text, part in docs]
    for part in {p for p, _, _ in fails}:
        own = [(i, f) for p, i, f in fails if p == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                failing = [f for _, f in own if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                removed_in_all[letter] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                                          sum(quality.get(i) == 1 for i, _ in gone), sum(toxic.get(i) == 1 for i, _ in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed_in_all[order[step - 1]])
    return out


def test_audit_equals_brute_force(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", long.upper(), "w " * 130, "", None, "A", "a|b", long + " É", "日本 " * 101, "x" * 5000, long + "\x1c", "A" * 9 + "b" * 81]
    docs = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    docs += [(3, long, "en"), (3, long, "en"), (None, long, "fr"), (None, None, "fr"), (20, long.upper(), "en")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(12)] + [(3, 0, 0), (99, 1, 1)]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, failed int")
    got = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    values = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): [r[v] for v in values] for r in got} == brute_force(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
