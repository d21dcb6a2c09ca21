"""The filter audit against applying every order of the filters document by document."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from starhold.llm import filter_audit as audit


def failures(text: str) -> str:
    """Letters of the filters that a text fails by itself."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return "".join(k for k, failed in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
    }.items() if failed)


def one_by_one(docs, labels):
    """(part, order, step) -> the seven counts, from one document at a time."""
    rows = []
    for i, text, lang in docs:
        copy = any((t or "") == (text or "") and j < i for j, t, _ in docs)
        rows.append((lang or "", failures(text or "") + "E" * copy, *labels.get(i, (None, None))))
    out, in_all = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                failing = [r for r in rows if r[0] == part and f in r[1]]
                in_all[part, f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == f for r in failing), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                ]
    return {k: (*v, in_all[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_filtering_one_by_one(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "aeiou" for b in "bcdfgklmnprst"]
    texts = [None, "", " ", "AB", "a|b"]
    for i in range(60):
        n = rng.choice([5, 99, 100, 130])
        texts.append(" ".join(rng.choice(words) + (str(k) if i % 3 else "") + ("!X&"[i % 3] if i % 5 == 0 else "") for k in range(n)))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(220)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 220, 2)}
    label_rows = [(i, *v) for i, v in labels.items()] + [(0, *labels[0]), (9999, 1, 1), (None, 1, 1)]
    got = audit.audit_filters(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, lang string, good int").repartition(4),
        spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int"),
    ).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in audit.COUNTS) for r in got}
    assert len(got) == len(found) and found == one_by_one(docs, labels)


def test_contraction_sums_what_is_chosen():
    tensor = np.arange(2 * 8).reshape(2, 2, 2, 2)
    choices = np.array([[audit.PASS, audit.BOTH, audit.FAIL], [audit.BOTH] * 3])
    assert audit.contract(tensor, choices).tolist() == [[tensor[m, 0, :, 1].sum() for m in (0, 1)], [tensor[m].sum() for m in (0, 1)]]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert audit.audit_filters(none.select("doc_id", "text", "lang"), none.select("doc_id", "quality", "toxic")).count() == 0
