"""Personal data: strict matches against plain patterns, added spans, and odd rows. All data is made up."""

import hashlib
import random
import re
import time

import numpy as np

from starhold.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The strict patterns as written down, match by match."""
    spans = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m.group())
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), k, m.end()))
    return sorted(spans)


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    pieces = ["a", "é", "@", ".", "-", "+", "%", " ", "(", ")", "1", "23", "255", "4111111111111111", "4111 1111 1111 1111", "a@b.c", "+1 (933) 555-7877", "10.0.0.1", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert pii.strict_spans(text) == plain_spans(text), repr(text)


def test_long_runs_take_linear_time():
    text = "a" * 300_000 + " " + "1" * 300_000 + "." + "@" * 100_000
    assert pii.strict_spans(text) == []


def test_address_parts_of_many_zeros():
    zeros = "0" * 5000
    assert pii.strict_spans(f"{zeros}1.1.1.{zeros} and 1.{zeros}.1.256") == [(0, 1, 10_006)]


def test_many_spans_take_linear_time():
    classifier = pii.SpanClassifier(np.ones(33))
    line = "a@b.c " + "x" * 30 + "7 tel 0049 30 1234567, "
    began = time.perf_counter()
    strict, every = pii.find_spans(line * 20_000, classifier)
    assert len(strict) == 20_000 and len(every) == 60_000 and time.perf_counter() - began < 20


def test_added_spans_keep_clear_of_strict_ones():
    rng = random.Random(2)
    pieces = ["a@b.c", "10.0.0.1", "4111 1111 1111 1111", "+1 (933) 555-7877", "212 555 0199", " ", "x", "jo [at] mail [dot] org", "k3" * 12, "-"]
    classifier = pii.SpanClassifier(np.ones(33))
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        strict, every = pii.find_spans(text, classifier)
        added = {
            (a, pii.KINDS.index(k), b) for k, a, b in pii.candidates(text)
            if classifier.accepts(k, pii.votes_of(k, text, a, b)) and not any(s < b and a < e for s, _, e in strict)
        }
        assert every == sorted([*strict, *added])


def corpus() -> list[str | None]:
    rng = random.Random(1)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [f'the value token = "{token()}" is here' for _ in range(40)]
    rows += [f"call me at (212) 555-01{i:02d} today" for i in range(30)]
    rows += [f"page {i} of order 1000{i:04d}" for i in range(60)]
    rows += [None, "", "mail a.b@c.example, then 10.0.0.1 and 10.0.0.256", "write to jo [at] mail [dot] example"]
    return rows


def test_added_spans_and_redaction(spark, tmp_path):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, strict_spans string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in pii.find_document_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(text or ""))
        assert got[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got[i]["spans"].split(","))
    assert all(got[i]["spans"] == "secret:19:59" for i in range(40))
    assert all(got[i]["spans"] == "phone:11:25" for i in range(40, 70))
    assert all(got[i]["spans"] == "" for i in range(70, 130))
    classifier = pii.fit_spans(docs)
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs, classifier).collect()}
    assert clean[132] == "mail [EMAIL], then [IP] and 10.0.0.256" and clean[130] is None and clean[131] == ""
    assert clean[40] == "call me at [PHONE] today"


def test_corpus_without_candidates(spark):
    docs = spark.createDataFrame([(1, "nothing")], "doc_id long, text string")
    assert pii.detect_spans(docs, pii.fit_spans(docs)).first()["all_spans"] == []
    assert pii.fit_spans(docs.limit(0)).weights.shape
