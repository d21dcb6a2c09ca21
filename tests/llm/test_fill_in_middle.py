"""Fill-in-middle texts against a plain version that lists all units of a text."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from starhold.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

TEXTS = [
    None, "", " ", "word", "  two words ", "a b c d\x1ce\n\n", "漢字 🙂🙂 é\té", "has <S> in it", "almost <P <M and >", "x " * 5000,
    "w" * 3000, "\n" * 3000, *(f"row {i} of many\twords\r\n" * (i % 7) + "end <" for i in range(300)),
]


def plain_version(key, text, seed=42):
    """Form, lengths of prefix and middle part, and output, straight from the list of units."""
    text = text or ""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    return len(units), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_units_are_found_across_chunks():
    for text in filter(None, TEXTS):
        want = [len(u) for u in UNIT.findall(text)]
        for chunk in (1, 2, 3, 7, 1 << 20):
            if chunk > 3 or len(text) < 500:
                assert fim.unit_widths(text, chunk).tolist() == want


def test_every_rank_is_reached():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 5, 16, 17, 64, 300):
        widths = rng.integers(1, 9, n)
        places = np.concatenate([[0], np.cumsum(widths)])
        for stride in (2, 4, 16):
            units = fim.SkipList(widths, stride)
            assert [units.place(r) for r in range(n + 1)] == places.tolist()


def test_equals_the_plain_version_and_comes_back(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(None, "no key but words", "old"), (12, TEXTS[12], "old")]
    docs = spark.createDataFrame(rows, "id long, text string, form string").repartition(3)
    got = fim.fill_in_middle(docs, "id").withColumn("back", fim.original_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "spm", "psm"}
    for r in got:
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_version(r["id"], r["text"])
        assert r["back"] == (r["text"] or "")


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "id long, text string"), "id").count() == 0
