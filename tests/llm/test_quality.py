"""Quality measures against plain Python, and verdicts on texts made up for the test."""

import random
import re

from starhold.llm import quality


def plain(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    out = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
           "n_dup_lines": repeated, "n_repeat_words": len(covered)}
    return out | {"base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words)}


def corpus() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("aeioutrsnlé") for _ in range(rng.randint(1, 10))) for _ in range(1500)]
    prose = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) + "." for _ in range(n // 12))
    rows = [prose(rng.randint(60, 400)) for _ in range(150)]
    rows += [" ".join(w + rng.choice("#$%&") * 3 for w in prose(100).split()) for _ in range(12)]
    rows += [" | ".join(prose(100).split()) for _ in range(6)]
    rows += [prose(100).upper().replace(" ", "!! ") for _ in range(8)]
    rows += [None, "", " \n \t", "a", "a b c a b c a b c", "x y\nx y\n\nx y\n \n \nx y ", "漢 字 漢 字 漢 字", "\x0b\x0c\r a\xa0b c \x1f"]
    rows += ["same words again " * 6000]
    rows += ["".join(rng.choice(["a ", "b ", "a\n", "\n", "#", "c\t"]) for _ in range(60)) for _ in range(150)]
    return rows


def test_measures_and_verdicts(spark, tmp_path):
    texts = corpus()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r.asDict() for r in quality.judge_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if text != "same words again " * 6000:
            assert {k: got[i][k] for k in plain(text)} == plain(text), repr(text)[:200]
    long = got[texts.index("same words again " * 6000)]
    assert (long["n_words"], long["n_repeat_words"], long["kept"]) == (18_000, 18_000, False)
    assert all(got[i]["kept"] for i in range(150))
    assert not any(got[i]["kept"] for i in range(150, 176))


def test_a_lone_bad_vote_is_outvoted(spark):
    """Labelled texts of which some good ones fail one rule: a line of strokes, or a shouted word."""
    rng = random.Random(9)
    prose = [t for t in corpus()[:150]]
    noisy = [" ".join(w + rng.choice("#$%&") * 3 for w in t.split()) for t in prose[:25]]
    ruled = [t + "\n" + "|" * len(t.split()) for t in prose[25:45]]
    shouted = [t + " no" + "!" * len(t.split()) for t in prose[45:60]]
    rows = [(i, t, i >= len(noisy)) for i, t in enumerate(noisy + ruled + shouted + prose[60:])]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, good boolean")).collect()
    all_must_pass = [not r["base_failed"] and all(r[rule] != quality.BAD for rule in quality.RULES) for r in got]
    right = lambda verdicts: sum(v == r["good"] for v, r in zip(verdicts, got))
    assert right([r["kept"] for r in got]) == len(rows) and right(all_must_pass) == len(rows) - len(ruled) - len(shouted)


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
