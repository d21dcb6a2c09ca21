"""Decontamination against a plain comparison of every document with every item. Texts are made up."""

import random
import re

from starhold.llm import decontamination


def plain(text: str | None, k: int = 5) -> set[tuple]:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def test_equals_comparing_everything(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 5))) for _ in range(900)]
    items = [(i, " ".join(rng.choices(words, k=n)) + ".", "x") for i, n in enumerate([5, 6, 9, 10, 14, 20, 37, 60, 90] * 4)]
    items += [(100, None, "x"), (101, "", "x"), (102, "a short item", "x"), (104, "Gazebo", "x"), (105, "gazebo, at noon today!", "x"), (3, items[3][1], "x"), (103, items[8][1], "x")]
    docs = [(1000, None, "x"), (1001, "", "x"), (1002, "--- ... !!", "x"), (1003, "a b " * 40_000, "x")]
    docs += [(1004, "GAZEBO", "x"), (1005, "one gazebo at noon today", "x"), (1006, "gazebos at noon today", "x"), (1007, "Such a short item.", "x")]
    for i in range(300):
        text = rng.choices(words, k=rng.choice([0, 3, 80, 700]))
        for _ in range(rng.choice([0, 1, 2])):
            copy = (rng.choice(items)[1] or "").split()
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                if copy:
                    copy[rng.randrange(len(copy))] = rng.choice(["Changed", "", "two words"])
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," for w in copy]
        docs.append((i, "\n".join(text), "x"))
    # An item of fewer than five words is one sequence of them all.
    sets = {i: s for i, t, _ in items if (s := next(filter(None, (plain(t, k) for k in (5, 4, 3, 2, 1))), None))}
    want = {(d, i, len(s), len(s & own)) for d, t, _ in docs for own in [set().union(*(plain(t, k) for k in range(1, 6)))] for i, s in sets.items() if len(s & own) * 100 >= len(s) * 80}
    assert len(want) > 100 and {(1004, 104, 1, 1), (1005, 105, 1, 1), (1007, 102, 1, 1)} <= want
    df = spark.createDataFrame(docs, "doc_id long, text string, shingle string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, words string")
    assert {tuple(r) for r in decontamination.find_leaks(df, benchmark).collect()} == want
    clean = decontamination.without_leaks(df, benchmark)
    assert clean.columns == df.columns and {r["doc_id"] for r in clean.collect()} == {d for d, *_ in docs} - {d for d, i, *_ in want if i not in (102, 104, 105)}
    assert decontamination.find_leaks(df.limit(0), benchmark).count() == decontamination.find_leaks(df, benchmark.limit(0)).count() == 0
