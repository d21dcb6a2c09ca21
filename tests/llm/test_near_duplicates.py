"""Near duplicates against a comparison of all pairs, and components against a simple walk. Texts are made up."""

import random

import numpy as np
import pytest

from starhold.llm import near_duplicates as nd
from starhold.llm.components import components


def walk(nodes, links) -> dict[int, int]:
    """Smallest reachable node of each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300), (300, 200)]
    links += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert got == walk({n for x in real for n in x}, real)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_set(text: str | None, k: int) -> frozenset:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def texts() -> list[str | None]:
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    out: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "É é", "é é", "word " * 20_000, "word " * 19_999]
    for size in (4, 8, 12, 30, 120, 500):
        for _ in range(12):
            base = rng.choices(vocabulary, k=size)
            out.append(" ".join(base))
            for changes in (0, 1, 1, 2, size // 20):
                copy = base[:]
                for _ in range(changes):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                out.append("\n".join(copy) if changes else " ".join(copy).upper())
            if size == 120:
                out.append(" ".join(base[:60] + passage))
    base = rng.choices(vocabulary, k=150)  # a large family around one original
    for _ in range(250):
        copy = base[:]
        for i in rng.sample(range(150), 3):
            copy[i] = rng.choice(vocabulary)
        out.append(" ".join(copy))
    out += [" ".join(base)] * 40
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("k", [4, 5])
def test_equals_comparing_all_pairs(spark, k):
    rows = list(enumerate(texts()))
    sets = {i: plain_set(t, k) for i, t in rows}
    links = [
        (i, j) for i, a in sets.items() for j, b in sets.items()
        if i < j and a and b and 0.79 < (len(a) + 1) / (len(b) + 1) < 1.27 and 100 * len(a & b) >= 80 * len(a | b)
    ]
    want = walk(sets, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r["doc_id"]: r for r in nd.near_duplicates(docs, words=k).collect()}
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    wrong = {i for i in want if got[i]["component_id"] != want[i]}
    assert not wrong
    kept = nd.keep_one_of_each(docs, words=k)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in want if want[i] == i}


def test_bands_find_pairs_at_the_threshold():
    rng = np.random.default_rng(3)
    missed = 0
    for n in [5, 9, 10, 20, 45, 100, 300, 1000] * 60:
        common = rng.integers(1 << 63, size=n - n // 5 + (n % 5 > 0), dtype=np.uint64)
        more = rng.integers(1 << 63, size=n // 5, dtype=np.uint64)
        a, b = (np.unique(nd.mixed(np.concatenate(x))) for x in ([common, more[: len(more) // 2]], [common, more[len(more) // 2 :]]))
        a, b = nd.registers_of(a), nd.registers_of(b)
        assert nd.may_link(a, b)
        missed += not set(nd.band_keys(a)) & set(nd.band_keys(b))
    assert missed == 0


def test_pairs_at_the_threshold_meet_under_deeper_keys(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        x = np.sort(rng.integers(1 << 64, size=1000, dtype=np.uint64))
        swapped = rng.permutation(1000)
        rows += [(2 * i + k, nd.registers_of(np.sort(np.delete(x, swapped[100 * k : 100 * k + 100]))).tobytes()) for k in range(2)]
    sets = spark.createDataFrame([(n, bytes(r)) for n, r in rows], "node long, registers binary")
    members = nd.bands_of(sets).selectExpr("band", "node", "node as component")
    keys: dict[int, set] = {n: set() for n, _ in rows}
    for r in nd.deeper(members, sets).collect():
        keys[r["node"]].add(r["band"])
    assert not [i for i in range(300) if not keys[2 * i] & keys[2 * i + 1]]


def test_empty_table_and_no_candidates(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    lone = spark.createDataFrame([(3, "a b c"), (4, "d e f")], "doc_id long, text string")
    assert sorted(nd.near_duplicates(lone).collect()) == [(3, 1, 3), (4, 1, 4)]


def test_template_texts_meet_in_proportion(spark):
    """Rows (a shingle, its set, and what is left after it) of texts that share a template of 82 shingles in 100."""

    def meetings(n: int) -> int:
        own = [(1000 * i + k, i, i, 100 + i % 3, 100 - k) for i in range(n) for k in range(3)]
        template = [(-1 - k, i, i, 100 + i % 3, 82 - k) for i in range(n) for k in range(2)]
        rows = spark.createDataFrame(own + template, "shingle long, node long, component long, n long, rest long")
        a, b = nd.sides(rows, 80)
        return a.join(b, ["shingle", "size_class"]).count()

    assert meetings(800) <= 4 * meetings(200) <= 4 * 200 * 5


def test_sides_lose_no_pair(spark):
    rng = random.Random(3)
    rows = []
    for i in range(250):
        n = rng.randint(1, 60)
        rows += [(rng.randint(0, 40), i, i, n, rest) for rest in range(max(1, -(-n * 80 // 100)), n + 1) if rng.random() < 0.5]
    a, b = nd.sides(spark.createDataFrame(rows, "shingle long, node long, component long, n long, rest long"), 80)
    got = {frozenset((r["node_a"], r["node_b"])) for r in a.join(b, ["shingle", "size_class"]).collect()}
    want = {
        frozenset((x[1], y[1])) for x in rows for y in rows
        if x[0] == y[0] and x[1] < y[1] and min(x[4], y[4]) * 180 >= (x[3] + y[3]) * 80
    }
    assert len(want) > 100 and want <= got
