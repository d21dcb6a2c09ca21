"""Mixing: targets against sharing out by hand, and copies that are whole, near the targets and fair."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starhold.llm import mixing


def shared_out(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Targets by giving the excess back to the sources below their limit, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        below = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        each, left = left / sum(weight[s] for s in below), 0.0
        for s in below:
            target[s] += each * weight[s]
            left += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


@pytest.fixture(scope="module")
def documents():
    rng = np.random.default_rng(5)
    names = ["big"] * 12 + ["a", "B", "é", "z", "", None]
    rows = [(i, names[rng.integers(len(names))], int(rng.pareto(1.2) * 40)) for i in range(4000)]
    return rows + [(5000, "none", 0), (5001, "none", None), (5002, "lone", 70)]


def taken(spark, rows, **how):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id long, source string, size long, copies string")
    return {r["id"]: r for r in mixing.mix(docs.repartition(how.pop("parts", 3)), "id", **how).collect()}


@pytest.mark.parametrize("block", [20_000, 12])
def test_words_come_near_the_targets(spark, documents, block):
    got = taken(spark, documents, block=block)
    assert set(got) == {r[0] for r in documents}
    sizes, words, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, source, size in documents:
        sizes[source] += size or 0
        words[source] += got[i]["copies"] * (size or 0)
        longest[source] = max(longest[source], size or 0)
        assert 0 <= got[i]["copies"] <= 2
    for source, target in shared_out(sizes).items():
        row = next(got[i] for i, s, _ in documents if s == source)
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(target)
        assert abs(words[source] - target) <= longest[source] / 2 + 1e-6
    if block > len(documents):
        assert abs(words["big"] - shared_out(sizes)["big"]) <= 5


def test_reruns_agree_whatever_the_layout(spark, documents):
    first, again = (taken(spark, documents, block=50, parts=p) for p in (2, 7))
    assert first == again


def test_expected_copies_are_equal():
    rng = np.random.default_rng(1)
    sizes = np.array([900, 300, 200, 40, 40, 3])
    n = 20_000
    for part in (0.3, 0.85):
        blocks = pa.table({
            "source": ["s"] * n * len(sizes), "_block": np.repeat(np.arange(n), len(sizes)), "size": np.tile(sizes, n), "_part": [part] * n * len(sizes),
            "_draw": rng.random(n * len(sizes)), "_last": [False] * n * len(sizes), "_words": [sizes.sum()] * n * len(sizes),
            "_stock": [part * sizes.sum()] * n * len(sizes),
        })
        parts = np.concatenate([b["_part"].to_numpy() for b in mixing.settle(iter(blocks.to_batches(1001)))]).reshape(n, -1)
        assert parts @ sizes == pytest.approx(np.full(n, part * sizes.sum()))
        assert (((parts > 0) & (parts < 1)).sum(1) <= 1).all()
        assert parts.mean(0) == pytest.approx(np.full(len(sizes), part), abs=0.015)


def test_empty_table_and_bad_share(spark):
    none = spark.createDataFrame([], "id long, source string, size long")
    assert mixing.mix(none, "id").count() == 0
    with pytest.raises(ValueError):
        mixing.mix(none, "id", share=3.0)
