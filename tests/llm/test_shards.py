"""Sharding: the law of jump hashing, gapless slots and odd rows."""

import numpy as np

from starhold.llm import shards


def jump(key: int, n: int) -> int:
    """The published loop for one key."""
    b, j = -1, 0
    while j < n:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_equals_the_published_loop():
    keys = np.array([0, 1, -1, 2**62, -(2**63), *range(100, 400)], np.int64)
    for n in (1, 2, 40, 41):
        assert shards.jump_hash(keys, n).tolist() == [jump(int(k) % 2**64, n) for k in keys]


def test_growth_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000)
    old, new = shards.jump_hash(keys, 40), shards.jump_hash(keys, 41)
    moved = old != new
    assert (new[moved] == 40).all() and abs(moved.mean() - 1 / 41) < 0.004
    assert np.bincount(old).min() > 0.85 * 1250


def test_slots_are_gapless_with_repeated_and_null_keys(spark):
    rows = [(i % 50, "x", 1) for i in range(300)] + [(7, "x", 1)] * 500 + [(None, None, 2)] * 20
    df = spark.createDataFrame(rows, "id long, note string, slot int")
    got = shards.assign_shards(df, "id", 5).collect()
    assert len(got) == len(rows)
    for s in {r["shard"] for r in got}:
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert len({r["shard"] for r in got if r["id"] is None}) == 1


def test_empty_table(spark):
    assert shards.assign_shards(spark.createDataFrame([], "id long"), "id", 5).count() == 0
