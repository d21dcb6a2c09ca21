"""Shuffles that are true permutations, and what they say about the features of the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.plans.importance_jobs import permutation_importance, shuffled_donors


def test_every_row_gives_its_values_once_in_each_shuffle(spark):
    rows = spark.range(500).select(F.concat(F.lit("p"), "id").alias("key"))
    first, again = (sorted(map(tuple, shuffled_donors(rows.repartition(n), "key", 3).collect())) for n in (2, 9))
    assert first == again and len(first) == 1500
    donors = {s: {k: d for k, t, d in first if t == s} for s in (1, 2, 3)}
    for own in donors.values():
        assert set(own) == set(own.values()) == {f"p{i}" for i in range(500)}
        assert sum(k == d for k, d in own.items()) < 10
    assert donors[1] != donors[2] != donors[3]
    assert shuffled_donors(rows.limit(0), "key").count() == 0


def test_importance_of_each_feature(spark, data_root, tmp_path):
    manifest = spark.read.parquet(os.path.join(data_root, "sf0.001", "manifest.parquet"))
    manifest.withColumn("VIP", F.lit(True)).write.parquet(str(tmp_path / "manifest.parquet"))
    got = {r["column_name"]: r for r in permutation_importance(spark, str(tmp_path)).collect()}
    assert set(got) == set(S.FEATURES) and len({(r["validation_rows"], r["baseline_accuracy"]) for r in got.values()}) == 1
    assert got["VIP"]["accuracy_drop"] == pytest.approx(0) and max(r["accuracy_drop"] for r in got.values()) > 0.01
    assert all(r["accuracy_drop"] == pytest.approx(r["baseline_accuracy"] - r["shuffled_accuracy"]) for r in got.values())
