"""Edge cases of the cleaning, profiling, encoding, splitting and metric operators."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from starhold.functions import checked_log1p, right_closed_bin
from starhold.operators.cleaning import spend_filled
from starhold.operators.encoding import fit_encoder
from starhold.operators.profiling import collect_modes, counts_below, exact_medians, null_counts
from starhold.operators.splitting import holdout_quotas, stratified_kfold, stratified_split


def test_nan_counts_as_missing_and_fills_zero(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (3.0,)], "Spa double")
    assert null_counts(df).first()["missing"] == 2
    assert [r["Spa"] for r in df.select(spend_filled("Spa").alias("Spa")).collect()] == [0.0, 0.0, 3.0]


def test_log1p_rejects_minus_one(spark):
    df = spark.createDataFrame([(0.0,)], "x double")
    assert df.select(checked_log1p("x", "x")).first()[0] == 0.0
    with pytest.raises(Exception):
        spark.createDataFrame([(-1.0,)], "x double").select(checked_log1p("x", "x")).collect()


def test_right_closed_bins(spark):
    ages = [0.0, 12.0, 12.5, 25.0, 60.0, 61.0]
    df = spark.createDataFrame([(a,) for a in ages], "Age double")
    got = [r[0] for r in df.select(right_closed_bin("Age", [-1, 12, 25, 60, float("inf")], [0, 1, 2, 3], "Age")).collect()]
    assert got == [0, 0, 1, 1, 2, 3]
    with pytest.raises(Exception):
        spark.createDataFrame([(-1.0,)], "Age double").select(
            right_closed_bin("Age", [-1, 12, 25, 60, float("inf")], [0, 1, 2, 3], "Age")).collect()


def test_mode_ties_and_empty_column(spark):
    df = spark.createDataFrame([("b", True), ("a", False), (None, None), (None, None)], "s string, f boolean")
    modes = collect_modes(df, ["s", "f"])
    assert modes == {"s": "a", "f": False}
    empty = spark.createDataFrame([(None,)], "s string")
    with pytest.raises(ValueError):
        collect_modes(empty, ["s"])


def test_exact_median_even_count_and_many_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_medians(df, ["v"])["v"] == (2.5, 4)
    big = spark.range(0, 100001).select((F.col("id") * 1.5).alias("v"))
    assert exact_medians(big, ["v"])["v"] == (75000.0, 100001)


def test_widely_spread_values_are_ranked_by_many_tasks(spark):
    # So little data would otherwise be merged into one range.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    rows = [("wide", (i * i - 900) * 1e9, i % 4) for i in range(3000)] + [("tight", i / 1e6, 1) for i in range(200)]
    cells = spark.createDataFrame(rows, "name string, v double, n long")
    ranked = counts_below(cells, "name", "v", ["n"])
    got = {(r["name"], r["v"]): (r["n_below"], r["n_total"]) for r in ranked.collect()}
    for name in ("wide", "tight"):
        own = sorted((v, n) for k, v, n in rows if k == name)
        below = 0
        for v, n in own:
            assert got[name, v] == (below, sum(m for _, m in own))
            below += n
    spark.conf.set(merging, "true")
    stored = spark.read.parquet(os.path.dirname(ranked.inputFiles()[0]))
    sizes = [r["count"] for r in stored.where("name = 'wide'").groupBy("_range").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 1500


def test_scaling_and_one_hot(spark):
    df = spark.createDataFrame([(1.0, 5.0, "b"), (2.0, 5.0, "a"), (3.0, 5.0, "b"), (10.0, 5.0, "b")], "x double, c double, k string")
    enc = fit_encoder(df, ["x", "c"], ["k"])
    assert enc.means[0] == pytest.approx(4.0) and enc.stddevs[0] == pytest.approx(3.535534, abs=1e-6)
    assert enc.divisors[1] == 1.0
    scaled = [r["c"] for r in df.select(*enc.scaled()).collect()]
    assert scaled == [0.0, 0.0, 0.0, 0.0]
    probe = spark.createDataFrame([(1.0, 5.0, "a"), (1.0, 5.0, "b"), (1.0, 5.0, "z")], "x double, c double, k string")
    assert [r[0] for r in probe.select(enc.onehot()).collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_stratified_split_exact_and_partition_free(spark):
    rows = [(f"p{i:02d}", 0) for i in range(7)] + [(f"q{i:02d}", 1) for i in range(4)]
    base = spark.createDataFrame(rows, "PassengerId string, label int")
    outs = []
    for parts in (1, 7):
        got = stratified_split(base.repartition(parts), "label").where("split = 'validation'").collect()
        outs.append(sorted((r["PassengerId"], r["label"]) for r in got))
    assert outs[0] == outs[1]
    assert len(outs[0]) == 3 and sum(1 for _, y in outs[0] if y == 0) == 2
    assert holdout_quotas({0: 7, 1: 4}, 0.2) == {0: 2, 1: 1}


def test_split_takes_the_rows_of_smallest_hash_and_sorts_few(spark):
    rows = [(f"p{i:04d}", i % 3 % 2) for i in range(3000)] + [("p0000", 0)] * 50
    df = spark.createDataFrame(rows, "PassengerId string, label int").cache()
    split = stratified_split(df, "label")
    got = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    sizes = {c: sum(y == c for _, y in rows) for c in (0, 1)}
    assert {c: got[c, "validation"] for c in sizes} == holdout_quotas(sizes, 0.2)
    order = lambda r: hashlib.md5(f"split:42:{r['PassengerId']}".encode()).hexdigest()
    for c in sizes:
        held, kept = ([order(r) for r in split.where(f"label = {c} and split = '{s}'").collect()] for s in ("validation", "train"))
        assert max(held) <= min(kept)


def test_folds_balanced(spark):
    rows = [(f"p{i:03d}", i % 3 == 0) for i in range(101)]
    df = spark.createDataFrame(rows, "PassengerId string, y boolean").select("PassengerId", F.col("y").cast("int").alias("label"))
    folds = stratified_kfold(df, "label", k=5).groupBy("fold", "label").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == label]
        assert max(sizes) - min(sizes) <= 1


def test_fitted_statistics_round_trip():
    from starhold.operators.cleaning import CleaningModel
    from starhold.operators.encoding import EncoderModel

    c = CleaningModel({"HomePlanet": "Vanta", "CryoSleep": False}, 27.5)
    assert CleaningModel.from_json(c.to_json()) == c
    e = EncoderModel(["x"], [1.0], [0.0], ["k"], {"k": [" a", "A", "a"]})
    back = EncoderModel.from_json(e.to_json())
    assert back == e and back.divisors == [1.0] and back.width == 4
