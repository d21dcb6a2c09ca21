"""Encoded features, kernel similarities and approximate statistics against brute-force Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starhold.plans import encoding_jobs as E
from starhold.plans import profiling_jobs as P
from starhold.plans import split_jobs as SP


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_gamma_scale_is_variance_of_all_training_cells(spark, base):
    feats = [r for r in E.assemble_features(spark, base).collect() if r["split"] == "train"]
    cells = np.array([r["features"] for r in feats])
    got = E.gamma_scale(spark, base).first()
    assert got["d"] == cells.shape[1] and got["cells"] == cells.size
    assert got["variance"] == pytest.approx(cells.var(), rel=1e-9)
    assert got["gamma"] == pytest.approx(1.0 / (cells.shape[1] * cells.var()), rel=1e-9)


def _text(v):
    return ("true" if v else "false") if isinstance(v, bool) else v


def test_one_hot_matches_layout(spark, base):
    layout = sorted(E.feature_layout(spark, base).collect(), key=lambda r: r["position"])
    cats = [(r["column_name"], r["category"]) for r in layout if r["category"] is not None]
    rows = {r["PassengerId"]: r["onehot"] for r in E.one_hot_encode(spark, base).collect()}
    from starhold.plans.cleaning_jobs import cleaned

    table, _ = cleaned(spark, base)
    for r in table.collect():
        want = [1.0 if _text(r[c]) == v else 0.0 for c, v in cats]
        assert rows[r["PassengerId"]] == want


def test_kernel_and_standin_scores(spark, base):
    feats = {r["PassengerId"]: r for r in E.assemble_features(spark, base).collect()}
    ranks = sorted(SP.landmark_selection(spark, base).collect(), key=lambda r: r["rank"])[:8]
    marks = np.array([feats[r["PassengerId"]]["features"] for r in ranks])
    coefs = np.array([1.0 if feats[r["PassengerId"]]["label"] == 1 else -1.0 for r in ranks])
    kern = {r["PassengerId"]: r["kernel"] for r in E.rbf_kernel_features(spark, base).collect()}
    preds = {r["PassengerId"]: r for r in E.svm_predict(spark, base).collect()}
    for pid, r in feats.items():
        x = np.array(r["features"])
        k = np.exp(-0.1 * ((marks - x) ** 2).sum(1))
        assert np.allclose(kern[pid], k, atol=1e-12)
        assert preds[pid]["decision"] == pytest.approx(float(k @ coefs), abs=1e-12)
        assert preds[pid]["prediction"] == int(k @ coefs > 0)


def test_approximate_median_and_distinct_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    import pyarrow.parquet as pq

    lab = pq.read_table(f"{base}/manifest.parquet").to_pandas().drop_duplicates("PassengerId")
    ages = np.sort(lab["Age"].dropna().to_numpy())
    got = P.approx_age_median(spark, base).first()
    assert got["n"] == len(ages)
    positions = np.where(ages == got["median_age"])[0] + 1
    assert positions.size and np.min(np.abs(positions - len(ages) / 2)) <= 0.01 * len(ages)
    blind = pq.read_table(f"{base}/manifest_blind.parquet").to_pandas()
    exact = {"manifest": lab.shape[0], "manifest_blind": blind["PassengerId"].nunique()}
    for r in P.approx_distinct_passengers(spark, base).collect():
        assert math.isclose(r["distinct_passengers"], exact[r["table_name"]], rel_tol=0.02)
