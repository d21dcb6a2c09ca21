"""The distributed kernel classifier against an exact solver, and its scoring path."""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import functions as F

from starhold.operators import svm
from starhold.operators.tuning import Space, startup_candidate, tpe_propose
from starhold.plans import model_jobs
from tests.exact_svm import decision, smo


def _frame(spark, x, y):
    rows = [(f"r{i:05d}", int(label), [float(v) for v in row]) for i, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "PassengerId string, label int, features array<double>")


def test_xor_corners_all_landmarks(spark):
    x = np.array([[0.0, 0.0], [1.0, 1.0], [0.0, 1.0], [1.0, 0.0]])
    y = np.array([0, 0, 1, 1])
    df = _frame(spark, x, y).cache()
    [mdl] = svm.fit_many(df, [svm.FitTask(x, 1.0, 10.0)])
    dec = mdl.decision(x)
    assert ((dec > 0).astype(int) == y).all()


def test_agrees_with_exact_solver_when_every_row_is_a_landmark(spark, data_root):
    prep = model_jobs.prepare(spark, f"{data_root}/sf0.001")
    train = model_jobs._train(prep)
    fitted = model_jobs.fit_on(train, 1.0, "scale", m=100000)
    feats = prep.rows.select("PassengerId", "split", "label", fitted.encoder.features()).collect()
    tr = [r for r in feats if r["split"] == "train"]
    va = [r for r in feats if r["split"] == "validation"]
    assert len(fitted.model.landmarks) == len(tr)
    xt = np.array([r["features"] for r in tr])
    yt = np.array([r["label"] for r in tr])
    xv = np.array([r["features"] for r in va])
    coef, b = smo(xt, yt, 1.0, fitted.model.gamma)
    exact = decision(coef, b, xt, xv, fitted.model.gamma) > 0
    ours = fitted.model.decision(xv) > 0
    assert np.mean(exact == ours) >= 0.97
    yv = np.array([r["label"] for r in va])
    assert np.mean(ours == yv) > max(np.mean(yv), 1 - np.mean(yv))


def test_numbered_rows_need_few_passes_for_the_same_model(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] * x[:, 1] + 0.3 * rng.normal(size=3000) > 0).astype(int)
    df = _frame(spark, x, y).cache()
    task = svm.FitTask(x[:40], 0.5, 1.0)
    [plain] = svm.fit_many(df, [task])
    [started] = svm.fit_many(df.withColumn("_u", F.rand(3)).cache(), [task])
    assert started.converged and started.passes <= 3 < plain.passes
    assert np.mean((started.decision(x) > 0) == (plain.decision(x) > 0)) > 0.99


def test_steps_from_few_rows_reach_the_solution_of_all_rows(spark, monkeypatch):
    curvature, run_pass = set(), svm._run_pass
    monkeypatch.setattr(svm, "_run_pass", lambda data, p: curvature.update(t["task"] for t in p["tasks"] if t["hessian"]) or run_pass(data, p))
    rng = np.random.default_rng(4)
    x = np.round(rng.exponential(size=(40_000, 4)), 1)
    y = (rng.random(40_000) < 1 / (1 + np.exp(3 * np.sin(2 * x[:, 0]) - x[:, 1] + x[:, 2]))).astype(int)
    df = _frame(spark, x, y).withColumn("_u", F.rand(3)).cache()
    tasks = [svm.FitTask(x[:80], gamma, C) for gamma, C in ((0.3, 0.1), (0.03, 60.0), (0.8, 20.0))]
    few = svm.fit_many(df, tasks, start_rows=8_000)
    assert 0 not in curvature  # the second model, with few rows for its steep penalty, may need the curvature of all rows
    for started, exact in zip(few, svm.fit_many(df.drop("_u"), tasks, tol=1e-6)):
        assert started.converged
        assert np.mean((started.decision(x) > 0) == (exact.decision(x) > 0)) > 0.97


def test_executors_need_not_have_the_library(spark):
    x = np.random.default_rng(5).normal(size=(50, 2))
    df = _frame(spark, x, (x[:, 0] > 0).astype(int)).withColumn("_u", F.rand(3)).cache()
    state = svm._State(task=svm.FitTask(x[:5], 1.0, 1.0), W=svm.nystroem_map(x[:5], 1.0), w=np.zeros(5))
    sets, set_of = svm._landmark_sets([state.task])
    sample = svm._Sample(df, [state], sets, set_of, [50], 1.0, 1e-3)
    assert b"starhold" not in pickle.dumps(sample.shared.value)


def test_scoring_ignores_order_and_partitioning(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    df = _frame(spark, x, y).cache()
    [mdl] = svm.fit_many(df, [svm.FitTask(x[:40], 0.5, 1.0)])
    a = {r["PassengerId"]: r["decision"] for r in mdl.score(df, keep=["PassengerId"]).collect()}
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    b = {r["PassengerId"]: r["decision"] for r in mdl.score(shuffled, keep=["PassengerId"]).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_model_round_trip(spark):
    mdl = svm.KernelSVMModel(np.array([[0.0, 1.0], [2.0, 3.0]]), np.array([0.5, -0.25]), 0.1, 0.3, ["a", "b"])
    back = svm.KernelSVMModel.from_json(mdl.to_json())
    x = np.array([[1.0, 1.0], [0.0, 0.0]])
    assert np.allclose(back.decision(x), mdl.decision(x))


def test_proposals_in_bounds_repeatable_and_adaptive():
    space = Space(0.1, 100.0, 0.001, 1.0, 42)
    for i in range(10):
        c, g = startup_candidate(space, i)
        assert 0.1 <= c < 100.0 and 0.001 <= g < 1.0

    def score(c, g):
        return -abs(np.log(c / 10.0)) - abs(np.log(g / 0.03))

    history = [(i, *startup_candidate(space, i)) for i in range(10)]
    history = [(i, c, g, score(c, g)) for i, c, g in history]
    for trial in range(10, 30):
        c, g = tpe_propose(history, space, trial)
        assert (c, g) == tpe_propose(history, space, trial)
        assert 0.1 <= c <= 100.0 and 0.001 <= g <= 1.0
        history.append((trial, c, g, score(c, g)))
    late = [h[3] for h in history[20:]]
    early = [h[3] for h in history[:10]]
    assert np.median(late) > np.median(early)


def test_sums_of_a_model_dont_depend_on_the_models_beside_it():
    rng = np.random.default_rng(3)
    x, y, fold = rng.normal(size=(1300, 4)), np.where(rng.random(1300) > 0.5, 1.0, -1.0), rng.integers(0, 3, 1300)
    marks, shift, scale = x[:20], np.full(4, 0.1), np.full(4, 0.9)
    sets = {0: (marks, (marks**2).sum(axis=1), shift, scale)}
    models = [
        {"task": i, "mode": "fit", "landmark_set": 0, "gamma": gamma, "exclude_fold": 1, "beta": rng.normal(size=20), "b": 0.1,
         "dbeta": rng.normal(size=20), "db": 0.2, "h_loss": 0.5, "h_stat": h_stat, "has_dir": True, "hessian": True}
        for i, (gamma, h_stat) in enumerate([(0.3, 0.5), (0.7, 0.2)])
    ]
    together: dict = {}
    svm._add_sums(svm._Rows(x, y, fold, fold), models, sets, together)
    for t in models:
        alone: dict = {}
        svm._add_sums(svm._Rows(x, y, fold, fold), [t], sets, alone)
        assert all(np.allclose(a, b) for a, b in zip(alone[t["task"]], together[t["task"]]))
        rows = fold != 1
        k = np.exp(-t["gamma"] * svm.squared_distances((x[rows] - shift) * scale, marks))
        margins = y[rows] * (k @ (t["beta"] + t["dbeta"]) + t["b"] + t["db"])
        loss, slope = svm._huber(margins, 0.5)[0].sum(), y[rows] * svm._huber(margins, t["h_stat"])[1]
        vector, n = alone[t["task"]][0], len(svm.STEP_GRID)
        assert np.isclose(vector[n - 1], loss) and np.allclose(vector[n + 3 : n + 23], slope @ k)
