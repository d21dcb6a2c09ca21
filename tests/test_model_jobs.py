"""The model jobs end to end on the smallest tables, with few trials, and on labelled rows alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.operators.tuning import prepare_folds
from starhold.plans import cleaning_jobs, encoding_jobs, metric_jobs, model_jobs, profiling_jobs, split_jobs


@pytest.fixture(scope="module")
def base(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def labelled_only(base, tmp_path_factory) -> str:
    """A folder that holds the labelled manifest and the searches, but no rows to score."""
    folder = tmp_path_factory.mktemp("labelled")
    for name in ("manifest", "search_studies", "search_trials"):
        os.symlink(f"{base}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def majority(spark, base) -> float:
    shares = [r["share"] for r in profiling_jobs.class_distribution(spark, base).collect()]
    return max(shares)


def test_baseline(spark, labelled_only, majority):
    [r] = model_jobs.baseline_holdout_evaluation(spark, labelled_only).collect()
    assert r["validation_accuracy"] > majority + 0.1
    preds = model_jobs.baseline_validation_predictions(spark, labelled_only).collect()
    right = sum(p["label"] == p["prediction"] for p in preds) / len(preds)
    assert right == pytest.approx(r["validation_accuracy"]) and all((p["decision"] > 0) == p["prediction"] for p in preds)


def test_cross_validation_scores_each_training_row_once(spark, labelled_only, majority):
    folds = model_jobs.cross_val_score(spark, labelled_only).collect()
    n = model_jobs.prepare(spark, labelled_only).rows.where("split = 'train'").count()
    assert len(folds) == 5 and sum(r["test_rows"] for r in folds) == n
    assert all(r["train_rows"] + r["test_rows"] == n for r in folds) and folds[0]["mean_accuracy"] > majority


def test_searches_run_anew_and_follow_the_data(spark, labelled_only, base, tmp_path):
    first = model_jobs.hyperparameter_search(spark, labelled_only, n_trials=2).collect()
    folder = tmp_path / "changed"
    folder.mkdir()
    flipped = spark.read.parquet(f"{base}/manifest.parquet").withColumn(S.LABEL, F.col("Age") > 30)
    flipped.fillna({S.LABEL: False}).write.parquet(str(folder / "manifest.parquet"))
    changed = model_jobs.hyperparameter_search(spark, str(folder), n_trials=2).collect()
    assert [r["C"] for r in first] == [r["C"] for r in changed] and [r["mean_accuracy"] for r in first] != [r["mean_accuracy"] for r in changed]
    [tuned] = model_jobs.tuned_holdout_evaluation(spark, labelled_only, n_trials=2).collect()
    assert tuned["cv_accuracy"] == max(r["mean_accuracy"] for r in first)
    local = model_jobs.local_refinement_search(spark, labelled_only, n_trials=1).collect()
    assert all(20 <= r["C"] <= 200 and 0.005 <= r["gamma"] <= 0.08 for r in local)
    assert [r["model"] for r in model_jobs.model_comparison_summary(spark, labelled_only, n_trials=1).collect()] == ["Baseline SVM", "Tuned SVM"]


def test_reports_on_searches_and_landmarks(spark, labelled_only, majority):
    report = {r["search"]: r for r in model_jobs.tuning_report(spark, labelled_only, n_trials=1).collect()}
    assert set(report) == {"global", "local"} and all(r["trials"] == 1 and r["tuning_seconds"] > 0 for r in report.values())
    rows = model_jobs.landmark_sensitivity(spark, labelled_only, (8, 64)).collect()
    assert [r["landmarks_used"] for r in rows] == [8, 64] and rows[1]["validation_accuracy"] > majority


def test_landmark_counts_share_the_training_rows(spark, base, monkeypatch):
    stored, layout = [], model_jobs.solver_layout
    monkeypatch.setattr(model_jobs, "solver_layout", lambda *args: stored.append(1) or layout(*args))
    rows = model_jobs.landmark_sensitivity(spark, base, (8, 16, 32)).collect()
    assert [r["landmarks_used"] for r in rows] == [8, 16, 32] and len(stored) == 1


def test_folds_are_computed_once(spark, base):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    train = model_jobs._train(model_jobs.prepare(spark, base))
    folds = train.select("PassengerId", "label", *S.FEATURES, (F.crc32("PassengerId") % 3).cast("int").alias("fold"))
    prepare_folds(folds.mapInPandas(counted, folds.schema), 3, 8)
    assert read.value == train.count()


def test_stopped_resumption_fits_no_trial_twice(spark, base, tmp_path):
    # A search made up for the test: of twelve planned trials ten are done and one was cut off.
    os.symlink(f"{base}/manifest.parquet", tmp_path / "manifest.parquet")
    studies = "study_id bigint, sampler_seed bigint, c_low double, c_high double, gamma_low double, gamma_high double, n_trials int, n_folds int"
    spark.createDataFrame([(7, 42, 0.1, 10.0, 0.01, 0.1, 12, 2)], studies).write.parquet(str(tmp_path / "search_studies.parquet"))
    done = [(7, i, 1.0 + i, 0.05, [0.7, 0.8], 0.75, "COMPLETE", None, None) for i in range(10)] + [(7, 10, 2.0, 0.05, None, None, "RUNNING", None, None)]
    spark.createDataFrame(done, model_jobs.LOG_SCHEMA).write.parquet(str(tmp_path / "search_trials.parquet"))
    log = str(tmp_path / "log")
    model_jobs.resume_interrupted_search(spark, str(tmp_path), log, max_rounds=1)
    before = {r["trial"]: r["mean_accuracy"] for r in spark.read.parquet(log).collect()}
    out = {r["trial"]: r for r in model_jobs.resume_interrupted_search(spark, str(tmp_path), log).collect()}
    after = [r["trial"] for r in spark.read.parquet(log).collect()]
    assert set(before) == {10} and len(after) == len(set(after)) and set(before) <= set(after)
    assert sorted(out) == list(range(12)) and set(after) == {10, 11}
    assert {t for t, r in out.items() if r["resumed"]} == set(after) - set(before)
    assert all(r["state"] == "COMPLETE" for r in out.values()) and all(out[t]["mean_accuracy"] == a for t, a in before.items())
    assert model_jobs.resume_interrupted_search(spark, str(tmp_path), log).count() == 0
    # Other labels in the same folder: nothing of the log holds for them.
    (tmp_path / "manifest.parquet").unlink()
    flipped = spark.read.parquet(f"{base}/manifest.parquet").withColumn(S.LABEL, F.coalesce(F.col("Age") > 30, F.lit(False)))
    flipped.write.parquet(str(tmp_path / "manifest.parquet"))
    anew = {r["trial"]: r for r in model_jobs.resume_interrupted_search(spark, str(tmp_path), log).collect()}
    assert {t for t, r in anew.items() if r["resumed"]} == {10, 11} and anew[10]["mean_accuracy"] != out[10]["mean_accuracy"]


def test_labelled_jobs_need_no_unlabelled_table(spark, labelled_only):
    jobs = [
        profiling_jobs.column_median, profiling_jobs.head_preview, encoding_jobs.feature_layout, encoding_jobs.gamma_scale,
        encoding_jobs.scaler_statistics, split_jobs.stratified_kfold, split_jobs.landmark_selection, cleaning_jobs.label_encoding,
        cleaning_jobs.age_group_transport_rate, metric_jobs.classification_report, model_jobs.svm_fit,
    ]
    for job in jobs:
        assert job(spark, labelled_only).count() > 0
