"""Model jobs: fitting, holdout evaluation, cross-validation, searches, scoring and submission.

The classifier is the distributed Nystroem kernel SVM of ``operators.svm`` with 256 landmark
rows by default; every evaluation states the landmark count it used.
"""

from __future__ import annotations

import datetime
import hashlib
import time
import uuid
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.functions import hash_uniform
from starhold.operators.cleaning import CleaningModel, distinct_passengers
from starhold.operators.encoding import EncoderModel, fit_encoder
from starhold.operators.kernel import gamma_scale
from starhold.operators.metrics import confusion_cells, confusion_counts, report_rows
from starhold.operators.splitting import smallest_by_hash, stratified_kfold
from starhold.operators.svm import FitTask, KernelSVMModel, evaluate_many, fit_many, model_frame, score_rows
from starhold.operators.submission import read_submission
from starhold.operators.tuning import (
    DUE_SCHEMA,
    FoldSetup,
    Space,
    Trial,
    best_of,
    cross_validate,
    due_in_study,
    fit_single,
    fold_accuracies,
    prepare_folds,
    run_search,
    score_trials,
)
from starhold.plans.encoding_jobs import Prepared, prepare
from starhold.sources.csv_io import csv_sink
from starhold.sources.tables import read_table
from starhold.storage import cut_lineage, solver_layout

TRIAL_SCHEMA = "trial int, C double, gamma double, fold_accuracy array<double>, mean_accuracy double"
SUMMARY_SCHEMA = (
    "model string, kernel string, c double, gamma_mode string, gamma double, "
    "validation_accuracy double, cv_accuracy double, training_seconds double"
)


def landmarks_of(df: DataFrame, m: int = S.N_LANDMARKS, features: str = "features") -> tuple[np.ndarray, list[str]]:
    rows = sorted(smallest_by_hash(df, "landmark", S.SPLIT_SEED, m).select("rank", S.KEY, features).collect(),
                  key=lambda r: r["rank"])
    return np.array([r[features] for r in rows], dtype=np.float64), [r[S.KEY] for r in rows]


@dataclass
class Fitted:
    encoder: EncoderModel
    model: KernelSVMModel
    seconds: float
    gamma_mode: str


def training_rows(rows: DataFrame) -> tuple[EncoderModel, DataFrame]:
    """Encoder fitted on ``rows`` (cleaned, with label), and the encoded rows, stored for the solver."""
    encoder = fit_encoder(rows)
    n_rows = rows.count()
    sample = hash_uniform(F.concat(F.lit("hessian:"), F.col(S.KEY))).alias("_u")
    return encoder, cut_lineage(solver_layout(rows.select(S.KEY, "label", sample, encoder.features()), S.KEY, n_rows))


def fit_on(rows: DataFrame, C: float, gamma: float | str, m: int = S.N_LANDMARKS) -> Fitted:
    """Fit encoder and classifier on ``rows`` (cleaned, with label); gamma may be 'scale'."""
    encoder, data = training_rows(rows)
    mode = "scale" if gamma == "scale" else "value"
    g = float(gamma_scale(data).first()["gamma"]) if gamma == "scale" else float(gamma)
    marks, ids = landmarks_of(data, m)
    start = time.perf_counter()
    model = fit_single(data, marks, ids, C, g)
    return Fitted(encoder, model, time.perf_counter() - start, mode)


def model_info(spark: SparkSession, fitted: Fitted) -> DataFrame:
    """How the classifier was approximated and fitted: landmark count, width, passes, convergence."""
    m = fitted.model
    return spark.createDataFrame(
        [(len(m.landmarks), int(m.landmarks.shape[1]) if len(m.landmarks) else 0, float(m.gamma), int(m.passes),
          bool(m.converged), float(fitted.seconds))],
        "landmarks int, width int, gamma double, solver_passes int, converged boolean, training_seconds double",
    )


def scored(rows: DataFrame, fitted: Fitted, keep: list[str]) -> DataFrame:
    feats = rows.select(*keep, fitted.encoder.features())
    out = score_rows(feats, fitted.model, "features", keep)
    return out.withColumn("prediction", (F.col("decision") > 0).cast("int"))


def _train(prep: Prepared) -> DataFrame:
    return prep.rows.where(F.col("split") == "train")


def _validation(prep: Prepared) -> DataFrame:
    return prep.rows.where(F.col("split") == "validation")


def holdout(spark: SparkSession, prep: Prepared, name: str, C: float, gamma: float | str, cv_accuracy: float | None) -> DataFrame:
    """Fit on the training split, score validation, write the report and confusion matrix."""
    fitted = fit_on(_train(prep), C, gamma)
    preds = scored(_validation(prep), fitted, [S.KEY, "label"])
    counts = confusion_counts(preds, "label", "prediction").cache()
    folder = storage.run_folder(spark, name.lower().replace(" ", "_"))
    report_rows(counts).write.parquet(f"{folder}/classification_report")
    confusion_cells(counts).write.parquet(f"{folder}/confusion_matrix")
    model_info(spark, fitted).write.parquet(f"{folder}/model_info")
    c = counts.first()
    total = c["c00"] + c["c01"] + c["c10"] + c["c11"]
    acc = (c["c00"] + c["c11"]) / total if total else None
    return spark.createDataFrame(
        [(name, "RBF", float(C), fitted.gamma_mode, float(fitted.model.gamma), acc, cv_accuracy, float(fitted.seconds))],
        SUMMARY_SCHEMA,
    )


def baseline_holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation accuracy of the C = 1, gamma 'scale' classifier fitted on the training split."""
    return holdout(spark, prepare(spark, base_dir), "Baseline SVM", 1.0, "scale", None)


def baseline_validation_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision value and class of the baseline model for every validation passenger."""
    prep = prepare(spark, base_dir)
    fitted = fit_on(_train(prep), 1.0, "scale")
    return scored(_validation(prep), fitted, [S.KEY, "label"]).select(S.KEY, "label", "decision", "prediction")


def svm_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel expansion (landmark rows, coefficients, intercept, gamma) of the baseline model."""
    prep = prepare(spark, base_dir)
    return model_frame(spark, fit_on(_train(prep), 1.0, "scale").model)


def fold_setup(prep: Prepared, k: int = S.N_FOLDS) -> FoldSetup:
    folds = stratified_kfold(_train(prep), "label", S.KEY, k, S.SPLIT_SEED)
    return prepare_folds(folds, k)


def cross_val_score(spark: SparkSession, base_dir: str, C: float = 1.0, gamma: float = 0.05) -> DataFrame:
    """Per-fold accuracy of one (C, gamma), every fold's encoding refitted outside the fold."""
    setup = fold_setup(prepare(spark, base_dir))
    [evals] = cross_validate(setup, [(C, gamma)])
    if evals is None:
        raise RuntimeError(f"a fold's classifier did not converge (C={C}, gamma={gamma})")
    accs = fold_accuracies(evals)
    mean = sum(accs) / len(accs)
    total = sum(setup.fold_rows)
    rows = [(f, total - setup.fold_rows[f], n, accs[f], mean) for f, (_, n) in enumerate(evals)]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, accuracy double, mean_accuracy double")


def search(spark: SparkSession, base_dir: str, space: tuple, n_trials: int = S.N_TRIALS, prep: Prepared | None = None,
           setup: FoldSetup | None = None) -> list[Trial]:
    """Trials of one search over the training split's folds, all fitted anew; they are written as a table."""
    return timed_search(spark, base_dir, space, n_trials, prep, setup)[0]


def timed_search(spark: SparkSession, base_dir: str, space: tuple, n_trials: int = S.N_TRIALS, prep: Prepared | None = None,
                 setup: FoldSetup | None = None) -> tuple[list[Trial], float]:
    """As ``search``, with the seconds from the first trial's start to the last one's end."""
    setup = setup or fold_setup(prep or prepare(spark, base_dir))
    start = time.perf_counter()
    trials = run_search(setup, Space.of(space), n_trials)
    seconds = time.perf_counter() - start
    folder = storage.run_folder(spark, f"search-{space[4]}")
    trials_frame(spark, trials).write.parquet(f"{folder}/trials")
    best = best_of(trials)
    spark.createDataFrame([(best.trial, best.C, best.gamma, best.mean_accuracy, seconds)],
                          "trial int, C double, gamma double, mean_accuracy double, tuning_seconds double").write.parquet(f"{folder}/best")
    return trials, seconds


def trials_frame(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    return spark.createDataFrame(
        [(t.trial, float(t.C), float(t.gamma), t.fold_accuracy, t.mean_accuracy) for t in trials],
        TRIAL_SCHEMA,
    )


def hyperparameter_search(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """20 adaptive trials, C in [0.1, 100] and gamma in [0.001, 1], seed 42, 5-fold CV each."""
    return trials_frame(spark, search(spark, base_dir, S.GLOBAL_SPACE, n_trials))


def local_refinement_search(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """A second, independent 20-trial search: C in [20, 200], gamma in [0.005, 0.08], seed 2026."""
    return trials_frame(spark, search(spark, base_dir, S.LOCAL_SPACE, n_trials))


def tuning_report(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """Best trial and wall time of the global and of the narrower search, both run anew."""
    prep = prepare(spark, base_dir)
    setup, rows = fold_setup(prep), []
    for name, space in (("global", S.GLOBAL_SPACE), ("local", S.LOCAL_SPACE)):
        trials, seconds = timed_search(spark, base_dir, space, n_trials, prep, setup)
        best = best_of(trials)
        rows.append((name, len(trials), best.trial, float(best.C), float(best.gamma), float(best.mean_accuracy), seconds))
    return spark.createDataFrame(rows, "search string, trials int, best_trial int, C double, gamma double, best_accuracy double, tuning_seconds double")


def landmark_sensitivity(spark: SparkSession, base_dir: str, counts: tuple[int, ...] = (64, 128, 256, 512)) -> DataFrame:
    """Validation accuracy of the baseline classifier with different numbers of landmarks.

    The classifiers differ only in their landmarks, so they are trained and judged in the same passes.
    """
    prep = prepare(spark, base_dir)
    encoder, data = training_rows(_train(prep))
    gamma = float(gamma_scale(data).first()["gamma"])
    marks, ids = landmarks_of(data, max(counts))
    tasks = [FitTask(marks[:m], gamma, 1.0, None, ids[:m]) for m in counts]
    models = fit_many(data, tasks)
    if not all(model.converged for model in models):
        raise RuntimeError("a classifier did not converge")
    judged = evaluate_many(_validation(prep).select("label", encoder.features()), tasks, models)
    rows = [(m, len(t.landmarks), n, right, right / n if n else None) for m, t, (right, n) in zip(counts, tasks, judged)]
    return spark.createDataFrame(rows, "landmarks int, landmarks_used int, validation_rows bigint, correct bigint, validation_accuracy double")


def tuned_holdout_evaluation(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """Validation accuracy of the first search's best (C, gamma), beside its CV score."""
    prep = prepare(spark, base_dir)
    best = best_of(search(spark, base_dir, S.GLOBAL_SPACE, n_trials, prep))
    return holdout(spark, prep, "Tuned SVM", best.C, best.gamma, best.mean_accuracy)


def model_comparison_summary(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """Baseline and tuned models side by side; the summary selects nothing."""
    prep = prepare(spark, base_dir)
    base = holdout(spark, prep, "Baseline SVM", 1.0, "scale", None)
    best = best_of(search(spark, base_dir, S.GLOBAL_SPACE, n_trials, prep))
    tuned = holdout(spark, prep, "Tuned SVM", best.C, best.gamma, best.mean_accuracy)
    summary = base.unionByName(tuned)
    summary.write.parquet(f"{storage.run_folder(spark, 'model_summary')}/summary")
    return summary


def _labelled(prep: Prepared) -> DataFrame:
    return prep.rows.where(F.col("split").isin("train", "validation"))


def final_model(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> tuple[Prepared, Fitted]:
    prep = prepare(spark, base_dir, unlabelled=True)
    best = best_of(search(spark, base_dir, S.GLOBAL_SPACE, n_trials, prep))
    return prep, fit_on(_labelled(prep), best.C, best.gamma)


def final_fit_and_submission(
    spark: SparkSession, base_dir: str, path: str | None = None, n_trials: int = S.N_TRIALS
) -> DataFrame:
    """Refit on every distinct labelled passenger, predict the unlabelled ones, write the CSV to ``path``."""
    prep, fitted = final_model(spark, base_dir, n_trials)
    return submission(spark, prep, fitted, path)


def submission(spark: SparkSession, prep: Prepared, fitted: Fitted, path: str | None = None) -> DataFrame:
    """Predictions for the unlabelled rows, written as CSV to ``path`` (a run folder by default) and read back."""
    blind = prep.rows.where(F.col("split") == "unlabelled")
    preds = scored(blind, fitted, [S.KEY]).select(S.KEY, (F.col("decision") > 0).alias(S.LABEL))
    path = path or f"{storage.run_folder(spark, 'submission')}/submission.csv"
    csv_sink(preds, path)
    return read_submission(spark, path).select(S.KEY, (F.col(S.LABEL) == "True").alias(S.LABEL))


def end_to_end_training_run(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """The whole workflow: clean, split, baseline, search, tuned, summary, submission, second search."""
    prep = prepare(spark, base_dir, unlabelled=True)
    folder = storage.run_folder(spark, "training_run")
    prep.rows.write.parquet(f"{folder}/cleaned")
    setup = fold_setup(prep)
    base = holdout(spark, prep, "Baseline SVM", 1.0, "scale", None)
    trials = search(spark, base_dir, S.GLOBAL_SPACE, n_trials, prep, setup)
    best = best_of(trials)
    tuned = holdout(spark, prep, "Tuned SVM", best.C, best.gamma, best.mean_accuracy)
    base.unionByName(tuned).write.parquet(f"{folder}/model_summary")
    fitted = fit_on(_labelled(prep), best.C, best.gamma)
    result = submission(spark, prep, fitted)
    search(spark, base_dir, S.LOCAL_SPACE, n_trials, prep, setup)
    return result


def save_model(spark: SparkSession, prep: Prepared, fitted: Fitted, path: str) -> None:
    """Cleaning statistics, encoder and classifier together, as one small JSON table."""
    spark.createDataFrame(
        [(prep.cleaning.to_json(), fitted.encoder.to_json(), fitted.model.to_json())],
        "cleaning string, encoder string, classifier string",
    ).coalesce(1).write.mode("errorifexists").json(path)


def load_model(spark: SparkSession, path: str) -> tuple[CleaningModel, EncoderModel, KernelSVMModel]:
    r = spark.read.json(path).first()
    return CleaningModel.from_json(r["cleaning"]), EncoderModel.from_json(r["encoder"]), KernelSVMModel.from_json(r["classifier"])


def score_with_saved(spark: SparkSession, path: str, manifest: DataFrame, key: tuple[str, ...] = (S.KEY,)) -> DataFrame:
    """Score a manifest-shaped table with a saved model, one row per ``key``; nothing is refitted."""
    cleaning, encoder, model = load_model(spark, path)
    rows = cleaning.transform(manifest.dropDuplicates(list(key)).drop(S.LABEL), keep=list(key))
    feats = rows.select(*key, encoder.features())
    return score_rows(feats, model, "features", list(key)).select(*key, "decision", (F.col("decision") > 0).alias(S.LABEL))


def batch_score_saved_model(spark: SparkSession, base_dir: str, n_trials: int = S.N_TRIALS) -> DataFrame:
    """Fit the final model, save it, load it back and score the unlabelled manifest."""
    prep, fitted = final_model(spark, base_dir, n_trials)
    folder = storage.run_folder(spark, "saved_model")
    save_model(spark, prep, fitted, f"{folder}/model")
    blind = read_table(spark, base_dir, "manifest_blind")
    out = score_with_saved(spark, f"{folder}/model", blind)
    return storage.write_table(out, f"{folder}/scored")


RESUME_SCHEMA = "study_id bigint, trial int, C double, gamma double, mean_accuracy double, state string, resumed boolean"
LOG_SCHEMA = (
    "study_id bigint, trial int, C double, gamma double, fold_accuracy array<double>, mean_accuracy double, "
    "state string, started_at timestamp, finished_at timestamp"
)


#: Columns that say which run appended a row, and over which data.
APPENDED_SCHEMA = LOG_SCHEMA + ", run string, data string"

#: Trials whose models are trained together, at most.
TRIALS_TOGETHER = 32


def fingerprint(*tables: DataFrame) -> str:
    """A digest of the rows of some tables, whatever their order."""
    sums = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(t.columns)).cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.md5(repr([tuple(map(str, s)) for s in sums]).encode()).hexdigest()


def resume_interrupted_search(
    spark: SparkSession, base_dir: str, log_path: str | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Finish stopped searches from their logs; returns all trials of the searches that were unfinished.

    A search is unfinished while fewer than n_trials of its trials are COMPLETE or FAIL. Its RUNNING
    trials are rerun as they were, and new trials continue the numbering. New rows are appended to the
    log at ``log_path``, by default a new one. After a further stop, the same path goes on from there:
    trials appended by earlier runs over the same data count as finished and aren't marked as resumed.
    ``max_rounds`` ends the run after so many rounds of trials.

    Every round proposes the trials of all searches in one Spark job, grouped by search, and trains them
    in batches of bounded size, so the number of searches doesn't matter to the driver.
    """
    log_path = log_path or f"{storage.run_folder(spark, 'resumed_trials')}/trial_log"
    folder, run = storage.run_folder(spark, "resumed_searches"), uuid.uuid4().hex
    studies = read_table(spark, base_dir, "search_studies")
    logged = read_table(spark, base_dir, "search_trials").dropDuplicates(["study_id", "trial"])
    columns = ["study_id", "trial", "C", "gamma", "mean_accuracy", "state"]
    data = fingerprint(distinct_passengers(read_table(spark, base_dir, "manifest")), studies, logged)
    spark.createDataFrame([], APPENDED_SCHEMA).write.mode("append").parquet(log_path)

    def trials_so_far() -> DataFrame:
        appended = spark.read.schema(APPENDED_SCHEMA).parquet(log_path).where(F.col("data") == data).dropDuplicates(["study_id", "trial"])
        before = logged.join(appended, ["study_id", "trial"], "left_anti").select(*columns, F.lit(False).alias("resumed"))
        return before.unionByName(appended.select(*columns, (F.col("run") == run).alias("resumed")))

    setups: dict[int, FoldSetup] = {}
    prep, unfinished, rounds = None, None, 0
    while max_rounds is None or rounds < max_rounds:
        proposed = studies.groupBy("study_id").cogroup(trials_so_far().drop("resumed").groupBy("study_id")).applyInPandas(due_in_study, DUE_SCHEMA)
        due = storage.write_table(proposed, f"{folder}/due-{rounds}")
        unfinished = unfinished or due.select("study_id").distinct()
        fold_counts = [r["n_folds"] for r in due.select("n_folds").distinct().orderBy("n_folds").collect()]
        if not fold_counts:
            break
        prep = prep or prepare(spark, base_dir)
        for k in fold_counts:
            setups[k] = setups.get(k) or fold_setup(prep, k)
            waiting = due.where(F.col("n_folds") == k).toLocalIterator()
            while batch := [(r["study_id"], Trial(r["trial"], r["C"], r["gamma"])) for r in islice(waiting, TRIALS_TOGETHER)]:
                began = datetime.datetime.now(datetime.timezone.utc)
                score_trials(setups[k], [t for _, t in batch])
                ended = datetime.datetime.now(datetime.timezone.utc)
                rows = [(i, t.trial, t.C, t.gamma, t.fold_accuracy, t.mean_accuracy, t.state, began, ended, run, data) for i, t in batch]
                spark.createDataFrame(rows, APPENDED_SCHEMA).write.mode("append").parquet(log_path)
        rounds += 1
    if unfinished is None:
        return spark.createDataFrame([], RESUME_SCHEMA)
    return trials_so_far().join(unfinished, "study_id", "left_semi").select(*columns, "resumed")
