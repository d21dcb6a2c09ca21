"""Jobs over the search logs: best trials, progress, running bests, seeded candidates, proposals."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold import storage
from starhold.operators.tuning import Space, startup_candidate, tpe_propose
from starhold.operators.tuning import candidates_frame
from starhold.sources.tables import read_table

# Functions of this module run inside Spark tasks; ship them by value so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES = ("COMPLETE", "FAIL", "RUNNING")


def distinct_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trial log with re-logged copies removed (rows sharing study and trial are copies)."""
    return read_table(spark, base_dir, "search_trials").dropDuplicates(["study_id", "trial"])


def trial_sources(logged: DataFrame, resumed: DataFrame) -> DataFrame:
    """Where each trial of the searches in ``resumed`` was finished: in the first log, by a later run, or not at all.

    ``resumed`` has a ``resume_id`` that grows with the runs; of several runs that finished a trial, the first
    counts. An attempt that was cut off never hides a finished one.
    """
    attempt = lambda df, by_run, run: df.select(
        "study_id", "trial", F.when(
            F.col("state").isin("COMPLETE", "FAIL"), F.struct(F.lit(by_run).alias("by_run"), run.alias("resume_id"), "mean_accuracy")
        ).alias("finished"),
    )
    kind = resumed.schema["resume_id"].dataType
    of_resumed = logged.join(resumed.select("study_id").distinct(), "study_id", "left_semi")
    attempts = attempt(of_resumed, False, F.lit(None).cast(kind)).union(attempt(resumed, True, F.col("resume_id")))
    return attempts.groupBy("study_id", "trial").agg(F.min("finished").alias("first")).select(
        "study_id", "trial", F.when(F.col("first").isNull(), "unfinished").when(F.col("first.by_run"), "run").otherwise("log").alias("source"),
        "first.resume_id", "first.mean_accuracy",
    )


def resume_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which trials of resumed searches came from the log, and which run fitted the others."""
    return trial_sources(read_table(spark, base_dir, "search_trials"), read_table(spark, base_dir, "resumed_trials"))


def best_completed(trials: DataFrame) -> DataFrame:
    """(study_id, trial, C, gamma, mean_accuracy, completed): best COMPLETE trial per study.

    One aggregate: the largest (mean_accuracy, -trial) pair wins, so the earliest trial wins a tie.
    """
    done = trials.where((F.col("state") == "COMPLETE") & F.col("mean_accuracy").isNotNull())
    best = done.groupBy("study_id").agg(
        F.max(F.struct(F.col("mean_accuracy"), (-F.col("trial")).alias("neg_trial"), "C", "gamma")).alias("b"),
        F.count(F.lit(1)).alias("completed"),
    )
    return best.select(
        "study_id", (-F.col("b.neg_trial")).cast("int").alias("trial"), F.col("b.C").alias("C"),
        F.col("b.gamma").alias("gamma"), F.col("b.mean_accuracy").alias("mean_accuracy"), "completed",
    )


def best_trial_per_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best completed trial of every logged search; searches without one are absent."""
    return best_completed(distinct_trials(spark, base_dir))


def trial_aggregates(trials: DataFrame) -> DataFrame:
    """Per study: trials by state, best COMPLETE score and latest finish (streaming-safe)."""
    return trials.groupBy("study_id").agg(
        F.count_if(F.col("state") == "COMPLETE").alias("complete"),
        F.count_if(F.col("state") == "FAIL").alias("failed"),
        F.count_if(F.col("state") == "RUNNING").alias("running"),
        F.max(F.when(F.col("state") == "COMPLETE", F.col("mean_accuracy"))).alias("best_accuracy"),
        F.max("finished_at").alias("last_finished_at"),
    )


def progress_from(studies: DataFrame, per: DataFrame) -> DataFrame:
    """Progress of every study from per-study trial aggregates; studies without trials included."""
    joined = studies.select("study_id", "n_trials").join(per, "study_id", "left")
    zero = F.lit(0).cast("bigint")
    complete, failed, running = (F.coalesce(F.col(c), zero) for c in ("complete", "failed", "running"))
    remaining = F.greatest(F.col("n_trials").cast("bigint") - complete - failed, zero)
    return joined.select(
        "study_id", F.col("n_trials").cast("int").alias("n_trials"), complete.alias("complete"),
        failed.alias("failed"), running.alias("running"), remaining.alias("remaining"),
        ((remaining == 0) & (running == 0)).alias("finished"), "best_accuracy", "last_finished_at",
    )


def progress(studies: DataFrame, trials: DataFrame) -> DataFrame:
    """Per study: trials by state, remaining to plan, finished flag, best score, last activity."""
    return progress_from(studies, trial_aggregates(trials))


def study_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """State of every search against its plan."""
    return progress(read_table(spark, base_dir, "search_studies"), distinct_trials(spark, base_dir))


def running_best_per_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best mean accuracy so far after each trial, and whether the trial set a new best."""
    trials = distinct_trials(spark, base_dir)
    complete_score = F.when(F.col("state") == "COMPLETE", F.col("mean_accuracy"))
    upto = Window.partitionBy("study_id").orderBy("trial").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("study_id").orderBy("trial").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max(complete_score).over(before)
    new_best = (F.col("state") == "COMPLETE") & F.col("mean_accuracy").isNotNull() & (
        best_before.isNull() | (F.col("mean_accuracy") > best_before)
    )
    return trials.select(
        "study_id", "trial", "state", "mean_accuracy",
        F.max(complete_score).over(upto).alias("best_so_far"), new_best.alias("new_best"),
    )


def log_uniform_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded log-uniform starting candidates of every search, trial 0 to n_trials - 1."""
    return candidates_frame(read_table(spark, base_dir, "search_studies"))


# Stand-in score of a candidate, peaking at C = 10 and gamma = 0.03.
def standin_score(C, gamma):
    return F.round(1.0 / (1.0 + F.abs(F.log(C / 10.0)) + F.abs(F.log(gamma / 0.03))), 6)


def best_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best candidate of each search under the stand-in score; the earliest trial wins a tie."""
    cands = candidates_frame(read_table(spark, base_dir, "search_studies"))
    scored = cands.withColumn("score", standin_score(F.col("C"), F.col("gamma")))
    best = scored.groupBy("study_id").agg(
        F.max(F.struct("score", (-F.col("trial")).alias("neg_trial"), "C", "gamma")).alias("b")
    )
    return best.select(
        "study_id", (-F.col("b.neg_trial")).cast("int").alias("trial"), F.col("b.C").alias("C"),
        F.col("b.gamma").alias("gamma"), F.col("b.score").alias("score"),
    )


PROPOSAL_SCHEMA = "study_id bigint, trial int, C double, gamma double"


def _propose_group(pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    space = Space(float(first["c_low"]), float(first["c_high"]), float(first["gamma_low"]),
                  float(first["gamma_high"]), int(first["sampler_seed"]))
    logged = pdf[pdf["trial"].notna()]
    next_trial = int(logged["trial"].max()) + 1 if len(logged) else 0
    done = logged[(logged["state"] == "COMPLETE") & logged["mean_accuracy"].notna()]
    history = [(int(r.trial), float(r.C), float(r.gamma), float(r.mean_accuracy)) for r in done.itertuples()]
    if history:
        c, g = tpe_propose(history, space, next_trial)
    else:
        c, g = startup_candidate(space, next_trial)
    return pd.DataFrame([{"study_id": int(first["study_id"]), "trial": next_trial, "C": c, "gamma": g}])


def tpe_next_proposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next (C, gamma) of every search from its completed trials, one group per search.

    Each group holds one search's trial log, which is bounded by its planned trial count.
    """
    studies = read_table(spark, base_dir, "search_studies").select(
        "study_id", "sampler_seed", "c_low", "c_high", "gamma_low", "gamma_high"
    )
    trials = distinct_trials(spark, base_dir).select("study_id", "trial", "C", "gamma", "mean_accuracy", "state")
    return studies.join(trials, "study_id", "left").groupBy("study_id").applyInPandas(_propose_group, PROPOSAL_SCHEMA)


TRIAL_RULES = ("out_of_bounds", "score_state", "fold_count", "mean_mismatch", "conflict")


def validate_trial_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per search and rule (zero counts included); offending rows are quarantined."""
    studies = read_table(spark, base_dir, "search_studies")
    rows = read_table(spark, base_dir, "search_trials").dropDuplicates()
    per_key = Window.partitionBy("study_id", "trial")
    rows = rows.withColumn("_copies", F.count(F.lit(1)).over(per_key))
    joined = rows.join(
        studies.select("study_id", "c_low", "c_high", "gamma_low", "gamma_high", "n_folds",
                       F.lit(True).alias("_known")),
        "study_id", "left",
    )
    fold_mean = F.aggregate("fold_accuracy", F.lit(0.0), lambda a, x: a + x) / F.size("fold_accuracy")
    complete = F.col("state") == "COMPLETE"
    checks = {
        "out_of_bounds": (F.col("C") < F.col("c_low")) | (F.col("C") > F.col("c_high"))
        | (F.col("gamma") < F.col("gamma_low")) | (F.col("gamma") > F.col("gamma_high")),
        "score_state": (complete & F.col("mean_accuracy").isNull())
        | (F.col("state").isin("FAIL", "RUNNING") & F.col("mean_accuracy").isNotNull()),
        "fold_count": complete & (F.coalesce(F.size("fold_accuracy"), F.lit(-1)) != F.col("n_folds")),
        "mean_mismatch": F.col("mean_accuracy").isNotNull() & F.col("fold_accuracy").isNotNull()
        & (F.size("fold_accuracy") > 0) & (F.abs(F.col("mean_accuracy") - fold_mean) > 1e-9),
        "conflict": F.col("_copies") > 1,
    }
    folder = storage.run_folder(spark, "trial_log_quarantine")
    flagged = storage.write_table(
        joined.select("*", *[F.coalesce(cond, F.lit(False)).alias(f"_r_{name}") for name, cond in checks.items()]),
        f"{folder}/flagged",
    )
    known = flagged.where(F.col("_known").isNotNull())
    unknown = flagged.where(F.col("_known").isNull())
    counts = studies.select("study_id").join(
        known.groupBy("study_id").agg(*[F.count_if(F.col(f"_r_{r}")).alias(r) for r in TRIAL_RULES]),
        "study_id", "left",
    )
    stacked = ", ".join(f"'{r}', coalesce(`{r}`, 0)" for r in TRIAL_RULES)
    result = counts.selectExpr("study_id", f"stack({len(TRIAL_RULES)}, {stacked}) AS (rule, violations)")
    unknown_counts = unknown.groupBy("study_id").agg(F.count(F.lit(1)).alias("violations")).select(
        "study_id", F.lit("unknown_study").alias("rule"), "violations"
    )
    out = result.unionByName(unknown_counts)
    trial_cols = [c for c in read_table(spark, base_dir, "search_trials").columns]
    quarantine = flagged.select(
        *trial_cols,
        F.filter(
            F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in TRIAL_RULES],
                    F.when(F.col("_known").isNull(), F.lit("unknown_study"))),
            lambda x: x.isNotNull(),
        ).alias("rules"),
    ).where(F.size("rules") > 0)
    quarantine.write.parquet(f"{folder}/rows")
    return out


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

_TRIALS = "trials AS (SELECT DISTINCT ON (study_id, trial) * FROM search_trials)"

BEST_TRIAL_PER_STUDY_SQL = f"""WITH {_TRIALS},
done AS (SELECT * FROM trials WHERE state = 'COMPLETE' AND mean_accuracy IS NOT NULL)
SELECT study_id, trial, C, gamma, mean_accuracy, completed FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY mean_accuracy DESC, trial ASC) AS rn,
    CAST(count(*) OVER (PARTITION BY study_id) AS BIGINT) AS completed
  FROM done
) WHERE rn = 1"""

STUDY_PROGRESS_SQL = f"""WITH {_TRIALS},
per AS (
  SELECT study_id, count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
    count(*) FILTER (WHERE state = 'FAIL') AS failed, count(*) FILTER (WHERE state = 'RUNNING') AS running,
    max(mean_accuracy) FILTER (WHERE state = 'COMPLETE') AS best_accuracy, max(finished_at) AS last_finished_at
  FROM trials GROUP BY study_id
)
SELECT s.study_id, CAST(s.n_trials AS INTEGER) AS n_trials,
  CAST(COALESCE(complete, 0) AS BIGINT) AS complete, CAST(COALESCE(failed, 0) AS BIGINT) AS failed,
  CAST(COALESCE(running, 0) AS BIGINT) AS running,
  CAST(greatest(s.n_trials - COALESCE(complete, 0) - COALESCE(failed, 0), 0) AS BIGINT) AS remaining,
  greatest(s.n_trials - COALESCE(complete, 0) - COALESCE(failed, 0), 0) = 0 AND COALESCE(running, 0) = 0 AS finished,
  best_accuracy, timezone('UTC', last_finished_at) AS last_finished_at
FROM search_studies s LEFT JOIN per USING (study_id)"""

RUNNING_BEST_PER_STUDY_SQL = f"""WITH {_TRIALS},
w AS (
  SELECT study_id, trial, state, mean_accuracy,
    max(CASE WHEN state = 'COMPLETE' THEN mean_accuracy END)
      OVER (PARTITION BY study_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
    max(CASE WHEN state = 'COMPLETE' THEN mean_accuracy END)
      OVER (PARTITION BY study_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM trials
)
SELECT study_id, trial, state, mean_accuracy, best_so_far,
  COALESCE(state = 'COMPLETE' AND mean_accuracy IS NOT NULL AND (before IS NULL OR mean_accuracy > before), false) AS new_best
FROM w"""

_CANDIDATES = """cands AS (
  SELECT study_id, CAST(t.trial AS INTEGER) AS trial,
    exp(ln(c_low) + CAST('0x' || substr(md5('C:' || sampler_seed || ':' || t.trial), 1, 13) AS BIGINT) / pow(16, 13)
        * ln(c_high / c_low)) AS C,
    exp(ln(gamma_low) + CAST('0x' || substr(md5('gamma:' || sampler_seed || ':' || t.trial), 1, 13) AS BIGINT) / pow(16, 13)
        * ln(gamma_high / gamma_low)) AS gamma
  FROM search_studies, LATERAL (SELECT unnest(range(n_trials)) AS trial) t
)"""

LOG_UNIFORM_CANDIDATES_SQL = f"""WITH {_CANDIDATES} SELECT study_id, trial, C, gamma FROM cands"""

BEST_TRIAL_SQL = f"""WITH {_CANDIDATES},
scored AS (SELECT *, round(1 / (1 + abs(ln(C / 10)) + abs(ln(gamma / 0.03))), 6) AS score FROM cands)
SELECT study_id, trial, C, gamma, score FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY score DESC, trial ASC) AS rn FROM scored
) WHERE rn = 1"""

VALIDATE_TRIAL_LOG_SQL = """WITH rows AS (SELECT DISTINCT * FROM search_trials),
r AS (
  SELECT t.*, s.study_id IS NOT NULL AS known, s.n_folds,
    (t.C < s.c_low OR t.C > s.c_high OR t.gamma < s.gamma_low OR t.gamma > s.gamma_high) AS out_of_bounds,
    ((t.state = 'COMPLETE' AND t.mean_accuracy IS NULL)
      OR (t.state IN ('FAIL', 'RUNNING') AND t.mean_accuracy IS NOT NULL)) AS score_state,
    (t.state = 'COMPLETE' AND COALESCE(len(t.fold_accuracy), -1) <> s.n_folds) AS fold_count,
    (t.mean_accuracy IS NOT NULL AND t.fold_accuracy IS NOT NULL AND len(t.fold_accuracy) > 0
      AND abs(t.mean_accuracy - list_sum(t.fold_accuracy) / len(t.fold_accuracy)) > 1e-9) AS mean_mismatch,
    count(*) OVER (PARTITION BY t.study_id, t.trial) > 1 AS conflict
  FROM rows t LEFT JOIN search_studies s USING (study_id)
),
per AS (
  SELECT study_id,
    count(*) FILTER (WHERE COALESCE(out_of_bounds, false)) AS out_of_bounds,
    count(*) FILTER (WHERE COALESCE(score_state, false)) AS score_state,
    count(*) FILTER (WHERE COALESCE(fold_count, false)) AS fold_count,
    count(*) FILTER (WHERE COALESCE(mean_mismatch, false)) AS mean_mismatch,
    count(*) FILTER (WHERE COALESCE(conflict, false)) AS conflict
  FROM r WHERE known GROUP BY study_id
),
grid AS (
  SELECT s.study_id, u.rule, CASE u.rule WHEN 'out_of_bounds' THEN out_of_bounds WHEN 'score_state' THEN score_state
    WHEN 'fold_count' THEN fold_count WHEN 'mean_mismatch' THEN mean_mismatch ELSE conflict END AS v
  FROM search_studies s LEFT JOIN per USING (study_id),
    (VALUES ('out_of_bounds'), ('score_state'), ('fold_count'), ('mean_mismatch'), ('conflict')) u(rule)
)
SELECT study_id, rule, CAST(COALESCE(v, 0) AS BIGINT) AS violations FROM grid
UNION ALL
SELECT study_id, 'unknown_study', CAST(count(*) AS BIGINT) FROM r WHERE NOT known GROUP BY study_id"""

RESUME_LOG_REPORT_SQL = """
WITH a AS (SELECT study_id, trial, NULL AS resume_id, mean_accuracy, state FROM search_trials WHERE study_id IN (SELECT study_id FROM resumed_trials)
           UNION ALL SELECT study_id, trial, resume_id, mean_accuracy, state FROM resumed_trials),
r AS (SELECT *, row_number() OVER (PARTITION BY study_id, trial ORDER BY state NOT IN ('COMPLETE', 'FAIL'), resume_id NULLS FIRST) AS k FROM a)
SELECT study_id, trial, CASE WHEN state NOT IN ('COMPLETE', 'FAIL') THEN 'unfinished' WHEN resume_id IS NULL THEN 'log' ELSE 'run' END AS source,
       CASE WHEN state IN ('COMPLETE', 'FAIL') THEN resume_id END AS resume_id, CASE WHEN state IN ('COMPLETE', 'FAIL') THEN mean_accuracy END AS mean_accuracy
FROM r WHERE k = 1"""
