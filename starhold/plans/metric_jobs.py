"""Evaluation jobs: a fixed stand-in age rule, and stored model runs against the true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.functions import label_to_int, nan_to_null
from starhold.operators.cleaning import distinct_passengers
from starhold.operators.metrics import accuracy_row, confusion_cells, confusion_counts, report_rows
from starhold.sources.tables import read_table


def standin_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled rows with label and the stand-in prediction: Age above 25 (missing as 0)."""
    labelled = read_table(spark, base_dir, "manifest")
    return distinct_passengers(labelled).select(
        label_to_int(S.LABEL, "manifest").alias("label"),
        (F.coalesce(nan_to_null("Age"), F.lit(0.0)) > 25).cast("int").alias("prediction"),
    )


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy of the stand-in rule."""
    return accuracy_row(standin_predictions(spark, base_dir), "label", "prediction")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four (label, prediction) cells of the stand-in rule."""
    counts = confusion_counts(standin_predictions(spark, base_dir), "label", "prediction")
    return confusion_cells(counts)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, stand-in rule."""
    counts = confusion_counts(standin_predictions(spark, base_dir), "label", "prediction")
    return report_rows(counts)


def run_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored predictions with the true label (null for a passenger not in the manifest)."""
    labelled = read_table(spark, base_dir, "manifest")
    truth = distinct_passengers(labelled).select(S.KEY, F.col(S.LABEL).cast("int").alias("label"))
    preds = read_table(spark, base_dir, "run_predictions").dropDuplicates(["run_id", S.KEY])
    return preds.join(truth, S.KEY, "left").select(
        "run_id", S.KEY, F.col("predicted").cast("int").alias("prediction"), "label"
    )


def run_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored, unscored and correct passengers and accuracy of every stored run."""
    rows = run_rows(spark, base_dir)
    return rows.groupBy("run_id").agg(
        F.count_if(F.col("prediction").isNotNull()).alias("scored"),
        F.count_if(F.col("prediction").isNull()).alias("unscored"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("scored").cast("double")))


def run_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four cells per stored run; rows with a null prediction are left out."""
    counts = confusion_counts(run_rows(spark, base_dir), "label", "prediction", by=["run_id"])
    return confusion_cells(counts, by=["run_id"])


def run_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report rows for every stored run."""
    counts = confusion_counts(run_rows(spark, base_dir), "label", "prediction", by=["run_id"])
    return report_rows(counts, by=["run_id"])


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

_STANDIN = """lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest),
pred AS (
  SELECT CAST(Transported AS INTEGER) AS label,
    CAST(COALESCE(CASE WHEN isnan(Age) THEN NULL ELSE Age END, 0) > 25 AS INTEGER) AS prediction
  FROM lab
)"""

_CELLS = """cells AS (
  SELECT g.label, g.prediction, CAST(count(p.label) AS BIGINT) AS rows
  FROM (SELECT * FROM (VALUES (0), (1)) a(label), (VALUES (0), (1)) b(prediction)) g
  LEFT JOIN pred p ON p.label = g.label AND p.prediction = g.prediction
  GROUP BY g.label, g.prediction
)"""


def _report(group: str = "") -> str:
    """Report rows from per-group cells c00, c01, c10, c11 in a CTE named wide."""
    g = f"{group}, " if group else ""
    return f"""r AS (
  SELECT {g}
    c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS n,
    COALESCE(c00 / NULLIF(c00 + c10, 0), 0) AS p0, COALESCE(c00 / NULLIF(c00 + c01, 0), 0) AS r0,
    COALESCE(c11 / NULLIF(c11 + c01, 0), 0) AS p1, COALESCE(c11 / NULLIF(c10 + c11, 0), 0) AS r1,
    COALESCE((c00 + c11) / NULLIF(c00 + c01 + c10 + c11, 0), 0) AS acc
  FROM wide
),
f AS (
  SELECT *, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1,
    COALESCE(s0 / NULLIF(n, 0), 0) AS w0, COALESCE(s1 / NULLIF(n, 0), 0) AS w1
  FROM r
)
SELECT {g}'0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT {g}'1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT {g}'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT {g}'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT {g}'weighted avg', w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1, CAST(n AS BIGINT) FROM f"""


ACCURACY_SQL = f"""WITH {_STANDIN}
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
  count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy FROM pred"""

CONFUSION_MATRIX_SQL = f"""WITH {_STANDIN}, {_CELLS}
SELECT label, prediction, rows FROM cells"""

_WIDE = """wide AS (
  SELECT CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS c00,
    CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS c01,
    CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS c10,
    CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS c11
  FROM pred
)"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_STANDIN}, {_WIDE}, {_report()}"""

_RUNS = """lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest),
preds AS (SELECT DISTINCT ON (run_id, PassengerId) * FROM run_predictions),
joined AS (
  SELECT p.run_id, CAST(p.predicted AS INTEGER) AS prediction, CAST(l.Transported AS INTEGER) AS label
  FROM preds p LEFT JOIN lab l USING (PassengerId)
)"""

RUN_ACCURACY_SQL = f"""WITH {_RUNS}
SELECT run_id, CAST(count(prediction) AS BIGINT) AS scored,
  CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS unscored,
  CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
  count(*) FILTER (WHERE prediction = label) / NULLIF(count(prediction), 0) AS accuracy
FROM joined GROUP BY run_id"""

_RUN_WIDE = """wide AS (
  SELECT run_id,
    CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS c00,
    CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS c01,
    CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS c10,
    CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS c11
  FROM joined GROUP BY run_id
)"""

RUN_CONFUSION_MATRIX_SQL = f"""WITH {_RUNS}, {_RUN_WIDE}
SELECT run_id, 0 AS label, 0 AS prediction, CAST(c00 AS BIGINT) AS rows FROM wide
UNION ALL SELECT run_id, 0, 1, CAST(c01 AS BIGINT) FROM wide
UNION ALL SELECT run_id, 1, 0, CAST(c10 AS BIGINT) FROM wide
UNION ALL SELECT run_id, 1, 1, CAST(c11 AS BIGINT) FROM wide"""

RUN_CLASSIFICATION_REPORT_SQL = f"""WITH {_RUNS}, {_RUN_WIDE}, {_report('run_id')}"""


# Width of the decision-value bins of the calibration report.
DECISION_BIN_WIDTH = 0.5


def run_decision_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored run and decision-value bin: scored passengers, share truly transported and the
    share predicted transported, to see how the decision value relates to the outcome.

    Bins are [k w, (k + 1) w) with w = 0.5; repeated rows count once and unscored rows are left
    out. One aggregate grouped by run and bin.
    """
    rows = read_table(spark, base_dir, "run_predictions").dropDuplicates(["run_id", S.KEY])
    labelled = read_table(spark, base_dir, "manifest")
    truth = distinct_passengers(labelled).select(S.KEY, F.col(S.LABEL).cast("int").alias("label"))
    scored = rows.where(F.col("decision").isNotNull()).join(truth, S.KEY, "inner")
    binned = scored.select(
        "run_id", F.floor(F.col("decision") / DECISION_BIN_WIDTH).cast("int").alias("bin"), "label",
        F.col("predicted").cast("int").alias("p"),
    )
    return binned.groupBy("run_id", "bin").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg("label").alias("transported_share"),
        F.avg("p").alias("predicted_share"),
    ).select(
        "run_id", "bin", (F.col("bin") * DECISION_BIN_WIDTH).alias("decision_low"),
        ((F.col("bin") + 1) * DECISION_BIN_WIDTH).alias("decision_high"), "passengers",
        "transported_share", "predicted_share",
    )


RUN_DECISION_CALIBRATION_SQL = """WITH lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest),
preds AS (SELECT DISTINCT ON (run_id, PassengerId) * FROM run_predictions),
b AS (
  SELECT p.run_id, CAST(floor(p.decision / 0.5) AS INTEGER) AS bin, CAST(l.Transported AS INTEGER) AS label,
    CAST(p.predicted AS INTEGER) AS pr
  FROM preds p JOIN lab l USING (PassengerId) WHERE p.decision IS NOT NULL
)
SELECT run_id, bin, bin * 0.5 AS decision_low, (bin + 1) * 0.5 AS decision_high, CAST(count(*) AS BIGINT) AS passengers,
  avg(label) AS transported_share, avg(pr) AS predicted_share
FROM b GROUP BY run_id, bin"""
