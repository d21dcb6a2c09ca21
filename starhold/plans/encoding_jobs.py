"""Scaling, one-hot encoding and feature assembly, fitted on the training split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.operators.cleaning import CleaningModel, distinct_passengers, fit_distinct
from starhold.operators.encoding import EncoderModel, fit_encoder, layout_frame
from starhold.operators.encoding import scaler_statistics as scaler_stats
from starhold.operators.kernel import gamma_scale as gamma_scale_of
from starhold.operators.kernel import rbf_similarities
from starhold.operators.splitting import smallest_by_hash
from starhold.operators.splitting import stratified_split as assign_split
from starhold.plans.sql_fragments import AGE_MEDIAN, CLEANED, DISTINCT_MANIFESTS, MODES, SPLIT
from starhold.sources.tables import read_table
from starhold.storage import run_folder, write_table

# Gamma and landmark count of the fixed stand-in kernel model used to check the scoring path.
STANDIN_GAMMA = 0.1
STANDIN_LANDMARKS = 8


@dataclass
class Prepared:
    """Cleaned rows with ``source``, ``split`` and ``label``, and the cleaning statistics."""

    rows: DataFrame
    cleaning: CleaningModel


def prepare(spark: SparkSession, base_dir: str, unlabelled: bool = False) -> Prepared:
    """Cleaned labelled rows with their split; ``unlabelled`` adds the rows to score."""
    folder = run_folder(spark, "prepared")
    used = [S.KEY, "Age", *S.SPEND, *S.CATEGORICAL]
    # Every passenger once, stored by columns: the fits and the split each read a few of them.
    distinct = write_table(distinct_passengers(read_table(spark, base_dir, "manifest").select(*used, S.LABEL)), f"{folder}/distinct")
    cleaning = fit_distinct(distinct)
    cleaned = cleaning.transform(distinct.withColumn("source", F.lit(S.LABELLED))).withColumnRenamed(S.LABEL, "label")
    rows = assign_split(cleaned, "label", S.KEY, S.VALIDATION_FRACTION, S.SPLIT_SEED)
    if unlabelled:
        blind = distinct_passengers(read_table(spark, base_dir, "manifest_blind").select(*used)).withColumn("source", F.lit(S.UNLABELLED))
        rows = rows.unionByName(
            cleaning.transform(blind).withColumn("label", F.lit(None).cast("int")).withColumn("split", F.lit("unlabelled"))
        )
    return Prepared(write_table(rows, f"{folder}/rows"), cleaning)


def fitted(spark: SparkSession, base_dir: str, unlabelled: bool = True) -> tuple[DataFrame, EncoderModel]:
    """Cleaned rows with their split (stored once, then reused) and the encoder fitted on the training split."""
    rows = prepare(spark, base_dir, unlabelled).rows
    return rows, fit_encoder(rows.where(F.col("split") == "train"))


def scaler_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population stddev and divisor of the six numeric features on the training split."""
    rows = prepare(spark, base_dir).rows
    return scaler_stats(rows.where(F.col("split") == "train"))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features of every cleaned passenger scaled with training statistics."""
    rows, enc = fitted(spark, base_dir)
    return rows.select(S.KEY, "source", *enc.scaled())


def feature_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, source column and category of every slot of the encoded vector."""
    _, enc = fitted(spark, base_dir, unlabelled=False)
    return layout_frame(spark, enc)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator block of the categorical features of every cleaned passenger."""
    rows, enc = fitted(spark, base_dir)
    return rows.select(S.KEY, "source", enc.onehot())


def assembled(spark: SparkSession, base_dir: str, unlabelled: bool = True) -> tuple[DataFrame, EncoderModel]:
    rows, enc = fitted(spark, base_dir, unlabelled)
    return rows.select(S.KEY, "split", "label", enc.features()), enc


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full feature vector (scaled block, then one-hot block) with label and split."""
    return assembled(spark, base_dir)[0]


def gamma_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """'scale' gamma of the encoded training matrix."""
    feats, _ = assembled(spark, base_dir, unlabelled=False)
    return gamma_scale_of(feats.where(F.col("split") == "train"))


def standin_landmarks(rows: DataFrame, encoder: EncoderModel, m: int = STANDIN_LANDMARKS) -> list:
    """Rows of landmark rank 1 to m among cleaned training rows, with features and label, in rank order."""
    top = smallest_by_hash(rows.where(F.col("split") == "train").select(S.KEY), "landmark", S.SPLIT_SEED, m)
    chosen = rows.join(F.broadcast(top), S.KEY).select("rank", encoder.features(), "label")
    return sorted(chosen.collect(), key=lambda r: r["rank"])


def rbf_kernel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """RBF similarities (gamma 0.1) of every passenger to the first eight landmarks."""
    rows, encoder = fitted(spark, base_dir)
    marks = standin_landmarks(rows, encoder)
    feats = rows.select(S.KEY, encoder.features())
    return feats.select(S.KEY, rbf_similarities("features", [r["features"] for r in marks], STANDIN_GAMMA).alias("kernel"))


def standin_decision(marks: list) -> F.Column:
    """Decision of the fixed kernel model: +1/-1 per landmark by its label, intercept 0."""
    kernel = rbf_similarities("features", [r["features"] for r in marks], STANDIN_GAMMA)
    coefs = F.array(*[F.lit(1.0 if r["label"] == 1 else -1.0) for r in marks])
    return F.aggregate(F.zip_with(kernel, coefs, lambda k, c: k * c), F.lit(0.0), lambda a, x: a + x)


def standin_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned passenger scored by the fixed stand-in kernel model."""
    rows, encoder = fitted(spark, base_dir)
    decision = standin_decision(standin_landmarks(rows, encoder))
    scored = rows.select(S.KEY, "split", encoder.features()).select(S.KEY, "split", decision.alias("decision"))
    return scored.select(
        S.KEY, "split", "decision",
        (F.col("decision") > 0).cast("int").alias("prediction"),
        (F.col("decision") > 0).alias(S.LABEL),
    )


def svm_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision value and class of every passenger under the fixed stand-in kernel model."""
    return standin_scores(spark, base_dir).select(S.KEY, "decision", "prediction", S.LABEL)


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

_TRAIN_CLEANED = f"""{DISTINCT_MANIFESTS}, {MODES}, {AGE_MEDIAN}, {CLEANED}, {SPLIT},
train AS (SELECT c.* FROM cleaned c JOIN split s USING (PassengerId) WHERE s.split = 'train')"""

SCALER_STATISTICS_SQL = f"WITH {_TRAIN_CLEANED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS stddev, "
    f"CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS divisor FROM train"
    for c in S.NUMERIC
)

FEATURE_LAYOUT_SQL = f"""WITH {_TRAIN_CLEANED},
cats AS (
  SELECT DISTINCT 0 AS o, 'HomePlanet' AS column_name, HomePlanet AS category FROM train
  UNION ALL SELECT DISTINCT 1, 'CryoSleep', CAST(CryoSleep AS VARCHAR) FROM train
  UNION ALL SELECT DISTINCT 2, 'Destination', Destination FROM train
  UNION ALL SELECT DISTINCT 3, 'VIP', CAST(VIP AS VARCHAR) FROM train
),
nums AS (SELECT * FROM (VALUES {', '.join(f"({i}, '{c}')" for i, c in enumerate(S.NUMERIC))}) v(position, column_name))
SELECT CAST(position AS INTEGER) AS position, column_name, NULL::VARCHAR AS category FROM nums
UNION ALL
SELECT CAST({len(S.NUMERIC)} + row_number() OVER (ORDER BY o, category) - 1 AS INTEGER), column_name, category FROM cats"""
