"""Holdout split, cross-validation folds and landmark choice over distinct labelled passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.functions import label_to_int
from starhold.operators.cleaning import distinct_passengers
from starhold.operators.splitting import smallest_by_hash, stratified_kfold as assign_folds
from starhold.operators.splitting import stratified_split as assign_split
from starhold.plans.sql_fragments import DISTINCT_MANIFESTS, FOLDS, SPLIT
from starhold.sources.tables import read_table
from starhold.storage import cut_lineage


def labelled_with_split(spark: SparkSession, base_dir: str, seed: int = S.SPLIT_SEED) -> DataFrame:
    """Distinct labelled passengers with ``label`` (0/1) and ``split`` ('train' or 'validation').

    Only ids and labels are read, and stored once, because the split reads them several times.
    """
    labelled = read_table(spark, base_dir, "manifest").select(S.KEY, S.LABEL)
    rows = cut_lineage(distinct_passengers(labelled).select(S.KEY, label_to_int(S.LABEL, "manifest").alias("label")))
    return assign_split(rows, "label", S.KEY, S.VALIDATION_FRACTION, seed)


def training_folds(spark: SparkSession, base_dir: str, k: int = S.N_FOLDS, seed: int = S.SPLIT_SEED) -> DataFrame:
    """Training-split rows with their cross-validation ``fold``."""
    train = cut_lineage(labelled_with_split(spark, base_dir, seed).where(F.col("split") == "train"))
    return assign_folds(train, "label", S.KEY, k, seed)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct labelled passenger with its label and split (20% validation, seed 42)."""
    return labelled_with_split(spark, base_dir).select(S.KEY, "label", "split")


def stratified_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training passenger with its fold (k = 5, seed 42)."""
    return training_folds(spark, base_dir).select(S.KEY, "label", "fold")


def split_class_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of each class within the training and validation splits."""
    split = labelled_with_split(spark, base_dir)
    aggs = [
        F.count_if((F.col("split") == s) & (F.col("label") == c)).alias(f"{s}_{c}")
        for s in ("train", "validation") for c in (0, 1)
    ]
    stacked = ", ".join(f"'{s}', {c}, `{s}_{c}`" for s in ("train", "validation") for c in (0, 1))
    long = split.agg(*aggs).selectExpr(f"stack(4, {stacked}) AS (split, label, rows)")
    return long.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def fold_class_counts(spark: SparkSession, base_dir: str, k: int = S.N_FOLDS) -> DataFrame:
    """Training rows per fold and class, empty cells included."""
    folds = training_folds(spark, base_dir, k)
    aggs = [
        F.count_if((F.col("fold") == f) & (F.col("label") == c)).alias(f"c_{f}_{c}")
        for f in range(k) for c in (0, 1)
    ]
    stacked = ", ".join(f"{f}, {c}, c_{f}_{c}" for f in range(k) for c in (0, 1))
    return folds.agg(*aggs).selectExpr(f"stack({2 * k}, {stacked}) AS (fold, label, rows)")


def landmark_selection(spark: SparkSession, base_dir: str, m: int = S.N_LANDMARKS) -> DataFrame:
    """The m training passengers with the smallest seeded landmark hash, ranked from 1."""
    train = labelled_with_split(spark, base_dir).where(F.col("split") == "train").select(S.KEY)
    return smallest_by_hash(train, "landmark", S.SPLIT_SEED, m).select(S.KEY, "rank")


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

STRATIFIED_SPLIT_SQL = f"""WITH {DISTINCT_MANIFESTS}, {SPLIT}
SELECT PassengerId, label, split FROM split"""

STRATIFIED_KFOLD_SQL = f"""WITH {DISTINCT_MANIFESTS}, {SPLIT}, {FOLDS}
SELECT PassengerId, label, fold FROM folds"""

SPLIT_CLASS_SHARES_SQL = f"""WITH {DISTINCT_MANIFESTS}, {SPLIT},
grid AS (SELECT * FROM (VALUES ('train'), ('validation')) s(split), (VALUES (0), (1)) l(label)),
counts AS (SELECT split, label, count(*) AS rows FROM split GROUP BY ALL)
SELECT g.split, g.label, CAST(COALESCE(rows, 0) AS BIGINT) AS rows,
  COALESCE(rows, 0) / sum(COALESCE(rows, 0)) OVER (PARTITION BY g.split) AS share
FROM grid g LEFT JOIN counts c ON g.split = c.split AND g.label = c.label"""

FOLD_CLASS_COUNTS_SQL = f"""WITH {DISTINCT_MANIFESTS}, {SPLIT}, {FOLDS},
grid AS (SELECT * FROM range(5) f(fold), (VALUES (0), (1)) l(label)),
counts AS (SELECT fold, label, count(*) AS rows FROM folds GROUP BY ALL)
SELECT CAST(g.fold AS INTEGER) AS fold, g.label, CAST(COALESCE(rows, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN counts c ON g.fold = c.fold AND g.label = c.label"""

LANDMARK_SELECTION_SQL = f"""WITH {DISTINCT_MANIFESTS}, {SPLIT}
SELECT PassengerId, CAST(rank AS INTEGER) AS rank FROM (
  SELECT PassengerId, row_number() OVER (ORDER BY md5('landmark:42:' || PassengerId), PassengerId) AS rank
  FROM split WHERE split = 'train'
) WHERE rank <= 256"""
