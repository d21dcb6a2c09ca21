"""Cleaning jobs over the two manifests.

Every job reads ``manifest`` (labelled) and ``manifest_blind`` (unlabelled) from ``base_dir``,
counts a re-delivered row once, and fits any statistic on distinct labelled rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.functions import label_to_int, nan_to_null
from starhold.operators.cleaning import (
    CleaningModel,
    combined_sources,
    distinct_passengers,
    fit_cleaning,
    save_cleaning,
)
from starhold.operators.cleaning import spend_filled as filled_spend
from starhold.functions import checked_log1p
from starhold.operators.profiling import exact_medians, collect_modes, unpivot_text
from starhold.sources.tables import read_manifests, read_table
from starhold.plans.sql_fragments import (
    AGE_GROUP,
    AGE_MEDIAN,
    CLEANED,
    DISTINCT_MANIFESTS,
    IMPUTED_AGE,
    MODES,
    mode_of,
    spend_filled,
)


def _both(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    labelled, unlabelled = read_manifests(spark, base_dir)
    return labelled, unlabelled, combined_sources(labelled, unlabelled)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical columns of both manifests with nulls filled by the labelled manifest's modes."""
    labelled, _, both = _both(spark, base_dir)
    modes = collect_modes(distinct_passengers(labelled), S.CATEGORICAL)
    return both.select(
        S.KEY, "source", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in S.CATEGORICAL]
    )


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of both manifests with missing values (null or NaN) set to the labelled exact median."""
    labelled, _, both = _both(spark, base_dir)
    median = exact_medians(distinct_passengers(labelled), ["Age"])["Age"][0]
    return both.select(S.KEY, "source", F.coalesce(nan_to_null("Age"), F.lit(median)).alias("Age"))


def spend_fill_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend columns of both manifests with null and NaN replaced by 0."""
    _, _, both = _both(spark, base_dir)
    return both.select(S.KEY, "source", *[filled_spend(c).alias(c) for c in S.SPEND])


def log1p_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + spend) after zero filling; a value at or below -1 fails the job."""
    _, _, both = _both(spark, base_dir)
    return both.select(S.KEY, "source", *[checked_log1p(filled_spend(c), c).alias(c) for c in S.SPEND])


def age_group_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed Age and its right-closed ordinal group for every passenger."""
    labelled, _, both = _both(spark, base_dir)
    model = CleaningModel(modes={}, age_median=exact_medians(distinct_passengers(labelled), ["Age"])["Age"][0])
    return both.select(S.KEY, "source", model.imputed_age(), model.age_group())


def label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 target of distinct labelled passengers; a null label fails the job."""
    labelled = read_table(spark, base_dir, "manifest")
    return distinct_passengers(labelled).select(S.KEY, label_to_int(S.LABEL, "manifest").alias("label"))


def cleaned(spark: SparkSession, base_dir: str) -> tuple[DataFrame, CleaningModel]:
    """Cleaned rows of both manifests and the statistics fitted on the labelled one."""
    labelled, _, both = _both(spark, base_dir)
    model = fit_cleaning(labelled)
    return model.transform(both), model


def clean_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-feature cleaned table of both manifests, written to shared storage.

    The fitted modes and median are saved beside the table and reused for the unlabelled rows.
    """
    table, model = cleaned(spark, base_dir)
    folder = storage.run_folder(spark, "clean_manifests")
    save_cleaning(spark, model, f"{folder}/statistics")
    return storage.write_table(table, f"{folder}/cleaned")


def cleaned_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per source and feature of the cleaned table (all zero), with row counts."""
    table, _ = cleaned(spark, base_dir)
    doubles = set(S.SPEND)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in S.FEATURES:
        miss = F.col(c).isNull() | F.isnan(c) if c in doubles else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(c))
    per_source = table.groupBy("source").agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in S.FEATURES)
    return per_source.selectExpr(
        "source", f"stack({len(S.FEATURES)}, {stacked}) AS (column_name, missing)", "_rows AS rows"
    )


def unseen_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed categorical values held by unlabelled rows but by no labelled row."""
    labelled, _, both = _both(spark, base_dir)
    modes = collect_modes(distinct_passengers(labelled), S.CATEGORICAL)
    imputed = both.select("source", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in S.CATEGORICAL])
    long = unpivot_text(imputed, S.CATEGORICAL, keep=["source"])
    per_value = long.groupBy("column_name", "value").agg(
        F.count_if(F.col("source") == S.LABELLED).alias("labelled"),
        F.count_if(F.col("source") == S.UNLABELLED).alias("passengers"),
    )
    return per_value.where("labelled = 0 AND passengers > 0").select("column_name", "value", "passengers")


def age_group_transport_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passengers per age group and the share transported."""
    labelled = read_table(spark, base_dir, "manifest")
    distinct = distinct_passengers(labelled)
    model = CleaningModel(modes={}, age_median=exact_medians(distinct, ["Age"])["Age"][0])
    return (
        distinct.select(model.age_group(), label_to_int(S.LABEL, "manifest").alias("y"))
        .groupBy("AgeGroup")
        .agg(F.count(F.lit(1)).alias("passengers"), F.sum("y").cast("bigint").alias("transported"))
        .withColumn("share", F.col("transported") / F.col("passengers"))
    )


def transport_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers and transported share per value of each imputed categorical column."""
    labelled = read_table(spark, base_dir, "manifest")
    distinct = distinct_passengers(labelled)
    modes = collect_modes(distinct, S.CATEGORICAL)
    imputed = distinct.select(
        label_to_int(S.LABEL, "manifest").alias("y"),
        *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in S.CATEGORICAL],
    )
    return (
        unpivot_text(imputed, S.CATEGORICAL, keep=["y"])
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("passengers"), F.sum("y").cast("bigint").alias("transported"))
        .withColumn("share", F.col("transported") / F.col("passengers"))
    )


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

IMPUTE_MODE_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}
SELECT PassengerId, source,
  COALESCE(HomePlanet, {mode_of('HomePlanet')}) AS HomePlanet,
  COALESCE(CryoSleep, {mode_of('CryoSleep', True)}) AS CryoSleep,
  COALESCE(Destination, {mode_of('Destination')}) AS Destination,
  COALESCE(VIP, {mode_of('VIP', True)}) AS VIP
FROM both_rows"""

IMPUTE_MEDIAN_SQL = f"""WITH {DISTINCT_MANIFESTS}, {AGE_MEDIAN}
SELECT PassengerId, source, {IMPUTED_AGE} AS Age FROM both_rows"""

SPEND_FILL_ZERO_SQL = f"""WITH {DISTINCT_MANIFESTS}
SELECT PassengerId, source, {', '.join(f'{spend_filled(c)} AS {c}' for c in S.SPEND)} FROM both_rows"""

LOG1P_SPEND_SQL = f"""WITH {DISTINCT_MANIFESTS}
SELECT PassengerId, source, {', '.join(f'ln(1 + {spend_filled(c)}) AS {c}' for c in S.SPEND)} FROM both_rows"""

AGE_GROUP_BINS_SQL = f"""WITH {DISTINCT_MANIFESTS}, {AGE_MEDIAN}
SELECT PassengerId, source, {IMPUTED_AGE} AS Age, CAST({AGE_GROUP} AS INTEGER) AS AgeGroup FROM both_rows"""

LABEL_ENCODING_SQL = f"""WITH {DISTINCT_MANIFESTS}
SELECT PassengerId, CAST(Transported AS INTEGER) AS label FROM lab"""

CLEAN_MANIFESTS_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}, {AGE_MEDIAN}, {CLEANED}
SELECT * FROM cleaned"""

CLEANED_NULL_AUDIT_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}, {AGE_MEDIAN}, {CLEANED},
long AS (
  {' UNION ALL '.join(
      f"SELECT source, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
      + (f" OR isnan({c})" if c in S.SPEND else "") + ") AS missing, count(*) AS rows FROM cleaned GROUP BY source"
      for c in S.FEATURES)}
)
SELECT source, column_name, CAST(missing AS BIGINT) AS missing, CAST(rows AS BIGINT) AS rows FROM long"""

_IMPUTED_CATEGORIES = f"""imputed AS (
  SELECT source, CAST(Transported AS INTEGER) AS y,
    COALESCE(HomePlanet, {mode_of('HomePlanet')}) AS HomePlanet,
    CAST(COALESCE(CryoSleep, {mode_of('CryoSleep', True)}) AS VARCHAR) AS CryoSleep,
    COALESCE(Destination, {mode_of('Destination')}) AS Destination,
    CAST(COALESCE(VIP, {mode_of('VIP', True)}) AS VARCHAR) AS VIP
  FROM both_rows
),
long AS (
  UNPIVOT imputed ON HomePlanet, CryoSleep, Destination, VIP INTO NAME column_name VALUE value
)"""

UNSEEN_CATEGORIES_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}, {_IMPUTED_CATEGORIES}
SELECT column_name, value, CAST(count(*) AS BIGINT) AS passengers FROM long
WHERE source = 'unlabelled'
  AND NOT EXISTS (SELECT 1 FROM long l2 WHERE l2.source = 'labelled' AND l2.column_name = long.column_name AND l2.value = long.value)
GROUP BY column_name, value"""

AGE_GROUP_TRANSPORT_RATE_SQL = f"""WITH {DISTINCT_MANIFESTS}, {AGE_MEDIAN}
SELECT CAST({AGE_GROUP} AS INTEGER) AS AgeGroup, CAST(count(*) AS BIGINT) AS passengers,
  CAST(sum(CAST(Transported AS INTEGER)) AS BIGINT) AS transported,
  sum(CAST(Transported AS INTEGER)) / count(*) AS share
FROM lab GROUP BY 1"""

TRANSPORT_RATE_BY_CATEGORY_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}, {_IMPUTED_CATEGORIES}
SELECT column_name, value, CAST(count(*) AS BIGINT) AS passengers, CAST(sum(y) AS BIGINT) AS transported,
  sum(y) / count(*) AS share
FROM long WHERE source = 'labelled' GROUP BY column_name, value"""
