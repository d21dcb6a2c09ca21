"""Profiling jobs: shapes, missing values, class shares, modes, medians, previews, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.operators.cleaning import distinct_passengers
from starhold.operators.profiling import column_modes, exact_medians, null_counts as column_null_counts
from starhold.plans.cleaning_jobs import cleaned
from starhold.plans.sql_fragments import DISTINCT_MANIFESTS, MODES
from starhold.sources.tables import read_manifests, read_table

_TABLES = ("manifest", "manifest_blind")


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each manifest as stored and after cleaning."""
    labelled, unlabelled = read_manifests(spark, base_dir)
    raw = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit("raw").alias("stage"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in zip(_TABLES, (labelled, unlabelled))
    ]
    table, _ = cleaned(spark, base_dir)
    clean = table.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.when(F.col("source") == S.LABELLED, "manifest").otherwise("manifest_blind").alias("table_name"),
        F.lit("cleaned").alias("stage"), "n_rows", F.lit(len(S.FEATURES)).cast("int").alias("n_columns"),
    )
    return raw[0].unionByName(raw[1]).unionByName(clean)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) per stored column of each distinct manifest."""
    labelled, unlabelled = read_manifests(spark, base_dir)
    parts = [
        column_null_counts(distinct_passengers(df)).select(F.lit(name).alias("table_name"), "column_name", "missing")
        for name, df in zip(_TABLES, (labelled, unlabelled))
    ]
    return parts[0].unionByName(parts[1])


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each Transported value among distinct labelled passengers."""
    labelled = read_table(spark, base_dir, "manifest")
    counts = distinct_passengers(labelled).groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("passengers"))
    return counts.select(
        S.LABEL, "passengers", (F.col("passengers") / F.sum("passengers").over(Window.partitionBy())).alias("share")
    )


def column_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mode of each categorical column over distinct labelled rows; an all-null column fails."""
    labelled = read_table(spark, base_dir, "manifest")
    modes = column_modes(distinct_passengers(labelled), S.CATEGORICAL).cache()
    found = {r["column_name"] for r in modes.select("column_name").collect()}
    missing = [c for c in S.CATEGORICAL if c not in found]
    if missing:
        raise ValueError(f"no non-null value in {missing}, so there is no mode")
    return modes


def column_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and value count of Age and each spend column over distinct labelled rows."""
    labelled = read_table(spark, base_dir, "manifest")
    columns = ["Age"] + S.SPEND
    medians = exact_medians(distinct_passengers(labelled), columns)
    return spark.createDataFrame(
        [(c, float(medians[c][0]), int(medians[c][1])) for c in columns], "column_name string, median double, n bigint"
    )


def head_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five distinct labelled rows by PassengerId, every stored column unchanged.

    The five smallest ids are found first, so only their rows are read in full and shuffled.
    """
    labelled = read_table(spark, base_dir, "manifest")
    first = labelled.select(S.KEY).distinct().orderBy(S.KEY).limit(5)
    return distinct_passengers(labelled.join(F.broadcast(first), S.KEY, "left_semi")).orderBy(S.KEY)


def approx_age_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median Age (rank error at most n / 10000) and the exact count of ages."""
    labelled = read_table(spark, base_dir, "manifest")
    ages = distinct_passengers(labelled).select(F.col("Age")).where(F.col("Age").isNotNull() & ~F.isnan("Age"))
    return ages.agg(
        F.percentile_approx("Age", 0.5, 10000).alias("median_age"), F.count(F.lit(1)).alias("n")
    )


# Log2 of the HyperLogLog sketch size: 2**16 buckets, about 0.4% relative standard error.
HLL_LG_K = 16


def approx_distinct_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact stored rows and a HyperLogLog estimate of distinct ids (about 0.4% relative error).

    Each task builds a mergeable sketch of fixed size, so the estimate costs one pass and no
    shuffle of the ids.
    """
    labelled, unlabelled = read_manifests(spark, base_dir)
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(S.KEY, HLL_LG_K)).alias("distinct_passengers"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_passengers")
        for name, df in zip(_TABLES, (labelled, unlabelled))
    ]
    return parts[0].unionByName(parts[1])


def dedup_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per table and PassengerId with its delivery count; distinct tables are written."""
    labelled, unlabelled = read_manifests(spark, base_dir)
    folder = storage.run_folder(spark, "dedup_manifest")
    parts = []
    for name, df in zip(_TABLES, (labelled, unlabelled)):
        per_id = df.groupBy(S.KEY).agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in df.columns if c != S.KEY],
        )
        written = storage.write_table(per_id.select(*df.columns, "copies"), f"{folder}/{name}")
        parts.append(written.select(F.lit(name).alias("table_name"), S.KEY, "copies", S.RECORDED_AT))
    return parts[0].unionByName(parts[1])


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

def _null_sql(table: str, columns: list[str], doubles: set[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in doubles else "") + f") AS BIGINT) AS missing FROM (SELECT DISTINCT ON (PassengerId) * FROM {table})"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


NULL_COUNTS_SQL = (
    _null_sql("manifest", S.MANIFEST_COLUMNS, set(S.DOUBLE_COLUMNS))
    + " UNION ALL "
    + _null_sql("manifest_blind", S.BLIND_COLUMNS, set(S.DOUBLE_COLUMNS))
)

TABLE_SHAPE_SQL = """
SELECT 'manifest' AS table_name, 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 15 AS n_columns FROM manifest
UNION ALL SELECT 'manifest_blind', 'raw', count(*), 14 FROM manifest_blind
UNION ALL SELECT 'manifest', 'cleaned', count(DISTINCT PassengerId), 10 FROM manifest
UNION ALL SELECT 'manifest_blind', 'cleaned', count(DISTINCT PassengerId), 10 FROM manifest_blind"""

CLASS_DISTRIBUTION_SQL = """
WITH lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest)
SELECT Transported, CAST(count(*) AS BIGINT) AS passengers, count(*) / sum(count(*)) OVER () AS share
FROM lab GROUP BY Transported"""

COLUMN_MODE_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}
SELECT column_name, mode, CAST(passengers AS BIGINT) AS passengers FROM modes"""

COLUMN_MEDIAN_SQL = "WITH lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, median(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS median, "
    f"CAST(count(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS BIGINT) AS n FROM lab"
    for c in ["Age"] + S.SPEND
)

HEAD_PREVIEW_SQL = f"""
SELECT {', '.join(c if c != S.RECORDED_AT else "timezone('UTC', recorded_at) AS recorded_at" for c in S.MANIFEST_COLUMNS)}
FROM (SELECT DISTINCT ON (PassengerId) * FROM manifest)
ORDER BY PassengerId LIMIT 5"""

DEDUP_MANIFEST_SQL = """
SELECT 'manifest' AS table_name, PassengerId, CAST(count(*) AS BIGINT) AS copies,
  timezone('UTC', min(recorded_at)) AS recorded_at
FROM manifest GROUP BY PassengerId
UNION ALL
SELECT 'manifest_blind', PassengerId, count(*), timezone('UTC', min(recorded_at)) FROM manifest_blind GROUP BY PassengerId"""
