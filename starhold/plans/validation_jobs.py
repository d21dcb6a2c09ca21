"""Input checks of the manifests and of stored predictions, with quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.functions import is_missing
from starhold.sources.tables import read_manifests, read_table

MANIFEST_RULES = ("age_range", "spend_range", "label_missing", "id_conflict", "id_in_both")
PREDICTION_RULES = ("unknown_passenger", "sign_mismatch", "half_null", "conflict")


def _present_at_most(c: str, bound: float):
    return ~is_missing(c, True) & (F.col(c) <= bound)


def _manifest_flags(df: DataFrame, other_ids: DataFrame, labelled: bool) -> DataFrame:
    distinct = df.dropDuplicates()
    with_copies = distinct.withColumn("_ids", F.count(F.lit(1)).over(Window.partitionBy(S.KEY)))
    both = other_ids.select(S.KEY, F.lit(True).alias("_in_other")).dropDuplicates([S.KEY])
    joined = with_copies.join(both, S.KEY, "left")
    spend = F.lit(False)
    for c in S.SPEND:
        spend = spend | F.coalesce(_present_at_most(c, -1.0), F.lit(False))
    checks = {
        "age_range": F.coalesce(_present_at_most("Age", -1.0), F.lit(False)),
        "spend_range": spend,
        "label_missing": F.col(S.LABEL).isNull() if labelled else F.lit(False),
        "id_conflict": F.col("_ids") > 1,
        "id_in_both": F.col("_in_other").isNotNull(),
    }
    return joined.select(*df.columns, *[cond.alias(f"_r_{r}") for r, cond in checks.items()])


def validate_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per manifest and rule.

    Every distinct row is written once, to a table per manifest. Its partition ``clean=false`` is the
    quarantine, where ``rules`` names what a row breaks; ``clean=true`` has the rows to pass on.
    """
    labelled, unlabelled = read_manifests(spark, base_dir)
    folder = storage.run_folder(spark, "validate_manifest")
    parts = []
    for name, df, other, lab in (
        ("manifest", labelled, unlabelled, True),
        ("manifest_blind", unlabelled, labelled, False),
    ):
        broken = F.array_compact(F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in MANIFEST_RULES]))
        rows = _manifest_flags(df, other, lab).select(*df.columns, broken.alias("rules")).withColumn("clean", F.size("rules") == 0)
        rows.write.partitionBy("clean").parquet(f"{folder}/{name}")
        quarantine = spark.read.schema(rows.schema).parquet(f"{folder}/{name}").where(~F.col("clean"))
        counts = quarantine.agg(*[F.count_if(F.array_contains("rules", r)).alias(r) for r in MANIFEST_RULES])
        stacked = ", ".join(f"'{r}', `{r}`" for r in MANIFEST_RULES)
        parts.append(counts.selectExpr(f"'{name}' AS table_name", f"stack({len(MANIFEST_RULES)}, {stacked}) AS (rule, violations)"))
    return parts[0].unionByName(parts[1])


def validate_run_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per stored run and rule (zero counts included), with a quarantine table."""
    preds = read_table(spark, base_dir, "run_predictions").dropDuplicates()
    labelled = read_table(spark, base_dir, "manifest")
    known = labelled.select(S.KEY).dropDuplicates([S.KEY]).withColumn("_known", F.lit(True))
    rows = preds.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("run_id", S.KEY)))
    rows = rows.join(known, S.KEY, "left")
    both = F.col("predicted").isNotNull() & F.col("decision").isNotNull()
    checks = {
        "unknown_passenger": F.col("_known").isNull(),
        "sign_mismatch": both & (F.col("predicted") != (F.col("decision") > 0)),
        "half_null": F.col("predicted").isNull() != F.col("decision").isNull(),
        "conflict": F.col("_copies") > 1,
    }
    folder = storage.run_folder(spark, "prediction_quarantine")
    flags = storage.write_table(
        rows.select(*preds.columns, *[F.coalesce(c, F.lit(False)).alias(f"_r_{r}") for r, c in checks.items()]),
        f"{folder}/flagged",
    )
    counts = flags.groupBy("run_id").agg(*[F.count_if(F.col(f"_r_{r}")).alias(r) for r in PREDICTION_RULES])
    stacked = ", ".join(f"'{r}', `{r}`" for r in PREDICTION_RULES)
    result = counts.selectExpr("run_id", f"stack({len(PREDICTION_RULES)}, {stacked}) AS (rule, violations)")
    rules = F.filter(F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in PREDICTION_RULES]), lambda x: x.isNotNull())
    flags.select(*preds.columns, rules.alias("rules")).where(F.size("rules") > 0).write.parquet(f"{folder}/rows")
    return result


# DuckDB SQL, over views named after the tables, stating what each job returns; the tests compare.

def _manifest_rules_sql(table: str, other: str, labelled: bool) -> str:
    spend = " OR ".join(f"(NOT isnan({c}) AND {c} <= -1)" for c in S.SPEND)
    label = "Transported IS NULL" if labelled else "false"
    return f"""
SELECT '{table}' AS table_name, u.rule, CAST(CASE u.rule WHEN 'age_range' THEN a WHEN 'spend_range' THEN sp
  WHEN 'label_missing' THEN lm WHEN 'id_conflict' THEN ic ELSE ib END AS BIGINT) AS violations
FROM (
  SELECT count(*) FILTER (WHERE COALESCE(NOT isnan(Age) AND Age <= -1, false)) AS a,
    count(*) FILTER (WHERE COALESCE({spend}, false)) AS sp,
    count(*) FILTER (WHERE {label}) AS lm,
    count(*) FILTER (WHERE ids > 1) AS ic,
    count(*) FILTER (WHERE PassengerId IN (SELECT PassengerId FROM {other})) AS ib
  FROM (SELECT *, count(*) OVER (PARTITION BY PassengerId) AS ids FROM (SELECT DISTINCT * FROM {table}))
), (VALUES ('age_range'), ('spend_range'), ('label_missing'), ('id_conflict'), ('id_in_both')) u(rule)"""


VALIDATE_MANIFEST_SQL = (
    _manifest_rules_sql("manifest", "manifest_blind", True)
    + "\nUNION ALL\n"
    + _manifest_rules_sql("manifest_blind", "manifest", False)
)

VALIDATE_RUN_PREDICTIONS_SQL = """WITH rows AS (SELECT DISTINCT * FROM run_predictions),
r AS (
  SELECT run_id,
    PassengerId NOT IN (SELECT PassengerId FROM manifest) AS unknown_passenger,
    COALESCE(predicted IS NOT NULL AND decision IS NOT NULL AND predicted <> (decision > 0), false) AS sign_mismatch,
    (predicted IS NULL) <> (decision IS NULL) AS half_null,
    count(*) OVER (PARTITION BY run_id, PassengerId) > 1 AS conflict
  FROM rows
),
per AS (
  SELECT run_id, count(*) FILTER (WHERE unknown_passenger) AS unknown_passenger,
    count(*) FILTER (WHERE sign_mismatch) AS sign_mismatch, count(*) FILTER (WHERE half_null) AS half_null,
    count(*) FILTER (WHERE conflict) AS conflict
  FROM r GROUP BY run_id
)
SELECT run_id, u.rule, CAST(CASE u.rule WHEN 'unknown_passenger' THEN unknown_passenger
  WHEN 'sign_mismatch' THEN sign_mismatch WHEN 'half_null' THEN half_null ELSE conflict END AS BIGINT) AS violations
FROM per, (VALUES ('unknown_passenger'), ('sign_mismatch'), ('half_null'), ('conflict')) u(rule)"""
