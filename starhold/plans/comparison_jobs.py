"""Comparisons: how stored runs rank and agree, how far the two manifests' features lie apart, and what any run could reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.operators.cleaning import distinct_passengers, fit_cleaning, spend_filled
from starhold.operators.profiling import counts_below, unpivot_text
from starhold.plans.cleaning_jobs import cleaned
from starhold.plans.sql_fragments import AGE_MEDIAN, CLEANED, DISTINCT_MANIFESTS, MODES
from starhold.sources.tables import read_table

ORDERED_FEATURES = [*S.SPEND, "AgeGroup"]


def run_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored run, how often a transported passenger's decision value exceeds another's; ties count half."""
    truth = distinct_passengers(read_table(spark, base_dir, "manifest")).select(S.KEY, S.LABEL)
    preds = read_table(spark, base_dir, "run_predictions").dropDuplicates(["run_id", S.KEY]).select("run_id", S.KEY, "decision")
    scored = preds.where(F.col("decision").isNotNull() & ~F.isnan("decision")).join(truth, S.KEY)
    cells = scored.groupBy("run_id", "decision").agg(F.count_if(S.LABEL).alias("pos"), F.count_if(~F.col(S.LABEL)).alias("neg"))
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2)
    per_run = counts_below(cells, "run_id", "decision", ["neg"]).groupBy("run_id").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("wins")
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return preds.select("run_id").distinct().join(per_run, "run_id", "left").select(
        "run_id", zero("positives"), zero("negatives"),
        F.try_divide(F.col("wins"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
    )


def run_pair_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two stored runs compared on the passengers that both scored.

    Passengers are numbered and taken in blocks of 64. A run has two words per block, whose bits say whom
    it scored and whom it got right, so two runs are compared by one row per block.
    """
    truth = distinct_passengers(read_table(spark, base_dir, "manifest")).select(S.KEY, S.LABEL)
    # Stored, so that a repeated task numbers the same passengers alike.
    stored = storage.write_table(truth, f"{storage.run_folder(spark, 'run_pair_comparison')}/passengers")
    numbered = stored.withColumn("number", F.monotonically_increasing_id())
    bit = F.expr("shiftleft(1L, cast(number & 63 as int))")
    blocks = read_table(spark, base_dir, "run_predictions").where("predicted is not null").join(numbered, S.KEY).groupBy(
        "run_id", F.shiftright("number", 6).alias("block")
    ).agg(F.bit_or(bit).alias("scored"), F.bit_or(F.when(F.col("predicted") == F.col(S.LABEL), bit).otherwise(F.lit(0))).alias("right"))
    a, b = (blocks.select("block", *[F.col(c).alias(f"{c}_{x}") for c in ("run_id", "scored", "right")]) for x in "ab")
    total = lambda bits: F.sum(F.expr(f"bit_count(scored_a & scored_b & {bits})")).cast("bigint")
    pairs = a.join(b, "block").where("run_id_a < run_id_b").groupBy(F.col("run_id_a").alias("run_a"), F.col("run_id_b").alias("run_b")).agg(
        total("-1L").alias("common"), total("right_a & right_b").alias("both_correct"), total("right_a & ~right_b").alias("only_a_correct"),
        total("~right_a & right_b").alias("only_b_correct"), total("~right_a & ~right_b").alias("neither_correct"),
    ).where("common > 0")
    return pairs.withColumns({
        f"accuracy_{x}": (F.col("both_correct") + F.col(f"only_{x}_correct")) / F.col("common") for x in "ab"
    })


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each cleaned feature's distribution in the unlabelled manifest from the labelled one.

    Ordered features take the largest difference of their cumulative shares, categories half the sum
    of the differences of their shares.
    """
    folder = storage.run_folder(spark, "feature_drift")
    table = storage.write_table(cleaned(spark, base_dir)[0], f"{folder}/cleaned")
    sides = {"lab": F.count_if(F.col("source") == S.LABELLED), "unl": F.count_if(F.col("source") == S.UNLABELLED)}
    totals = table.agg(*[n.alias(c) for c, n in sides.items()]).first()
    share = lambda c, n: F.coalesce(F.try_divide(c.cast("double"), F.lit(float(totals[n]))), F.lit(0.0))

    values = ", ".join(f"'{c}', cast(`{c}` as double)" for c in ORDERED_FEATURES)
    ordered = table.selectExpr("source", f"stack({len(ORDERED_FEATURES)}, {values}) as (column_name, value)")
    cells = ordered.groupBy("column_name", "value").agg(*[n.alias(c) for c, n in sides.items()])
    upto = lambda n: share(F.col(f"{n}_below") + F.col(n), n)
    steps = counts_below(cells, "column_name", "value", ["lab", "unl"]).groupBy("column_name").agg(F.max(F.abs(upto("lab") - upto("unl"))).alias("distance"))

    kinds = unpivot_text(table, S.CATEGORICAL, keep=["source"]).groupBy("column_name", "value").agg(*[n.alias(c) for c, n in sides.items()])
    halves = kinds.groupBy("column_name").agg((F.sum(F.abs(share(F.col("lab"), "lab") - share(F.col("unl"), "unl"))) / 2).alias("distance"))
    return steps.unionByName(halves).select(
        "column_name", F.lit(totals["lab"]).cast("bigint").alias("labelled_rows"), F.lit(totals["unl"]).cast("bigint").alias("unlabelled_rows"), "distance"
    )


def accuracy_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best accuracy that any classifier of the ten cleaned features could reach on the labelled passengers.

    Passengers that share all features get one prediction, so the rarer label among them is always wrong.
    """
    labelled = read_table(spark, base_dir, "manifest")
    model = fit_cleaning(labelled)
    features = [*[spend_filled(c).alias(c) for c in S.SPEND], model.age_group(), *[model.imputed_categorical(c) for c in S.CATEGORICAL]]
    profiles = distinct_passengers(labelled).select(S.LABEL, *features).groupBy(*S.FEATURES).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(S.LABEL).alias("transported")
    )
    mixed = F.col("transported").between(1, F.col("n") - 1)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return profiles.agg(
        total("n").alias("passengers"), F.count(F.lit(1)).alias("profiles"), F.count_if(mixed).alias("mixed_profiles"),
        total(F.when(mixed, F.col("n"))).alias("mixed_passengers"),
        total(F.greatest("transported", F.col("n") - F.col("transported"))).alias("best_correct"),
    ).withColumn("accuracy_ceiling", F.try_divide("best_correct", "passengers"))


# DuckDB SQL, over views named after the tables, stating what the jobs return; the tests compare.

RUN_ROC_AUC_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, PassengerId) run_id, PassengerId, decision FROM run_predictions),
s AS (SELECT r.run_id, r.decision, m.Transported FROM r JOIN (SELECT DISTINCT ON (PassengerId) * FROM manifest) m USING (PassengerId)
      WHERE r.decision IS NOT NULL AND NOT isnan(r.decision)),
k AS (SELECT run_id, Transported, rank() OVER (PARTITION BY run_id ORDER BY decision)
             + (count(*) OVER (PARTITION BY run_id, decision) - 1) / 2.0 AS mid FROM s),
g AS (SELECT run_id, count(*) FILTER (WHERE Transported) AS p, count(*) FILTER (WHERE NOT Transported) AS n,
             sum(mid) FILTER (WHERE Transported) AS ranks FROM k GROUP BY run_id)
SELECT run_id, CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (ranks - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM (SELECT DISTINCT run_id FROM run_predictions) LEFT JOIN g USING (run_id)"""

RUN_PAIR_COMPARISON_SQL = """
WITH r AS (SELECT run_id, PassengerId, predicted = Transported AS ok
           FROM (SELECT DISTINCT ON (run_id, PassengerId) * FROM run_predictions) p
           JOIN (SELECT DISTINCT ON (PassengerId) PassengerId, Transported FROM manifest) m USING (PassengerId) WHERE predicted IS NOT NULL)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS common, count(*) FILTER (WHERE a.ok AND b.ok) AS both_correct,
       count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_correct, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b_correct,
       count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS neither_correct, avg(CAST(a.ok AS INT)) AS accuracy_a, avg(CAST(b.ok AS INT)) AS accuracy_b
FROM r a JOIN r b USING (PassengerId) WHERE a.run_id < b.run_id GROUP BY ALL"""

ACCURACY_CEILING_SQL = f"""WITH {DISTINCT_MANIFESTS}, {MODES}, {AGE_MEDIAN}, {CLEANED},
g AS (SELECT count(*) AS n, sum(Transported) AS y FROM cleaned WHERE source = 'labelled' GROUP BY {', '.join(S.FEATURES)})
SELECT sum(n) AS passengers, count(*) AS profiles, count(*) FILTER (y > 0 AND y < n) AS mixed_profiles,
       coalesce(sum(n) FILTER (y > 0 AND y < n), 0) AS mixed_passengers, sum(greatest(y, n - y)) AS best_correct,
       sum(greatest(y, n - y)) / sum(n) AS accuracy_ceiling FROM g"""
