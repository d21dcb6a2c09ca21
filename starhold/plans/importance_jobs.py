"""Which features a fitted classifier relies on, by shuffling one feature's values at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.functions import md5_rank_key
from starhold.operators.profiling import counts_below
from starhold.plans.encoding_jobs import prepare
from starhold.plans.model_jobs import fit_on, scored

SHUFFLES = 5


def shuffled_donors(rows: DataFrame, key: str, shuffles: int = SHUFFLES, seed: int = S.SPLIT_SEED) -> DataFrame:
    """``key``, ``shuffle`` (from 1) and ``donor``: whose values each row gets in each seeded shuffle.

    Rows are ranked once by a base order and once for each shuffle by another, all over ranges that many
    tasks work on, and equal ranks meet. So each row gives its values exactly once in a shuffle, and
    keys and seed alone decide. ``key`` must be unique.
    """
    orders = F.explode(F.sequence(F.lit(0), F.lit(shuffles))).alias("shuffle")
    placed = rows.select(key, orders).withColumns({
        "_order": F.struct(md5_rank_key("shuffle", seed, F.concat_ws(":", "shuffle", key)), F.col(key)), "_one": F.lit(1),
    })
    ranked = counts_below(placed, "shuffle", "_order", ["_one"]).select(key, "shuffle", F.col("_one_below").alias("_rank"))
    ranked = storage.write_table(ranked, f"{storage.run_folder(rows.sparkSession, 'shuffles')}/ranks")
    donors = ranked.where("shuffle > 0").withColumnRenamed(key, "donor")
    return ranked.where("shuffle = 0").drop("shuffle").join(donors, "_rank").select(key, "shuffle", "donor")


def permutation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the baseline classifier's validation accuracy drops when one feature's values are shuffled.

    The classifier is fitted once. Every feature is shuffled five times among all validation rows, and
    the accuracies of the shuffles are averaged.
    """
    prep = prepare(spark, base_dir)
    fitted = fit_on(prep.rows.where(F.col("split") == "train"), 1.0, "scale")
    rows = prep.rows.where(F.col("split") == "validation").select(S.KEY, "label", *S.FEATURES)
    right = F.count_if(F.col("prediction") == F.col("label"))
    n, correct = scored(rows, fitted, ["label"]).agg(F.count(F.lit(1)), right).first()

    given = rows.select(F.col(S.KEY).alias("donor"), *[F.col(c).alias(f"given_{c}") for c in S.FEATURES])
    both = shuffled_donors(rows, S.KEY).join(rows, S.KEY).join(given, "donor")
    each = both.withColumn("column_name", F.explode(F.array(*map(F.lit, S.FEATURES))))
    variants = each.select("label", "column_name", *[F.when(F.col("column_name") == c, F.col(f"given_{c}")).otherwise(F.col(c)).alias(c) for c in S.FEATURES])
    shuffled = scored(variants, fitted, ["label", "column_name"]).groupBy("column_name").agg((right / F.count(F.lit(1))).alias("shuffled_accuracy"))
    baseline = F.lit(correct / n if n else None).cast("double")
    return shuffled.select(
        "column_name", F.lit(n).cast("bigint").alias("validation_rows"), baseline.alias("baseline_accuracy"), "shuffled_accuracy",
        (baseline - F.col("shuffled_accuracy")).alias("accuracy_drop"),
    )
