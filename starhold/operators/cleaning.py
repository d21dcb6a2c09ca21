"""Cleaning of manifests: de-duplication, imputation, spend transform and age binning.

Statistics are fitted once on the distinct labelled rows (``fit_cleaning``) and applied to any
manifest-shaped table (``CleaningModel.transform``) as a single projection, so applying them never
reads the fitting table again and the unlabelled rows never influence them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.functions import checked_log1p, label_to_int, nan_to_null, right_closed_bin
from starhold.operators.profiling import collect_modes, exact_medians


def distinct_passengers(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per key. Rows sharing a key are identical re-deliveries, so any copy will do."""
    return df.dropDuplicates([key])


def combined_sources(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Distinct rows of both manifests with a ``source`` column; unlabelled rows get a null label."""
    lab = distinct_passengers(labelled).withColumn("source", F.lit(S.LABELLED))
    unl = (
        distinct_passengers(unlabelled)
        .withColumn(S.LABEL, F.lit(None).cast("boolean"))
        .withColumn("source", F.lit(S.UNLABELLED))
    )
    return lab.unionByName(unl, allowMissingColumns=True)


def spend_filled(c: str) -> Column:
    """Missing spend (null or NaN) becomes 0."""
    return F.coalesce(nan_to_null(F.col(c)), F.lit(0.0))


@dataclass(frozen=True)
class CleaningModel:
    """Fitted cleaning statistics: modes of the categorical columns and the median age."""

    modes: dict
    age_median: float

    def imputed_categorical(self, c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(self.modes[c])).alias(c)

    def imputed_age(self) -> Column:
        return F.coalesce(nan_to_null(F.col("Age")), F.lit(float(self.age_median))).alias("Age")

    def age_group(self) -> Column:
        return right_closed_bin(self.imputed_age(), S.AGE_EDGES, S.AGE_LABELS, "Age").alias("AgeGroup")

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The ten cleaned features plus ``keep`` columns, and the label as 0/1 when present.

        A null label fails the job for rows whose ``source`` is labelled (or for every row when
        there is no source column).
        """
        keep = list(keep if keep is not None else [c for c in (S.KEY, "source") if c in df.columns])
        cols: list[Column] = [F.col(c) for c in keep]
        cols += [checked_log1p(spend_filled(c), c).alias(c) for c in S.SPEND]
        cols.append(self.age_group())
        cols += [self.imputed_categorical(c) for c in S.CATEGORICAL]
        if S.LABEL in df.columns:
            if "source" in df.columns:
                lab = F.when(F.col("source") == S.LABELLED, label_to_int(S.LABEL, "labelled manifest"))
                cols.append(lab.cast("int").alias(S.LABEL))
            else:
                cols.append(label_to_int(S.LABEL, "labelled manifest").alias(S.LABEL))
        return df.select(*cols)

    def to_json(self) -> str:
        return json.dumps({"modes": self.modes, "age_median": self.age_median})

    @staticmethod
    def from_json(text: str) -> "CleaningModel":
        d = json.loads(text)
        return CleaningModel(modes=d["modes"], age_median=float(d["age_median"]))


def fit_cleaning(labelled: DataFrame) -> CleaningModel:
    """Fit modes and the exact median age on distinct labelled rows (NaN counts as missing).

    The de-duplicated five-column projection is persisted for the few fitting aggregates and
    released afterwards, so the table is shuffled once.
    """
    distinct = distinct_passengers(labelled.select(S.KEY, *S.CATEGORICAL, "Age")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_distinct(distinct)
    finally:
        distinct.unpersist()


def fit_distinct(distinct: DataFrame) -> CleaningModel:
    """As ``fit_cleaning``, on a stored table that has every passenger once."""
    modes = collect_modes(distinct, S.CATEGORICAL)
    medians = exact_medians(distinct, ["Age"])
    return CleaningModel(modes=modes, age_median=medians["Age"][0])


def save_cleaning(spark: SparkSession, model: CleaningModel, path: str) -> None:
    spark.createDataFrame([(model.to_json(),)], "cleaning string").write.mode("errorifexists").json(path)
