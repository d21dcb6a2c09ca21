"""Feature encoding: standard scaling of the numeric block and one-hot encoding of categories.

``fit_encoder`` learns means, population standard deviations and sorted category lists from
one table in two aggregate jobs; ``EncoderModel`` applies them to any table as built-in
expressions, producing the feature vector as ``array<double>``: the scaled numeric block
followed by one indicator per fitted category. A value never seen when fitting gives zeros in
all slots of its column.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.functions import bool_text
from starhold.operators.profiling import unpivot_text


@dataclass(frozen=True)
class EncoderModel:
    numeric: list
    means: list
    stddevs: list
    categorical: list
    categories: dict

    @property
    def divisors(self) -> list:
        """Standard deviation, or 1 for a constant column."""
        return [s if s != 0 else 1.0 for s in self.stddevs]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(self.categories[c]) for c in self.categorical)

    def layout(self) -> list[tuple[int, str, str | None]]:
        """(position, column_name, category) of every slot of the feature vector."""
        slots: list[tuple[int, str, str | None]] = [(i, c, None) for i, c in enumerate(self.numeric)]
        for c in self.categorical:
            for v in self.categories[c]:
                slots.append((len(slots), c, v))
        return slots

    def scaled(self) -> list[Column]:
        return [
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(d)).alias(c)
            for c, m, d in zip(self.numeric, self.means, self.divisors)
        ]

    def onehot(self) -> Column:
        """One array with an indicator for every category, built from one literal array per column."""

        def of(column: str) -> Column:
            text = bool_text(column)
            return F.transform(F.lit(self.categories[column]), lambda v: v.eqNullSafe(text).cast("double"))

        blocks = [of(c) for c in self.categorical if self.categories[c]]
        return (F.concat(*blocks) if blocks else F.array().cast("array<double>")).alias("onehot")

    def features(self, name: str = "features") -> Column:
        return F.concat(F.array(*self.scaled()).cast("array<double>"), self.onehot()).alias(name)

    def transform(self, df: DataFrame, keep: list[str], name: str = "features") -> DataFrame:
        return df.select(*keep, self.features(name))

    def to_json(self) -> str:
        return json.dumps(
            {"numeric": self.numeric, "means": self.means, "stddevs": self.stddevs,
             "categorical": self.categorical, "categories": self.categories}
        )

    @staticmethod
    def from_json(text: str) -> "EncoderModel":
        d = json.loads(text)
        return EncoderModel(d["numeric"], d["means"], d["stddevs"], d["categorical"], d["categories"])


def scaler_statistics(df: DataFrame, numeric: list[str] = S.NUMERIC) -> DataFrame:
    """(column_name, mean, stddev, divisor) over the given rows, in one aggregate."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(numeric)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(numeric)],
    )
    stacked = ", ".join(f"'{c}', m_{i}, s_{i}" for i, c in enumerate(numeric))
    return row.selectExpr(f"stack({len(numeric)}, {stacked}) AS (column_name, mean, stddev)").withColumn(
        "divisor", F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev"))
    )


def category_lists(df: DataFrame, categorical: list[str] = S.CATEGORICAL) -> dict[str, list[str]]:
    """Sorted distinct values (as text) of each categorical column; nulls are not categories."""
    rows = unpivot_text(df, categorical).where(F.col("value").isNotNull()).distinct().collect()
    out: dict[str, list[str]] = {c: [] for c in categorical}
    for r in rows:
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def fit_encoder(df: DataFrame, numeric: list[str] = S.NUMERIC, categorical: list[str] = S.CATEGORICAL) -> EncoderModel:
    """Fit scaling statistics and category lists on the given (training) rows."""
    stats = {r["column_name"]: r for r in scaler_statistics(df, numeric).collect()}
    return EncoderModel(
        numeric=list(numeric),
        means=[float(stats[c]["mean"]) for c in numeric],
        stddevs=[float(stats[c]["stddev"]) for c in numeric],
        categorical=list(categorical),
        categories=category_lists(df, categorical),
    )


def layout_frame(spark: SparkSession, model: EncoderModel) -> DataFrame:
    return spark.createDataFrame(model.layout(), "position int, column_name string, category string")
