"""RBF kernel pieces: the 'scale' gamma and kernel similarities to a few landmark rows.

Similarities are computed for whole Arrow batches, as is the model's own kernel map over hundreds of
landmarks (see ``svm``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gamma_scale(df: DataFrame, features: str = "features") -> DataFrame:
    """(d, cells, variance, gamma): gamma = 1 / (d * population variance of all n * d cells).

    Per-row sums of x and x^2 are combined in one aggregate, so no cell is exploded into a row.
    A zero variance gives gamma 1.
    """
    per_row = df.select(
        F.size(features).alias("d"),
        F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x).alias("sx"),
        F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x).alias("sxx"),
    )
    agg = per_row.agg(
        F.max("d").cast("int").alias("d"),
        F.sum("d").cast("bigint").alias("cells"),
        F.sum("sx").alias("sx"),
        F.sum("sxx").alias("sxx"),
    )
    mean = F.col("sx") / F.col("cells")
    variance = F.greatest(F.col("sxx") / F.col("cells") - mean * mean, F.lit(0.0))
    return agg.select(
        "d", "cells", variance.alias("variance"),
    ).withColumn(
        "gamma", F.when(F.col("variance") == 0, F.lit(1.0)).otherwise(1.0 / (F.col("d") * F.col("variance")))
    )


def rbf_similarities(features: str | Column, landmarks: Sequence[Sequence[float]], gamma: float) -> Column:
    """Array of exp(-gamma * ||x - landmark_j||^2), in landmark order; exactly 1 for a row equal to the landmark."""
    points = np.array(landmarks, dtype=np.float64).reshape(len(landmarks), -1)

    @F.arrow_udf("array<double>")
    def similarities(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), points.shape[1])
        distances = np.zeros((len(vectors), len(points)))
        for i in range(points.shape[1]):
            distances += (x[:, i, None] - points[:, i]) ** 2
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * len(points)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.exp(-gamma * distances).ravel()))

    return similarities(features)
