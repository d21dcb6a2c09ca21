"""Profiling aggregates: shapes, missing values, class shares, modes and medians.

Each statistic is one aggregate job over the whole table; several columns share one scan by
unpivoting them into (column_name, value) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhold.functions import bool_text, is_missing
from starhold.storage import run_folder, write_table


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, missing): nulls per column, NaN also counted in double columns."""
    columns = list(columns or df.columns)
    row = df.agg(*[F.count_if(is_missing(c, _is_double(df, c))).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, missing)")


def unpivot_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., column_name, value) with every value written as text."""
    return df.select(*keep, *[bool_text(c).alias(c) for c in columns]).unpivot(
        list(keep), list(columns), "column_name", "value"
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mode, passengers): most frequent non-null value, the smallest on a tie.

    Values are compared as written (text for strings, 'false' < 'true' for booleans). The counts
    come from a map-side combined group-by, so only distinct values are shuffled.
    """
    counts = (
        unpivot_text(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("column_name", F.col("value").alias("mode"), F.col("count").alias("passengers"))
    )


def collect_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Modes as typed Python values; a column without any value fails."""
    rows = {r["column_name"]: r["mode"] for r in column_modes(df, columns).collect()}
    out: dict[str, object] = {}
    for c in columns:
        if c not in rows:
            raise ValueError(f"column {c} has no non-null value, so it has no mode")
        value = rows[c]
        if isinstance(df.schema[c].dataType, T.BooleanType):
            out[c] = value == "true"
        else:
            out[c] = value
    return out


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v): non-missing values of numeric columns, as doubles."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "v"
    )
    return long.where(F.col("v").isNotNull() & ~F.isnan("v"))


def counts_below(cells: DataFrame, key: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_below``, the sum over the key's cells with a smaller ``value``, and ``<column>_total``.

    ``cells`` has one row per key and value. They are stored in ranges whose bounds Spark samples from
    the data, so each task sums up an equal share of the cells, however the values are spread and
    however many of them one key has.
    """
    ranged = cells.repartitionByRange(key, value).withColumn("_range", F.spark_partition_id())
    ranged = write_table(ranged, f"{run_folder(cells.sparkSession, 'value_ranges')}/cells")
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and range.
    before = ranged.groupBy(key, "_range").agg(*[F.sum(c).alias(c) for c in columns]).select(
        key, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in columns],
        *[F.sum(c).over(whole).alias(f"{c}_total") for c in columns],
    )
    return ranged.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_{c}_inside") for c in columns]).join(
        before, [key, "_range"]
    ).select(
        *cells.columns, *[(F.col(f"_{c}_before") + F.col(f"_{c}_inside")).alias(f"{c}_below") for c in columns],
        *[f"{c}_total" for c in columns],
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, int]]:
    """Exact median (mean of the two middle values for an even count) and count per column.

    Equal values are counted, and the middle ranks are found from the counts of smaller values, so
    no task sorts a whole column. Null and NaN are left out. A column without values fails.
    """
    cells = _long_values(df, columns).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    holds = lambda rank: (F.col("n_below") <= rank) & (F.col("n_below") + F.col("n") > rank)
    middle = holds(F.floor((F.col("n_total") - 1) / 2)) | holds(F.floor(F.col("n_total") / 2))
    found: dict[str, list[tuple[float, int]]] = {c: [] for c in columns}
    for r in counts_below(cells, "column_name", "v", ["n"]).where(middle).collect():  # at most two rows a column
        found[r["column_name"]].append((r["v"], r["n_total"]))
    missing = [c for c in columns if not found[c]]
    if missing:
        raise ValueError(f"columns {missing} have no value, so they have no median")
    return {c: (sum(v for v, _ in rows) / len(rows), rows[0][1]) for c, rows in found.items()}
