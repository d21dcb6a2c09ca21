"""Pieces that several text operators share: table access, written steps and gapless ranks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold.storage import run_folder, write_table

#: Words are runs of anything but ASCII white space, in Java's and in Python's pattern syntax.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` as a table in the shared output folder: cuts lineage and survives lost executors."""
    return write_table(df, run_folder(df.sparkSession, name), **options)


def gapless_ranks(df: DataFrame, key: str, counts: Mapping[int, int], order: list[str], name: str) -> DataFrame:
    """Add ``name``: positions 0, 1, 2, ... of the rows of each ``key``, without gaps.

    ``key`` is a small non-negative integer and ``counts`` its row counts (so their number is
    bounded by the key's range). The rows of a key are dealt by hash over about the square root of
    their count of blocks; each block is numbered by itself and shifted by the rows before it, so a
    key that holds most of the table is still numbered by many tasks. ``df`` is read twice and must
    be a stored table.
    """
    top = max(counts, default=0)
    n_blocks = F.expr(f"array({', '.join(str(max(1, round(counts.get(k, 0) ** 0.5))) for k in range(top + 1))})")
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.element_at(n_blocks, (F.col(key) + 1).cast("int"))))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_rows"))
        .select(key, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order)) - 1
    return (
        blocked.withColumn("_inside", inside).join(starts, [key, "_block"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_block", "_inside", "_start")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a text column: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def shingles_of(words: str, size: int) -> Column:
    """Array of a 64-bit hash for each run of ``size`` words of the array column ``words``, in order.

    ``words`` must be a column of the input, not an expression, so that it is computed once a row.
    """
    return F.expr(
        f"if(size({words}) < {size}, cast(array() as array<bigint>), "
        f"transform(sequence(1, size({words}) - {size - 1}), i -> xxhash64(slice({words}, i, {size}))))"
    )
