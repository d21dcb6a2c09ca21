"""Loading the manifest, trial-log and prediction tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_manifests(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The labelled manifest and the unlabelled one, as stored."""
    return read_table(spark, base_dir, "manifest"), read_table(spark, base_dir, "manifest_blind")
