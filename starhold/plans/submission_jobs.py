"""Writing a submission file for the unlabelled passengers and validating it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.operators.submission import check_submission, read_submission
from starhold.plans.encoding_jobs import standin_scores
from starhold.sources.csv_io import csv_sink
from starhold.sources.tables import read_table


def write_standin_submission(spark: SparkSession, base_dir: str, path: str | None = None) -> str:
    """Write the stand-in model's predictions for the unlabelled rows to ``path``, by default in a run folder."""
    preds = standin_scores(spark, base_dir).where(F.col("split") == "unlabelled").select(S.KEY, S.LABEL)
    path = path or f"{storage.run_folder(spark, 'submission')}/submission.csv"
    csv_sink(preds, path)
    return path


def submission_csv_write(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The written submission read back as text lines: header, then one line per passenger."""
    path = write_standin_submission(spark, base_dir, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def submission_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of a written submission against the unlabelled manifest; fails on any problem."""
    path = write_standin_submission(spark, base_dir)
    blind = read_table(spark, base_dir, "manifest_blind")
    return check_submission(spark, read_submission(spark, path), blind)
