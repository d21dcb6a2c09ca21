"""Streaming versions of the landing, audit, scoring and monitoring jobs.

Each job reads its table as a file stream, removes re-delivered copies with streaming
de-duplication (state kept per key, so a copy is dropped however late it comes), and writes
through a checkpoint: appended rows go to a Parquet sink whose commit log makes restarts
exactly-once, and running aggregates are added as a whole new result for every micro-batch,
of which the newest is current. Restarting a job with the same checkpoint and output folders resumes where it
stopped without repeating or double counting anything. Large de-duplication state is best kept
in the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold import schema as S
from starhold import storage
from starhold.functions import is_missing
from starhold.operators.cleaning import distinct_passengers
from starhold.operators.encoding import fit_encoder
from starhold.plans.encoding_jobs import prepare, standin_decision, standin_landmarks
from starhold.plans.trial_jobs import progress_from, trial_aggregates
from starhold.sources.tables import read_table


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job; reuse them to resume it."""

    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        root = storage.run_folder(spark, name)
        return StreamPaths(f"{root}/checkpoint", f"{root}/output")


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream the files of ``<base_dir>/<name>.parquet`` (a file or a folder) in arrival order.

    A micro-batch takes up to 1000 files, the file stream's own default.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # The one-character class makes the path a pattern, which the file stream accepts for a
    # single file as well as for a folder of files.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).parquet(pattern)


def append_stream(df: DataFrame, paths: StreamPaths) -> None:
    """Append rows to a Parquet table exactly once, processing everything now available."""
    q = (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", paths.checkpoint).option("path", paths.output)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def rewrite_stream(df: DataFrame, paths: StreamPaths, finish=None) -> None:
    """Keep a complete aggregate; each micro-batch adds the whole current result to the table.

    Every micro-batch writes a new folder ``batch_id=<id>/attempt=<uuid>``; nothing is ever
    overwritten or removed. A batch replayed after a failure writes an identical second
    attempt, and a failed attempt leaves no visible data files, so ``latest_results`` (the
    newest batch, one attempt of it) is exactly the current state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        out.write.mode("errorifexists").parquet(f"{paths.output}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    q = (
        df.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def latest_results(spark: SparkSession, output: str) -> DataFrame:
    """The current state of a results table written by ``rewrite_stream``."""
    table = spark.read.parquet(output)
    newest = table.agg(F.max("batch_id").alias("b")).first()["b"]
    current = table.where(F.col("batch_id") == newest)
    first = current.agg(F.min("attempt").alias("a")).first()["a"]
    return current.where(F.col("attempt") == first).drop("batch_id", "attempt")


def manifest_dedup_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    rows = stream_table(spark, base_dir, "manifest").dropDuplicates([S.KEY])
    append_stream(rows, paths)


def stream_manifest_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled passenger landed once, at its first arrival."""
    paths = StreamPaths.fresh(spark, "stream_manifest_dedup")
    manifest_dedup_stream(spark, base_dir, paths)
    return spark.read.parquet(paths.output).select(S.KEY, S.LABEL, S.RECORDED_AT)


def null_audit_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    rows = stream_table(spark, base_dir, "manifest").dropDuplicates([S.KEY])
    doubles = {f.name for f in rows.schema.fields if f.dataType.simpleString() == "double"}
    agg = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, c in doubles)).alias(c) for c in rows.columns],
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in rows.columns)
    long = agg.selectExpr(f"stack({len(rows.columns)}, {stacked}) AS (column_name, missing)", "_rows AS rows")
    rewrite_stream(long, paths)


def stream_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running missing-value counts per column of the labelled manifest."""
    paths = StreamPaths.fresh(spark, "stream_null_audit")
    null_audit_stream(spark, base_dir, paths)
    return latest_results(spark, paths.output)


def daily_class_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    rows = stream_table(spark, base_dir, "manifest").dropDuplicates([S.KEY])
    # The UTC calendar day, whatever the session time zone: whole days since the epoch.
    day = F.date_from_unix_date(F.floor(F.unix_micros(S.RECORDED_AT) / 86_400_000_000).cast("int"))
    counts = rows.groupBy(day.alias("day"), S.LABEL).agg(F.count(F.lit(1)).alias("passengers"))
    rewrite_stream(counts, paths)


def stream_daily_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled passengers per record day and label; late rows count in their own day."""
    paths = StreamPaths.fresh(spark, "stream_daily_class_counts")
    daily_class_stream(spark, base_dir, paths)
    return latest_results(spark, paths.output)


def run_accuracy_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    labelled = read_table(spark, base_dir, "manifest").select(S.KEY, F.col(S.LABEL).cast("int").alias("label"))
    # Stored once; otherwise every micro-batch would remove the repeated rows again.
    truth = storage.write_table(distinct_passengers(labelled), f"{storage.run_folder(spark, 'labels')}/labels")
    preds = stream_table(spark, base_dir, "run_predictions").dropDuplicates(["run_id", S.KEY])
    joined = preds.join(truth, S.KEY, "left").select("run_id", F.col("predicted").cast("int").alias("p"), "label")
    per_run = joined.groupBy("run_id").agg(
        F.count_if(F.col("p").isNotNull()).alias("scored"),
        F.count_if(F.col("p").isNull()).alias("unscored"),
        F.count_if(F.col("p") == F.col("label")).alias("correct"),
    )
    rewrite_stream(per_run, paths, finish=lambda b: b.withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("scored").cast("double"))
    ))


def stream_run_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each stored run, maintained as its predictions stream in."""
    paths = StreamPaths.fresh(spark, "stream_run_accuracy")
    run_accuracy_stream(spark, base_dir, paths)
    return latest_results(spark, paths.output).select("run_id", "scored", "unscored", "correct", "accuracy")


def study_progress_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    studies = read_table(spark, base_dir, "search_studies")
    trials = stream_table(spark, base_dir, "search_trials").dropDuplicates(["study_id", "trial"])
    rewrite_stream(trial_aggregates(trials), paths, finish=lambda b: progress_from(studies, b))


def stream_study_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress of every search, kept current as trial log rows stream in."""
    paths = StreamPaths.fresh(spark, "stream_study_progress")
    study_progress_stream(spark, base_dir, paths)
    return latest_results(spark, paths.output)


def score_arrivals_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    prep = prepare(spark, base_dir)
    encoder = fit_encoder(prep.rows.where("split = 'train'"))
    decision = standin_decision(standin_landmarks(prep.rows, encoder))
    arrivals = stream_table(spark, base_dir, "manifest_blind").dropDuplicates([S.KEY])
    cleaned = prep.cleaning.transform(arrivals, keep=[S.KEY])
    scored = cleaned.select(S.KEY, encoder.features()).select(S.KEY, decision.alias("decision"))
    append_stream(scored.select(S.KEY, "decision", (F.col("decision") > 0).alias(S.LABEL)), paths)


def stream_score_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled passengers scored once each as they arrive, with artefacts fitted beforehand."""
    paths = StreamPaths.fresh(spark, "stream_score_arrivals")
    score_arrivals_stream(spark, base_dir, paths)
    return spark.read.parquet(paths.output)


# DuckDB SQL, over views named after the tables, stating the final state of the streams.

STREAM_MANIFEST_DEDUP_SQL = """
SELECT PassengerId, Transported, timezone('UTC', recorded_at) AS recorded_at
FROM (SELECT DISTINCT ON (PassengerId) * FROM manifest)"""

STREAM_NULL_AUDIT_SQL = "WITH lab AS (SELECT DISTINCT ON (PassengerId) * FROM manifest) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in S.DOUBLE_COLUMNS else "") + ") AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows FROM lab"
    for c in S.MANIFEST_COLUMNS
)

STREAM_DAILY_CLASS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, Transported, CAST(count(*) AS BIGINT) AS passengers
FROM (SELECT DISTINCT ON (PassengerId) * FROM manifest) GROUP BY ALL"""
