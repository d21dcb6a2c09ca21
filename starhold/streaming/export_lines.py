"""Raw CSV export lines parsed as they land, whatever the order in which a file's lines arrive.

A line can't be parsed before its file's header, line 1. Lines that come earlier are stored as waiting
and parsed in the micro-batch that brings the header. All of it is joins on stored tables, so a file
of any size is spread over tasks, and no line text is held in memory between micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.plans.export_jobs import OUTPUT_COLUMNS, PARSED_SCHEMA, typed
from starhold.streaming.jobs import StreamPaths, stream_table

VALUES = OUTPUT_COLUMNS[2:]
RAW = ["export_id", "line_no", "line"]
LANDED_SCHEMA = f"{PARSED_SCHEMA}, line string, state string, reason string, batch_id bigint, attempt string"
DONE_SCHEMA = "batch_id bigint, attempt string"


def landed_lines(spark: SparkSession, paths: StreamPaths, before: int | None = None) -> DataFrame:
    """All lines stored so far, or by the micro-batches before one, each with its ``state``.

    States are 'header', 'waiting', 'parsed' and 'malformed'. A line that had to wait is stored a second
    time once it is judged. Of a micro-batch that was replayed after a failure, one finished attempt counts.
    """
    done = spark.read.schema(DONE_SCHEMA).parquet(f"{paths.output}/done")
    lines = spark.read.schema(LANDED_SCHEMA).parquet(f"{paths.output}/lines")
    if before is not None:
        done, lines = done.where(F.col("batch_id") < before), lines.where(F.col("batch_id") < before)
    finished = done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return lines.join(finished, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def judged_with(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """What a micro-batch adds: its headers, and its lines and those its headers release, judged or waiting."""
    new_headers = batch.where("line_no = 1")
    released = earlier.where("state = 'waiting'").join(new_headers, "export_id", "left_semi")
    known = earlier.where("state = 'header'")
    lines = typed(batch.select(*RAW).unionByName(released.select(*RAW)).unionByName(known.select(*RAW))).where(~F.col("blank"))
    # Lines without a header have no ``labelled``.
    state = F.when(F.col("labelled").isNull(), "waiting").when(F.col("bad") | ~F.col("type_ok"), "malformed").otherwise("parsed")
    reason = F.when(F.col("state") == "malformed", F.when(F.col("bad"), "field_count").otherwise("type"))
    parsed = F.col("state") == "parsed"
    value = {c: F.when(parsed & F.col("labelled") if c == "Transported" else parsed, F.col(c)) for c in VALUES}
    judged = lines.withColumn("state", state).select(
        "export_id", "line_no", *[v.alias(c) for c, v in value.items()], F.when(~parsed, F.col("line")).alias("line"), "state", reason.alias("reason")
    )
    return judged.unionByName(new_headers.select(*RAW, F.lit("header").alias("state")), allowMissingColumns=True)


def export_lines_stream(spark: SparkSession, base_dir: str, paths: StreamPaths) -> None:
    """Judge all lines that have arrived since the last run and append them to the stored lines.

    A micro-batch counts once it is listed as done, so a restart neither loses nor repeats a line.
    """
    for name, schema in (("done", DONE_SCHEMA), ("lines", LANDED_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{paths.output}/{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        session, attempt = batch.sparkSession, uuid.uuid4().hex
        mark = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}
        judged_with(batch, landed_lines(session, paths, batch_id)).withColumns(mark).write.mode("append").parquet(f"{paths.output}/lines")
        session.range(1).select(*[c.alias(name) for name, c in mark.items()]).write.mode("append").parquet(f"{paths.output}/done")

    lines = stream_table(spark, base_dir, "manifest_exports")
    lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination()


def judged_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every line after a header that isn't blank: its typed values, or the ``reason`` it has none."""
    landed = landed_lines(spark, paths)
    orphans = landed.where("state = 'waiting'").join(landed.where("state = 'header'"), "export_id", "left_anti")
    return landed.where("state in ('parsed', 'malformed')").unionByName(orphans.withColumn("reason", F.lit("no_header"))).select(
        "export_id", "line_no", "reason", *VALUES
    )


def stream_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines parsed as they arrive; malformed ones are stored with their text and a reason.

    The reason is 'field_count' or 'type', or 'no_header' for lines whose file showed no header in the
    whole stream. It is null for parsed lines.
    """
    paths = StreamPaths.fresh(spark, "stream_export_lines")
    export_lines_stream(spark, base_dir, paths)
    return judged_lines(spark, paths)
