"""Where jobs keep their side tables and lineage cuts.

Jobs write side outputs (cleaned tables, trial logs, submissions, saved models) under one shared
folder. It is read from the session: ``spark.starhold.outputDir`` when set, else the folder named
by ``spark.checkpoint.dir`` (the cluster's shared checkpoint storage). Each run takes a fresh,
uniquely named subfolder, so a job never overwrites or removes anything it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.starhold.outputDir"
_LOCAL_ROOT_CONF = "spark.starhold.localScratchDir"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for side outputs, as configured on the session."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; keep its outputs in one
        # scratch folder for the life of the session.
        root = spark.conf.get(_LOCAL_ROOT_CONF, None)
        if not root:
            root = tempfile.mkdtemp(prefix="starhold-")
            spark.conf.set(_LOCAL_ROOT_CONF, root)
    if not root:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write to the shared folder when no checkpoint folder is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Rows per partition of the tables that iterative solvers pass over many times.
SOLVER_ROWS_PER_PARTITION = 100_000


def solver_layout(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Spread rows over enough partitions to keep every core busy in each solver pass.

    The count grows with the data (about SOLVER_ROWS_PER_PARTITION rows each) and is never
    below the session's default parallelism; rows are hash-partitioned by ``key`` so the layout
    is the same on every recomputation.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-n_rows // SOLVER_ROWS_PER_PARTITION))
    return df.repartition(parts, key)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in reliable shared storage and return a DataFrame reading it back.

    Iterative jobs call this so that a lost executor recomputes from the checkpoint rather than
    from the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` to ``path``, with the writer's ``options``, and return the table read back from storage."""
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return df.sparkSession.read.format(fmt).load(path)
