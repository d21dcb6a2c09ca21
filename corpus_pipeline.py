"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents that contain
benchmark items go, personal data is masked, and what is left is packed into sequences. Each stage
works on all that the one before kept, and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, written
from starhold.llm.decontamination import without_leaks
from starhold.llm.near_duplicates import keep_one_of_each
from starhold.llm.packing import pack_documents
from starhold.llm.pii import fit_spans, redact
from starhold.llm.tokens import load_definition
from starhold.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5; the classifier learns from the folder's ``labels``."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with at least 80 percent of their five-word shingles in common, the first."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the folder's ``benchmark``."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return redact(docs, fit_spans(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack_documents(docs, load_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the stored result of the last."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
