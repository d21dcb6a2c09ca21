"""Sharding by jump consistent hashing.

A stable key and the number of shards alone decide a row's shard; no table of ring positions is
kept or shipped. Appending a shard moves only the rows that the new shard takes over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import gapless_ranks, read_table, written


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to ``shards`` - 1 of each 64-bit key (Lamping and Veach, 2014)."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        leap = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving, leap = moving[leap < shards], leap[leap < shards]
        shard[moving] = leap
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; equal keys, nulls included, share a shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards), dtype="int32")

    return place(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard`` (with one more shard).

    Rows with equal keys get different slots of one shard. Extra columns pass through, except that
    existing columns named like the three new ones are replaced. An empty table stays empty.
    """
    placed = written(
        df.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)}).drop("slot"),
        "shards",
    )
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    order = [key, *(c for c in placed.columns if c not in (key, "shard", "grown_shard"))]
    return gapless_ranks(placed, "shard", counts, order, "slot")


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place every document in a shard by its id, with its stored size and a checksum of its text.

    A null text counts as no text: size 16 (the row's fixed part) and the checksum of nothing.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), "grown_shard",
    )
