"""Reproducible stratified holdout splits, cross-validation folds and hash-ordered samples.

Rows are ordered by a seeded hash h = md5('<purpose>:<seed>:<key>') and then by key, so
membership depends only on the key and the seed, never on partitioning or storage order.

Per-class ranks are computed without a window over a whole class (which would put a class into
one task): rows are bucketed by a hex prefix of h, bucket sizes per class are counted (a small
table whose size is fixed by the prefix length), running offsets are broadcast, and rows are
numbered within (class, bucket). Prefix order equals hash order, so offset + local number is the
global rank within the class. A holdout split only has to know on which side of a class's quota a row
lies: the bucket tells that for all rows but those of the one bucket in which the quota ends.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.functions import md5_rank_key

# Target rows per (class, bucket) window partition.
_ROWS_PER_BUCKET = 500_000
# Longest hex prefix: 16**4 buckets per class keeps the broadcast offset table small.
_MAX_DIGITS = 4


def prefix_digits(n_rows: int) -> int:
    """Hex digits of the bucket prefix for a table of n_rows rows."""
    if n_rows <= _ROWS_PER_BUCKET * 256:
        return 2
    return min(_MAX_DIGITS, max(2, math.ceil(math.log(n_rows / _ROWS_PER_BUCKET, 16))))


def rank_within_class(
    df: DataFrame, label: str, hash_col: str, key: str = S.KEY, n_rows: int | None = None
) -> tuple[DataFrame, dict[int, int]]:
    """Add ``rank0``: zero-based rank in (hash, key) order within each label. Also class sizes."""
    n_rows = n_rows if n_rows is not None else df.count()
    digits = prefix_digits(n_rows)
    with_bucket = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, digits))
    counts = with_bucket.groupBy(label, "_bucket").count().cache()
    sizes = {r[label]: r["n"] for r in counts.groupBy(label).agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(label, "_bucket").orderBy(hash_col, key)
    ranked = (
        with_bucket.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("rank0", F.col("_offset") + F.row_number().over(local) - 1)
        .drop("_bucket", "_offset")
    )
    return ranked, sizes


def holdout_quotas(sizes: dict[int, int], fraction: float) -> dict[int, int]:
    """Validation rows per class: v = ceil(fraction n), floors of n_c v / n, then the rows still
    missing go one each to the largest remainders, the lower label first on a tie."""
    n = sum(sizes.values())
    v = math.ceil(Fraction(str(fraction)) * n)
    quotas = {c: (nc * v) // n for c, nc in sizes.items()}
    left = v - sum(quotas.values())
    order = sorted(sizes, key=lambda c: (-((sizes[c] * v) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _label_lookup(label: str, values: dict[int, int], default: int = 0) -> Column:
    expr = None
    for c, q in values.items():
        expr = (F.when(F.col(label) == c, F.lit(q)) if expr is None else expr.when(F.col(label) == c, F.lit(q)))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("bigint")


def stratified_split(
    df: DataFrame,
    label: str,
    key: str = S.KEY,
    fraction: float = S.VALIDATION_FRACTION,
    seed: int = S.SPLIT_SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'validation') with exact per-class validation quotas.

    ``df`` is read three times, so it should be stored. Only rows of a bucket in which a quota ends are sorted.
    """
    hashed = df.withColumn("_h", md5_rank_key("split", seed, F.col(key))).withColumn("_bucket", F.substring("_h", 1, _MAX_DIGITS))
    hashed = hashed.where(F.col(label).isNotNull() & F.col("_h").isNotNull())
    buckets: dict[int, list[tuple[str, int]]] = {}
    for r in hashed.groupBy(label, "_bucket").count().collect():  # at most 16**_MAX_DIGITS rows a class
        buckets.setdefault(r[label], []).append((r["_bucket"], r["count"]))
    quotas = holdout_quotas({c: sum(n for _, n in found) for c, found in buckets.items()}, fraction)
    before, at_end = F.lit(False), F.lit(False)
    left: dict[int, int] = {}
    for c, found in buckets.items():
        left[c], end = quotas[c], "g"  # after all hex digits: the whole class is held out
        for bucket, n in sorted(found):
            if n > left[c]:
                end = bucket
                break
            left[c] -= n
        before = before | ((F.col(label) == c) & (F.col("_bucket") < end))
        at_end = at_end | ((F.col(label) == c) & (F.col("_bucket") == end))
    side = lambda held_out: F.when(held_out, F.lit("validation")).otherwise(F.lit("train"))
    columns = [label, *[c for c in df.columns if c != label]]
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", key))
    ending = hashed.where(at_end).withColumn("_rank", rank)
    return hashed.where(~at_end).select(*columns, side(before).alias("split")).unionAll(
        ending.select(*columns, side(F.col("_rank") <= _label_lookup(label, left)).alias("split"))
    )


def stratified_kfold(
    df: DataFrame, label: str, key: str = S.KEY, k: int = S.N_FOLDS, seed: int = S.SPLIT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``fold``: position in (label, h, key) order modulo k, h seeded with 'fold'.

    Fold sizes then differ by at most one, overall and within each class.
    """
    hashed = df.withColumn("_h", md5_rank_key("fold", seed, F.col(key)))
    ranked, sizes = rank_within_class(hashed, label, "_h", key, n_rows)
    offsets, seen = {}, 0
    for c in sorted(sizes):
        offsets[c] = seen
        seen += sizes[c]
    position = _label_lookup(label, offsets) + F.col("rank0")
    return ranked.withColumn("fold", F.pmod(position, F.lit(k)).cast("int")).drop("_h", "rank0")


def smallest_by_hash(df: DataFrame, purpose: str, seed: int, m: int, key: str = S.KEY) -> DataFrame:
    """The m rows with the smallest seeded hash (then key), with ``rank`` from 1.

    Planned as a take-ordered: each partition keeps its own m best rows, and only those meet.
    """
    hashed = df.withColumn("_h", md5_rank_key(purpose, seed, F.col(key)))
    top = hashed.orderBy("_h", key).limit(m)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("_h", key)).cast("int")).drop("_h")
