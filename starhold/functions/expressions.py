"""Scalar column expressions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, is_double: bool) -> Column:
    """True where the value is null, or NaN in a double column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN counts as missing: turn it into null so fills and statistics skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def checked_log1p(c: str | Column, name: str) -> Column:
    """ln(1 + x); a value at or below -1 fails the job instead of giving null or infinity."""
    c = _col(c)
    return F.when(
        c <= -1,
        F.raise_error(F.concat(F.lit(f"{name} at or below -1: "), c.cast("string"))),
    ).otherwise(F.log1p(c))


def right_closed_bin(c: str | Column, edges: Sequence[float], labels: Sequence[int], name: str) -> Column:
    """Label of the right-closed interval (edges[i], edges[i + 1]] holding the value.

    A value at or below the first edge, above the last edge, or null fails the job.
    """
    c = _col(c)
    expr = F.when(
        c.isNull() | (c <= edges[0]) | (c > edges[-1]),
        F.raise_error(F.concat(F.lit(f"{name} outside the bins: "), F.coalesce(c.cast("string"), F.lit("null")))),
    )
    for edge, label in zip(edges[1:], labels):
        expr = expr.when(c <= edge, F.lit(label))
    return expr.cast("int")


def label_to_int(c: str | Column, name: str) -> Column:
    """Boolean label to 0/1; a null label fails the job."""
    c = _col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null label in {name}"))).otherwise(c.cast("int")).cast("int")


def bool_text(c: str | Column) -> Column:
    """Category text of a value: booleans as 'false'/'true', strings unchanged."""
    return _col(c).cast("string")


def md5_rank_key(purpose: str, seed: int, key: str | Column) -> Column:
    """Lower-case hex MD5 of '<purpose>:<seed>:<key>', the seeded order of rows for a purpose."""
    return F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), _col(key)))


def hash_uniform(text: Column) -> Column:
    """A number in [0, 1): the first 13 hex digits of md5(text) over 16**13."""
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / float(16 ** 13)
