"""Column expressions shared by the operators; all are built-in Spark functions."""

from starhold.functions.expressions import (
    bool_text,
    checked_log1p,
    hash_uniform,
    is_missing,
    label_to_int,
    md5_rank_key,
    nan_to_null,
    right_closed_bin,
)

__all__ = [
    "bool_text",
    "checked_log1p",
    "hash_uniform",
    "is_missing",
    "label_to_int",
    "md5_rank_key",
    "nan_to_null",
    "right_closed_bin",
]
