"""How filters overlap, whatever order they run in.

Every document is reduced to which filters it fails. Counts of these outcomes in one part of the
corpus form a tensor with an axis of two places, pass and fail, for each filter. Choosing pass, fail
or both along every axis and summing up gives what any step of any order keeps and removes, so the
texts are read once for all orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, text_or_empty, words_of, written

#: Which places of an axis to sum up.
PASS, FAIL, BOTH = (1, 0), (0, 1), (1, 1)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

#: The filter that fails copies; the others judge a text by itself.
COPIES = "E"


def text_failures(text: str = "text") -> dict[str, Column]:
    """Failure conditions by filter letter; ``text`` needs a column ``_words`` beside it."""
    own = F.col(text)
    capitals = F.length(own) - F.length(F.translate(own, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size("_words") < 100,
        "B": 100 * F.size(F.array_distinct("_words")).cast("long") < 80 * F.size("_words").cast("long"),
        "C": 100 * capitals.cast("long") > 10 * F.length(own).cast("long"),
        "D": own.rlike(r"[#$%&*|]"),
    }


def outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text, ``good``, ``toxic`` and whether each filter but the copies' fails.

    A null text counts as empty and a null ``lang`` as an empty one. Labels that repeat a document
    count together, and documents without a label are neither good nor toxic.
    """
    judged = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_or_empty().alias("text")).withColumn("_words", words_of(F.col("text")))
    rows = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[c.cast("int").alias(k) for k, c in text_failures().items()])
    return rows.join(judged, "doc_id", "left").na.fill(0, ["good", "toxic"])


def contingency(rows: DataFrame, filters: list[str]) -> DataFrame:
    """Documents, good and toxic ones of each part and outcome; ``rows`` is a stored result of ``outcomes``.

    Of each group of equal texts the row with the smallest doc_id passes the filter for copies, so
    the failing rows are all rows less those, and no group of copies is ever gathered. If several
    rows share that doc_id, one of them passes.
    """
    counts = {"n": F.lit(1), "good": F.col("good"), "toxic": F.col("toxic")}
    by = ["part", *filters]
    every = rows.groupBy(*by).agg(*[F.sum(c).alias(k) for k, c in counts.items()])
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *by, "good", "toxic")).alias("row")).select("row.*")
    passing = first.groupBy(*by).agg(*[F.sum(c).alias(k) for k, c in counts.items()])
    signed = lambda df, fails, sign: df.select(*by, F.lit(fails).alias(COPIES), *[(sign * F.col(k)).alias(k) for k in counts])
    return (
        signed(every, 1, 1).union(signed(passing, 1, -1)).union(signed(passing, 0, 1))
        .groupBy(*by, COPIES).agg(*[F.sum(k).alias(k) for k in counts])
    )


def contract(tensor: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of a tensor (measures, then two places a filter): a row for each of ``choices`` (rows, filters, 2)."""
    n, axes = tensor.ndim, range(1, tensor.ndim)
    chosen = [x for a in axes for x in (choices[:, a - 1], [n, a])]
    return np.einsum(tensor, [0, *axes], *chosen, [n, 0])


def orders_table(tensor: np.ndarray, filters: str) -> pd.DataFrame:
    """A row for each order of the filters and each step: COUNTS from a tensor of all, good and toxic documents."""
    k = len(filters)
    orders = [o for o in permutations(range(k)) for _ in range(k)]
    steps = list(range(k)) * (len(orders) // k)
    own = np.array([o[s] for o, s in zip(orders, steps)])

    def choices(own_place: tuple, earlier: tuple, later: tuple) -> np.ndarray:
        return np.array([
            [own_place if o.index(f) == s else earlier if o.index(f) < s else later for f in range(k)] for o, s in zip(orders, steps)
        ], np.int64)

    kept, failing, unique = (contract(tensor, choices(*c))[:, 0] for c in ((PASS, PASS, BOTH), (FAIL, BOTH, BOTH), (FAIL, PASS, PASS)))
    removed, good_lost, toxic_lost = contract(tensor, choices(FAIL, PASS, BOTH)).T
    in_all_orders = np.array([removed[own == f].sum() for f in range(k)])
    columns = (kept, removed, failing - removed, unique, good_lost, toxic_lost, in_all_orders[own])
    return pd.DataFrame({
        "filter_order": ["".join(filters[f] for f in o) for o in orders], "step": np.array(steps, np.int32) + 1, **dict(zip(COUNTS, columns)),
    })


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters keeps and removes in each part of the corpus.

    Each part has a row for all 120 orders of five filters times their steps; no documents give no rows.
    """
    alone = list(text_failures())
    filters = "".join(alone) + COPIES

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, *[2] * len(filters)), np.int64)
        tensor[(slice(None), *cells[list(filters)].to_numpy().T)] = cells[["n", "good", "toxic"]].to_numpy().T
        return orders_table(tensor, filters).assign(part=cells["part"].iloc[0])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    # At most 32 rows for each part.
    return contingency(written(outcomes(docs, labels), "filter-outcomes"), alone).groupBy("part").applyInPandas(audit, schema)


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters on all documents, by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
