"""Connected components of a link table, without collecting nodes or links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhold.llm.common import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its ``b``; stored, so that joins on a hot node can be split."""
    return written(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps (Kiveris et al., 2014): every node hands the
    smallest neighbour to its larger neighbours, then to its smaller ones, until each component is
    a star around its smallest node. The number of rounds grows with the logarithm of the longest
    path. Self-links, repeated and reversed links are allowed.
    """
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    # Links point from the larger node to the smaller one.
    downward = lambda df: df.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now = written(downward(links.select("a", "b")), "links")
    before, size = None, state(now)
    while size != before:
        both = now.union(now.select("b", "a"))
        large = written(downward(both.where("b > a").join(_to_smallest(both), "a").select("b", "least")), "large-stars")
        least = _to_smallest(large)
        now = written(downward(large.join(least, "a").select("b", "least").union(least.select("a", "least"))), "small-stars")
        before, size = size, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
