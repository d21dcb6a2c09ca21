"""Mixing sources to target weights by dependent rounding.

A source's target gives every document of it the same fractional number of copies. The pivotal
method makes these whole: a document is paired with all shorter ones of its block, and a random side
gives words to the other until one side has no fraction left. The source's words stay the same each
time and no document's expected copies change. Blocks have a bounded number of documents; the one
left over in each goes on to a block of the next level, until one is left for a source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold.llm.common import read_table, written
from starhold.operators.profiling import counts_below

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents of a source, about, in one block.
BLOCK = 20_000


def mixing_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of sources (``source``, ``source_size``): the words that the mix takes of each.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words. A target ends at ``most`` times its source's words, and the excess is divided again. Only
    sums over the sources reach the driver.
    """
    if not 0 <= share <= most:
        raise ValueError("the share of all words must lie between 0 and the most that a source may give")
    order = F.struct(F.col("source").isNull().alias("last"), F.col("source"))
    ranked = counts_below(sources.withColumns({"_all": F.lit(0), "_order": order, "_one": F.lit(1)}), "_all", "_order", ["_one"])
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("_one_below") % len(weights) + 1).cast("int"))
    weighed = written(ranked.select(*sources.columns, turn.alias("_weight")), "source-weights")
    limit = F.col("source_size") * most
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    each, before = 0.0, None  # words for a unit of weight
    while True:  # every round but the last brings another source to its limit
        full = limit <= F.col("_weight") * each
        n, words, weight = weighed.agg(F.count_if(full), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("_weight")))).first()
        if n == before or not weight:
            break
        before, each = n, (share * total - most * (words or 0)) / weight
    return weighed.withColumn("target", F.least(limit, F.col("_weight") * each)).drop("_weight")


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make the fraction ``_part`` of a copy 0 or 1 in all rows of each block but one, longest rows first.

    ``_words`` and ``_stock`` are the block's words and those that its fractions stand for. What is
    left over goes to the nearer whole number if ``_last`` says that its source has nothing else.
    No more than a batch of rows is held.
    """
    now = None
    for batch in batches:
        column = {f.name: c.to_pylist() for f, c in zip(batch.schema, batch.columns)}
        parts = []
        for source, block, size, part, draw, last, all_words, all_stock in zip(
            *(column[c] for c in ("source", "_block", "size", "_part", "_draw", "_last", "_words", "_stock"))
        ):
            if (source, block) != now:
                # The fraction of every row still to come is scale * its first fraction + lift.
                now, scale, lift, words, begun = (source, block), 1.0, 0.0, all_words, all_stock
            if 0 < part < 1:
                words, begun, part = words - size, begun - size * part, scale * part + lift
                stock, room = size * part, size * (1 - part)
                rest_stock = min(max(scale * begun + lift * words, 0.0), float(words))
                rest_room = words - rest_stock
                to_row, to_rest = min(room, rest_stock), min(stock, rest_room)
                if draw * (to_row + to_rest) < to_rest:
                    left = 1 - to_row / rest_stock if to_row else 1.0
                    scale, lift = scale * left, lift * left
                    part = 1.0 if room <= rest_stock else part + rest_stock / size
                elif to_row + to_rest:
                    left = 1 - to_rest / rest_room if to_rest else 1.0
                    scale, lift = scale * left, 1 - (1 - lift) * left
                    part = 0.0 if stock <= rest_room else part - rest_room / size
                if last and 0 < part < 1:
                    part = float(part >= 0.5)
            parts.append(part)
        at = batch.schema.get_field_index("_part")
        yield batch.set_column(at, batch.schema.field(at), pa.array(parts, pa.float64()))


def mix(
    docs: DataFrame, key: str, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 42, block: int = BLOCK,
) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    ``docs`` has the key, ``source`` and ``size``, the document's words; other columns are left out. A
    null size counts as 0. The words of a source's copies add up to its target, give or take half of
    one document, which is a short one unless a document is longer than the rest of its block; no
    document has more copies than ``most``, rounded up. The rows and the seed alone decide; rows that share a
    key are rounded apart. An empty table stays empty.
    """
    sizes = written(docs.select(key, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    targets = written(mixing_targets(sources, weights, share, most), "mixing-targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumns({
        "copies": F.floor(rate), "_part": F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0),
    })
    n_blocks, level, settled = targets.agg(F.max("_blocks")).first()[0] or 0, 0, []
    while True:
        random = lambda purpose: F.pmod(F.xxhash64(F.lit(f"{purpose}:{seed}:{level}"), key), F.lit(1 << 52))
        placed = open_rows.withColumns({
            "_block": random("block") % F.col("_blocks"), "_last": F.col("_blocks") == 1, "_draw": random("draw") / float(1 << 52),
        })
        order = [F.desc("size"), "_draw", key]
        block_rows = Window.partitionBy("source", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        fraction = F.when(F.col("_part") > 0, F.col("size")).otherwise(0)
        placed = placed.repartition("source", "_block").withColumns({
            "_words": F.sum(fraction).over(block_rows), "_stock": F.sum(fraction * F.col("_part")).over(block_rows),
        }).sortWithinPartitions("source", "_block", *order)
        rows = written(placed.mapInArrow(settle, placed.schema), "settled-copies")
        whole = F.col("_part").isin(0.0, 1.0)
        settled.append(rows.where(whole))
        if n_blocks <= 1:
            break
        open_rows = rows.where(~whole).withColumn("_blocks", F.ceil(F.col("_blocks") / block)).select(*open_rows.columns)
        n_blocks, level = -(-n_blocks // block), level + 1
    every = reduce(DataFrame.unionByName, settled)
    return every.select(key, "source", "size", "source_size", "target", (F.col("copies") + F.col("_part").cast("long")).alias("copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source: words of each, of its source, the source's target, and the words taken."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    return mix(docs, "doc_id").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
