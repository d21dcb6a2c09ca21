"""Benchmark decontamination: short test items found inside long documents, by built-in functions.

An item is contained in a document that has at least 80 percent of the item's distinct word
shingles. Comparing whole signatures would drown a short item in a long document, so each item
keeps a MinHash sketch of as many of its smallest shingle hashes as its size calls for: one more than
a containing document may lack. Such a document therefore holds at least one sketch hash. Items are
partitioned by size, and the sketches of a partition are looked for only in documents long enough to
contain its smallest item. Documents that pass are counted out exactly. An item too short for a
shingle is one whole word sequence, looked for among the documents' sequences of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold.llm.common import read_table, shingles_of, written

#: Words of a shingle, and the least share of an item's shingles that a leak holds, in percent.
WORDS, PERCENT = 5, 80

#: Words are runs of letters and digits, so punctuation and layout don't hide a copy.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def words_in(text: str) -> Column:
    """Array of the lower-case words of a text column."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def split_words(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the lower-case ``words`` of each text."""
    return df.select(F.col(key), words_in(text).alias("words"))


def hashed(docs: DataFrame, words: int, shorter: list[int]) -> DataFrame:
    """``doc_id`` and ``shingles``: hashes of each text's shingles of ``words`` and of ``shorter`` lengths, repeats included."""
    each = [shingles_of("words", n) for n in (words, *shorter)]
    return split_words(docs, "doc_id", "text").select("doc_id", (F.concat(*each) if shorter else each[0]).alias("shingles"))


def short_lengths(benchmark: DataFrame, words: int) -> list[int]:
    """The lengths below ``words`` that items have."""
    lengths = split_words(benchmark, "item_id", "text").select(F.size("words").alias("n")).where(F.col("n").between(1, words - 1))
    return sorted(r["n"] for r in lengths.distinct().collect())


def item_shingles(benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``item_id``, ``shingle``, ``n_item`` (distinct shingles) and ``sketched``, for every item.

    The sketch of an item of n shingles has its floor(n * (1 - percent / 100)) + 1 smallest hashes.
    """
    whole = F.size("words").between(1, words - 1)
    shingles = F.when(whole, F.array(F.xxhash64("words"))).otherwise(shingles_of("words", words))
    found = split_words(benchmark, "item_id", "text").select("item_id", shingles.alias("shingles"))
    each = found.select("item_id", F.explode_outer("shingles").alias("shingle")).where("shingle is not null").distinct()
    item = Window.partitionBy("item_id")
    return each.select(
        "item_id", "shingle", F.count(F.lit(1)).over(item).alias("n_item"),
        F.row_number().over(item.orderBy("shingle")).alias("place"),
    ).select("item_id", "shingle", "n_item", (F.col("place") <= F.floor(F.col("n_item") * (100 - percent) / 100) + 1).alias("sketched"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_item`` and ``n_found`` for every item that a document contains.

    Null and empty texts contain nothing and are contained in nothing. Rows that share a doc_id count as one document, rows that share an item_id as one item.
    """
    # Stored first: its size is then known, and Spark broadcasts it only below the session's threshold.
    items = written(item_shingles(benchmark, words, percent), "item-shingles")
    # Partitions by size: each begins at a power of two of shingles.
    partition = items.where("sketched").withColumn("partition", F.floor(F.log2("n_item")))
    sketch = written(partition.groupBy("shingle").agg(F.ceil(F.pow(F.lit(2.0), F.min("partition")) * percent / 100).alias("least")), "item-sketches")
    # explode_outer keeps Spark from testing each array in a filter of its own, which would build it again.
    shorter = short_lengths(benchmark, words)
    in_docs = hashed(docs, words, shorter)
    likely = written(
        in_docs.select("doc_id", F.size("shingles").alias("n"), F.explode_outer("shingles").alias("shingle"))
        .join(sketch, "shingle").where("n >= least").select("doc_id").distinct(), "likely-documents",
    )
    found = hashed(docs.join(likely, "doc_id", "left_semi"), words, shorter).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    return (
        found.join(items, "shingle").select("doc_id", "item_id", "n_item", "shingle").distinct()
        .groupBy("doc_id", "item_id", "n_item").agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") * 100 >= F.col("n_item") * percent)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item of at least ``words`` words.

    Shorter items, down to a single word, are no sign that a document was copied from a benchmark.
    """
    leaks = written(find_leaks(docs, benchmark.where(F.size(words_in("text")) >= words), words, percent).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, over all documents and items."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).withColumn(
        "containment", F.col("n_found") / F.col("n_item")
    )
