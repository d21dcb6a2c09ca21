"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch keeps, for each of 256 buckets of hash space, the leading-zero count and ten mantissa bits
of the smallest hash: two bytes. Bands of registers propose candidates, an estimate from all
registers drops the hopeless ones, and the full sets decide.

Large groups are not paired up. In each band bucket only the member that shares most buckets with
others, the likely original of a family of copies, is compared with the rest. Members that are still
in different components are matched on their rarest shingles, with the bound on what two sets can
still share from there on (prefix and position filters, Xiao et al., 2008), which loses no link. The
same bound splits the sets of a common shingle by size before any are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhold.llm.common import read_table, written
from starhold.llm.components import components

#: Words of a shingle and the least Jaccard similarity of a link, in percent.
WORDS, PERCENT = 5, 80

#: Registers, and registers of a band. A pair at similarity 0.8 shares no band once in 300,000 times.
REGISTERS, BAND = 256, 6
BANDS = REGISTERS // BAND

#: Deeper keys of a bucket whose members differ: so many choices of so many registers, others for each band.
DEEPER, DEEPER_BAND = 12, 8

#: The lowest bits of a band's key hold the band's number.
NUMBER = 63

EMPTY = 0xFFFF
MANTISSA = 10

_random = np.random.default_rng(20_140)
#: The order in which each register looks for a filled bucket when its own is empty.
BORROW = np.argsort(_random.random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1).astype(np.int16)
_ODD = _random.integers(1 << 62, size=max(BAND, DEEPER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_REGISTERS = np.arange(BANDS * BAND).reshape(BANDS, BAND)
_DEEPER_REGISTERS = np.argsort(_random.random((BANDS, DEEPER, REGISTERS)), axis=2)[:, :, :DEEPER_BAND]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z count as a-z and ASCII white space parts words. A text with fewer words than a shingle is one
    shingle by itself; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    span = min(words, len(each))
    n = len(each) - span + 1
    total = np.full(n, span, np.uint64)
    for i in range(span):
        total = mixed(total + each[i : i + n])
    return np.unique(total)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set: its smallest hash in each bucket, compressed to two bytes."""
    low_bits = np.uint64(56)
    first = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << low_bits)
    smallest = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (smallest >> low_bits == np.arange(REGISTERS, dtype=np.uint64))
    fraction, bits = np.frexp((smallest & np.uint64((1 << 56) - 1)).astype(float) + 1)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA)).astype(np.int64)
    return np.where(filled, (57 - bits) * (1 << MANTISSA) + mantissa, EMPTY).astype("<u2")


def band_keys(registers: np.ndarray, choices: np.ndarray = _BAND_REGISTERS) -> np.ndarray:
    """One 64-bit key for each choice of registers; empty ones borrow from a filled bucket that equal sets agree on."""
    filled = np.flatnonzero(registers != EMPTY)
    source = np.arange(REGISTERS)
    empty = np.flatnonzero(registers == EMPTY)
    if len(empty):
        source[empty] = filled[BORROW[np.ix_(empty, filled)].argmin(axis=1)]
    values = registers[source].astype(np.uint64) * np.uint64(REGISTERS) + source.astype(np.uint64)
    rows = mixed(values[choices] + _ODD[: choices.shape[1]])
    return mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(len(choices), dtype=np.uint64)).view(np.int64)


def may_link(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether the similarity estimated from two sketches is within five deviations of the threshold.

    Registers that agree by chance, as their compressed values may, are taken off the estimate.
    """
    used = np.count_nonzero((a != EMPTY) | (b != EMPTY))
    equal = np.count_nonzero((a == b) & (a != EMPTY))
    chance = 2.0**-MANTISSA
    estimate = (equal / used - chance) / (1 - chance)
    least = percent / 100
    return estimate >= least - 5 * (least * (1 - least) / used) ** 0.5 - 1 / used


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit key that equal sets share, and the sketch (null without shingles)."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingle_set(text, words)
                rows.append((doc_id, len(own), *((xxhash.xxh3_128_digest(own.tobytes()), registers_of(own).tobytes()) if len(own) else (None, None))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, n_shingles long, set_key binary, registers binary")


def bands_of(sets: DataFrame) -> DataFrame:
    """``node`` and ``band`` for each band of each distinct set."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.concatenate([band_keys(np.frombuffer(r, "<u2")) & ~NUMBER | np.arange(BANDS) for r in batch["registers"]])
                yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), BANDS), "band": own})

    return sets.select("node", "registers").mapInPandas(keys, "node long, band long")


def deeper(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of mixed buckets under deeper keys: each bucket is split by further registers, in several ways.

    Texts that only share a passage part here. A linked pair usually shares several buckets, and each
    has its own choices of registers, so at similarity 0.8 a pair never meets again once in 5,000 times.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                choices = _DEEPER_REGISTERS[batch["band"].to_numpy() & NUMBER]
                own = np.concatenate([band_keys(np.frombuffer(r, "<u2"), c) for r, c in zip(batch["registers"], choices)]).view(np.uint64)
                rows = batch[["node", "component"]].loc[batch.index.repeat(DEEPER)].reset_index(drop=True)
                yield rows.assign(band=mixed(own ^ np.repeat(batch["band"].to_numpy().view(np.uint64), DEEPER)).view(np.int64))

    return members.join(sets.select("node", "registers"), "node").select("node", "component", "band", "registers").mapInPandas(
        keys, "node long, component long, band long"
    )


def mixed_members(members: DataFrame) -> DataFrame:
    """The members (``band``, ``node``, ``component``) of buckets that hold several components."""
    several = members.groupBy("band").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last").select("band")
    return written(members.join(written(several, "mixed-bands"), "band"), "mixed-members")


def full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its full shingle set, for the documents that have candidates."""

    @F.pandas_udf("binary")
    def full(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).tobytes() for t in texts], dtype=object)

    return docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node").select("node", full("text").alias("shingles"))


def rare_pairs(nodes: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of ``nodes`` (``node``, ``component``) from two components that may be links.

    Sets are ordered by how many of them have a shingle, rarest first. A link's first common shingle
    leaves at least the needed overlap after it in both sets, so changed copies of one original, whose
    own changes come first, don't meet on what the original gave them all.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.frombuffer(s, np.int64) for s in batch["shingles"]]
            sizes = [len(s) for s in sets]
            if sets:
                yield pd.DataFrame({
                    "node": np.repeat(batch["node"].to_numpy(), sizes), "component": np.repeat(batch["component"].to_numpy(), sizes),
                    "n": np.repeat(sizes, sizes), "shingle": np.concatenate(sets),
                })

    shingles = written(nodes.join(full, "node").mapInPandas(each, "node long, component long, n long, shingle long"), "open-shingles")
    common = written(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("nodes")), "shingle-counts")
    rest = F.col("n") - F.row_number().over(Window.partitionBy("node").orderBy("nodes", "shingle")) + 1
    # ``rest`` counts the shingle itself and those after it; below the threshold's share no partner is close enough.
    first = written(
        shingles.join(common, "shingle").withColumn("rest", rest).where(F.col("rest") * 100 >= F.col("n") * percent).where("nodes > 1").drop("nodes"),
        "rare-shingles",
    )
    a, b = sides(first, percent)
    enough = F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    larger = (F.col("n_a") > F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("node_a") > F.col("node_b"))
    return a.join(b, ["shingle", "size_class"]).where((F.col("component_a") != F.col("component_b")) & larger & enough).select(
        *pair(F.col("node_a"), F.col("node_b"))
    ).distinct()


def sides(shingles: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The larger and the smaller side of pairs on a ``shingle``, keyed also by ``size_class``.

    A shingle at a set's place leaves ``rest`` to share, which bounds the partner's size from above; the
    threshold bounds it from below. The larger set looks for its partner among the size classes between
    those bounds, and the smaller set has only shingles that leave enough for a partner of its own size.
    Texts that share a template and nothing else don't meet, however many there are.
    """
    size_class = lambda n: F.floor(F.log(n) * 50).cast("int")  # sizes within two percent
    least = F.ceil(F.col("n") * percent / 100)
    most = F.least("n", F.floor(F.col("rest") * (100 + percent) / percent) - F.col("n"))
    classes = F.explode(F.sequence(size_class(least), size_class(most))).alias("size_class")
    side = lambda df, key, x: df.select("shingle", key, *[F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n", "rest")])
    small = shingles.where(F.col("rest") * (100 + percent) >= 2 * F.col("n") * percent)
    return side(shingles.where(most >= least), classes, "a"), side(small, size_class(F.col("n")).alias("size_class"), "b")


def confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are links: first by estimate, then on their full sets."""

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_link(np.frombuffer(x, "<u2"), np.frombuffer(y, "<u2"), percent) for x, y in zip(a, b)], dtype=bool)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    def tested(pairs: DataFrame, table: DataFrame, value: str, test) -> DataFrame:
        side = lambda key: table.select(F.col("node").alias(key), F.col(value).alias(f"{value}_{key}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(test(f"{value}_a", f"{value}_b")).select("a", "b")

    near = written(tested(pairs, sets, "registers", likely), "likely-links")
    return written(tested(near, full, "shingles", linked), "links")


def pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents whose sets have at least ``percent`` similarity are linked; a component is named by its
    smallest doc_id. Texts without words are linked with nothing. Rows that share a doc_id count as
    versions of one document. Extra columns are ignored, an empty table gives an empty one.
    """
    rows = written(sketches(docs, words), "sketches")
    # Copies collapse to one node, named by their smallest id.
    sets = written(
        rows.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.min_by("registers", "doc_id").alias("registers")),
        "distinct-sets",
    )
    bands = bands_of(sets)
    shared = written(bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-bands")
    members = written(bands.join(shared, "band"), "band-members")
    full = written(full_sets(docs, members.select("node").distinct(), words), "full-sets")

    reach = written(members.groupBy("node").agg(F.sum("size").alias("reach")), "reach")
    centres = written(
        members.join(reach, "node").groupBy("band").agg(F.max_by("node", F.struct("reach", -F.col("node"))).alias("centre")), "centres"
    )
    stars = written(
        members.join(centres, "band").where("node <> centre").select(*pair(F.col("node"), F.col("centre"))).distinct(), "candidates"
    )
    links = confirmed(stars, sets, full, percent)
    found = written(components(links), "components")

    # What is left: members of one bucket in different components.
    placed = written(
        members.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")), "placed-members"
    )
    apart = mixed_members(written(deeper(mixed_members(placed), sets), "deeper-members")).select("node", "component").distinct()
    rest = rare_pairs(apart, full, percent)
    more = confirmed(rest, sets, full, percent)
    if not more.isEmpty():
        found = written(components(links.union(more)), "components")

    grouped = written(
        sets.join(found, "node", "left").where("component is not null or copies > 1")
        .select("set_key", F.coalesce("component", "node").alias("component")), "grouped-sets",
    )
    return rows.join(grouped, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the smallest id stays."""
    # The ids that go are far fewer than those that stay, so documents are more often filtered where they lie.
    gone = near_duplicates(docs, words, percent).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"))
    return docs.join(written(gone.where("not kept").select("doc_id"), "dropped-documents"), "doc_id", "left_anti").select(*docs.columns)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document by shingles of four words, and whether it represents it."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))
