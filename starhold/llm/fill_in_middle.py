"""Fill-in-middle training texts: a document is cut twice and its middle part moved to the end.

Cuts fall between units, each a word with the white space before it. The places come from an
indexable skip list: every lane above the lowest bridges a fixed number of the nodes below and
carries how many units and how many code points each node spans, so that a descent by accumulated
widths reaches any rank exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, text_or_empty

#: Marks before the prefix, the suffix and the middle part.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Nodes of a lane that one node of the lane above bridges.
STRIDE = 16

#: Code points of a text that are looked at together, so that memory stays small for very long texts.
CHUNK = 1 << 20


def unit_widths(text: str, chunk: int = CHUNK) -> np.ndarray:
    """Code points of each unit: white space and the word after it, or the white space that ends a text."""
    ends = [np.zeros(1, np.int64)]
    for at in range(0, len(text), chunk):
        codes = np.frombuffer(text[at : at + chunk + 1].encode("utf-32-le"), "<u4")
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        ends.append(np.flatnonzero(in_word[:-1] & ~in_word[1:]) + at + 1)
    if text:
        ends.append(np.array([len(text)]))
    return np.diff(np.concatenate(ends))


class SkipList:
    """Units of a text in order, reached by rank."""

    def __init__(self, widths: np.ndarray, stride: int = STRIDE) -> None:
        self.stride = stride
        self.lanes = [(np.ones_like(widths), widths)]  # units and code points that each node spans
        while len(self.lanes[-1][0]) > stride:
            starts = np.arange(0, len(self.lanes[-1][0]), stride)
            units, chars = self.lanes[-1]
            self.lanes.append((np.add.reduceat(units, starts), np.add.reduceat(chars, starts)))

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank; the text's length for the number of units."""
        passed = place = node = 0
        for units, chars in reversed(self.lanes):
            node *= self.stride
            while node < len(units) and passed + units[node] <= rank:
                passed, place, node = passed + units[node], place + chars[node], node + 1
        return int(place)


def cuts(text: str, one: Column, other: Column) -> Column:
    """Units of a text (``n``), and the code points before the two cuts that two random numbers choose."""

    @F.pandas_udf("struct<n: long, first: long, second: long>")
    def cut(texts: pd.Series, *draws: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *own in zip(texts, *draws):
            widths = unit_widths(text)
            units = SkipList(widths)
            rows.append((len(widths), *(units.place(r) for r in sorted(d % (len(widths) + 1) for d in own))))
        return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")

    return cut(text, one, other)


def draws_of(key: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that the seed and the row's key decide."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, key: str, text: str = "text", seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every document.

    About ``percent`` of the documents are rearranged; of those, ``suffix_first_percent`` take the
    form ``spm`` (suffix, prefix, middle), the others ``psm``. Empty and null texts, and texts that
    contain one of the marks, stay ``plain``: the output is the text (empty for null), without part
    lengths. The seed and the key alone decide, so equal keys are treated alike; a null key counts
    as empty. Existing columns named like the new ones are replaced.
    """
    one, other, whether, which = draws_of(F.col(key), seed)
    own = F.col("_text")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= own.contains(mark)
    form = (
        F.when((own == "") | marked | (whether % 100 >= percent), "plain")
        .when(which % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    first, second = F.col("_cuts.first").cast("int"), F.col("_cuts.second").cast("int")
    parts = {
        PREFIX: F.substring(own, F.lit(1), first), MIDDLE: F.substring(own, first + 1, second - first),
        SUFFIX: F.substring(own, second + 1, F.length(own)),
    }
    marked_up = lambda *marks: F.concat(*[x for m in marks for x in (F.lit(m), parts[m])])
    rearranged = F.col("form") != "plain"
    placed = docs.withColumn("_text", text_or_empty(text)).withColumn("_cuts", cuts("_text", one, other)).withColumn("form", form)
    return placed.withColumns({
        "n_units": F.col("_cuts.n"),
        "prefix_chars": F.when(rearranged, F.col("_cuts.first")),
        "middle_chars": F.when(rearranged, F.col("_cuts.second") - F.col("_cuts.first")),
        "output": F.when(F.col("form") == "psm", marked_up(PREFIX, SUFFIX, MIDDLE))
        .when(F.col("form") == "spm", marked_up(SUFFIX, PREFIX, MIDDLE)).otherwise(own),
    }).drop("_text", "_cuts")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = lambda *places: F.concat(*[F.get(parts, F.lit(i)) for i in places])
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut and rearrange every whole document; digests of the outputs and of the texts rebuilt from them."""
    docs = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    return docs.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
