"""Best-fit packing of token pieces into sequences, planned over a length histogram.

Sequences are planned from the number of pieces of each length, never from the pieces themselves:
the plan's size depends on the sequence length alone. Each piece then takes the planned slot that
its rank within its length names, through a join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import gapless_ranks, read_table, written
from starhold.llm.tokens import Encoder, load_definition

#: Tokens of a sequence, and the id that ends every document.
CAPACITY, END_ID = 2048, 0

PLAN_COLUMNS = ("_length", "first_rank", "n", "each", "first_sequence", "base")


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first, which may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document (``doc_id``, ``text``): its place, length and checksum.

    A document is its ids followed by one end id, so a null or empty text is one piece of length 1.
    With ``keep_ids`` the ids come along as an array.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.ids(text or ""), END_ID).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start : start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own.tobytes())) + ((own.astype(np.int64),) if keep_ids else ()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    return docs.select("doc_id", "text").mapInPandas(encode, schema)


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts; rows of PLAN_COLUMNS.

    Ranks ``first_rank`` to ``first_rank + n - 1`` of a length go, ``each`` at a time, into the
    sequences from ``first_sequence`` on, from offset ``base`` of each.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    rooms: list[int] = []  # free lengths that some open sequence has, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free length -> runs (first sequence, how many)
    sequences = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_runs:
                insort(rooms, room)
            open_runs.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            each = room // length
            full = min(many, left // each)
            rest = left - full * each if full < many else 0  # below ``each``: one more sequence takes them
            for start, n_sequences, per in ((first, full, each), (first + full, bool(rest), rest)):
                if n_sequences:
                    plan.append((length, rank, n_sequences * per, per, start, capacity - room))
                    rank += n_sequences * per
                    left -= n_sequences * per
                    leave(room - per * length, start, int(n_sequences))
            taken = full + bool(rest)
            leave(room, first + taken, many - taken)
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names the columns that rank pieces of equal length; equal rows get slots of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    planned = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, len(PLAN_COLUMNS))
    # From an Arrow table, which needs no Python workers of its own on the executors.
    plan = pieces.sparkSession.createDataFrame(pa.table(dict(zip(PLAN_COLUMNS, planned.T))))
    nth = F.col("_rank") - F.col("first_rank")
    # The plan holds a few rows for each length, however many pieces there are, so it is broadcast.
    return (
        gapless_ranks(pieces, "length", counts, order, "_rank")
        .join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("n")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("base") + nth % F.col("each") * F.col("length"))
        .drop("_rank", *(c for c in plan.columns))
    )


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places in as few sequences as best fit finds."""
    pieces = written(token_pieces(docs, definition, capacity, keep_ids), "pieces")
    return pack(pieces, ["doc_id", "piece"], capacity)


def pack_document_table(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), load_definition(vocabulary))
