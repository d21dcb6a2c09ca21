"""Byte-pair token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. Each chunk gives token offsets, and two neighbours
are spliced at a boundary that both have inside their overlap and that no context can move: the
start of white space after another character, which the vocabulary's split pattern never joins
into one piece. Where the overlap holds no such boundary it is widened until it does.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, text_or_empty

#: Split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Code points encoded at once, and the first overlap of two chunks.
CHUNK, OVERLAP = 32_768, 256

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the byte-level one of the folder in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Encoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` file; special strings become their ids."""

    def __init__(self, definition: str):
        import tiktoken
        from tiktoken.registry import ENCODINGS

        known = f"vocabulary-{hash(definition)}"
        if known not in ENCODINGS:  # one build per worker process
            spec = json.loads(definition)
            model, split = spec["model"], spec["pre_tokenizer"] or {}
            if (model["type"], split.get("type"), split.get("add_prefix_space"), spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
                raise ValueError("only byte-level BPE vocabularies without prefix space or normaliser are supported")
            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
            if any(c.isspace() for t in special for c in t) or [*map(model["vocab"].get, merged)] != [*range(256, 256 + len(merged))]:
                raise ValueError("special strings must hold no white space, and ids must follow the order of the merges")
            letters = byte_letters()
            ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
            ENCODINGS[known] = tiktoken.Encoding(known, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.encoding = ENCODINGS[known]

    def ids(self, text: str) -> np.ndarray:
        """All ids of a text as unsigned 32-bit numbers."""
        parts = [p for p, _ in self.chunks(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def _starts(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token, and of the end."""
        lengths = np.fromiter(map(len, self.encoding.decode_tokens_bytes(ids.tolist())), np.int64, len(ids))
        return np.concatenate([[0], np.cumsum(lengths)])

    def chunks(self, text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[np.ndarray, int]]:
        """The ids of a text in order, in parts, each with the code point at which it starts."""
        at = 0
        while len(text) - at > size + overlap:
            wide = overlap
            while True:
                end = min(len(text), at + size + wide)
                left, right_at = self._encode(text[at:end]), at + size
                if end == len(text):
                    yield left, at
                    return
                cut = self._common_boundary(text, at, left, right_at, end)
                if cut is not None:
                    break
                wide *= 2
            tokens, next_at = cut
            yield left[:tokens], at
            at = next_at
        yield self._encode(text[at:]), at

    def _common_boundary(self, text: str, at: int, left: np.ndarray, right_at: int, end: int) -> tuple[int, int] | None:
        """Tokens of the left chunk before the first proven boundary in the overlap, and its code point."""
        right = self._encode(text[right_at:end])
        shift = len(text[at:right_at].encode())
        starts, right_starts = self._starts(left), self._starts(right) + shift
        both = np.intersect1d(starts, right_starts, assume_unique=True)
        common = set(both.tolist())
        offset = shift
        for i in range(right_at, end - 1):
            if i > right_at and text[i] == " " and not text[i - 1].isspace() and offset in common:
                return int(np.searchsorted(starts, offset)), i
            offset += len(text[i].encode())
        return None


def load_definition(path: str | None = None) -> str:
    """The vocabulary file's content, read once where the job starts and shipped with its tasks."""
    with open(vocabulary_path(path), encoding="utf-8") as f:
        return f.read()


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of a text column (null for a null text)."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(definition)
        for texts in batches:
            yield pd.Series(
                [None if t is None else sum(len(ids) for ids, _ in encoder.chunks(t)) for t in texts], dtype="Int64"
            )

    return count(text)


def count_document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every whole document and whether it exceeds a context of ``limit`` tokens.

    A null text counts as empty: 0 bytes, 0 tokens.
    """
    rows = read_table(spark, folder, "documents").select("doc_id", text_or_empty().alias("text"))
    return rows.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(F.col("text"), load_definition(vocabulary)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
