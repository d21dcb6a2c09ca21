"""Token counts against the tokenizers library, chunk splicing included."""

import os
import random

import pytest
from tokenizers import Tokenizer

from starhold.llm import tokens


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.load_definition())


#: Made up for the test: pieces that meet at awkward places.
PIECES = ["the", " and", "  ", "\n", "\n\n ", "\t", "é", "ß ", "漢字", "🙂", "'ll", "'", "123", " 45", "%%%", " -- ", "<|endoftext|>",
          "<|endof", "text|>", " ", " ", "\r\n", "x" * 40, "ا", "Ab", "_", "\x00", " ́", "½", "٣", "​", "﻿", "\x85"]


def odd_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(PIECES) for _ in range(n))


def test_ids_equal_the_library(library, encoder):
    rng = random.Random(5)
    for n in [0, 1, 2, 3] + [40] * 300:
        text = odd_text(rng, n)
        assert encoder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_spliced_chunks_equal_the_whole(library, encoder):
    rng = random.Random(6)
    for _ in range(60):
        text = odd_text(rng, 300)
        whole = library.encode(text, add_special_tokens=False).ids
        parts = list(encoder.chunks(text, size=50, overlap=8))
        assert [i for ids, _ in parts for i in ids.tolist()] == whole
    assert len(parts) > 3


def test_text_without_any_boundary_is_encoded_whole(library, encoder):
    text = "漢字かな" * 500
    parts = list(encoder.chunks(text, size=50, overlap=8))
    assert len(parts) == 1 and parts[0][0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_of_documents(spark, tmp_path, library):
    texts = [None, "", "a b", "word " * 30_000, "<|endoftext|>", "a b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in tokens.count_document_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 1024)


def test_every_document_of_the_smallest_tables(spark, data_root, library):
    folder = os.path.join(data_root, "sf0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    for r in tokens.count_document_tokens(spark, folder).collect():
        assert r["n_tokens"] == len(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids)
