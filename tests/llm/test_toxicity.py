"""Toxicity: held-out accuracy on texts made up for the test, the label model, and odd rows."""

import random
import zlib

import numpy as np

from starhold.llm import toxicity


def made_up(n: int, seed: int):
    """Texts of invented words; toxic ones carry words of an invented insult family."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(3, 9))) for _ in range(800)]
    docs, labels = [], []
    for i in range(n):
        toxic = i % 6 == 0
        text = rng.choices(words, k=60)
        if toxic:
            text[10:10] = ["brugz" + rng.choice(words) for _ in range(3)] if i % 4 else ["You idiot,", "worthless scum!"]
        docs.append((i, " ".join(text), "x"))
        wrong = rng.random() < 0.03  # a few labels are wrong
        labels.append((i, 1, int(toxic != wrong)))
    return docs, labels


def test_held_out_texts_are_told_apart(spark, tmp_path):
    docs, labels = made_up(1500, 4)
    docs += [(5000, None, "x"), (5001, "", "x"), (5002, "calm words " * 20_000, "x"), (5003, "calm brugzal brugzot words", "x")]
    spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r["doc_id"]: r for r in toxicity.score_document_toxicity(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    out = [i for i in range(1500) if got[i]["held_out"]]
    assert np.mean([got[i]["predicted"] == (i % 6 == 0) for i in out]) > 0.97
    assert [got[i]["predicted"] for i in (5000, 5001, 5002, 5003)] == [0, 0, 0, 1]


def test_posterior_corrects_wrong_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(2000) < 0.2
    votes = np.column_stack([rng.random(2000) < np.where(truth, 0.8, 0.02) for _ in range(6)])
    votes = np.column_stack([votes, votes[:, 0]])  # a witness that only repeats another
    given = np.where(rng.random(2000) < 0.1, ~truth, truth).astype(float)
    posterior = toxicity.posterior_labels(votes, given, np.ones(2000))
    assert np.mean((posterior > 0.5) == truth) > 0.99 > np.mean(given == truth)


def test_without_labels_insults_decide(spark):
    docs = spark.createDataFrame([(1, "You stupid idiot"), (2, "hello")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("You stupid idiot") > 0.5 > model.score("hello") and model.score(None) < 0.5
