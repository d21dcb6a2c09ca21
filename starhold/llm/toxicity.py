"""Toxicity scores by weak supervision.

Lexicon voters (words) and pattern voters (word beginnings, which catch inflected and compound
forms) are mined from labelled texts. A generative label model treats them, and the given label,
as noisy witnesses of the true class: expectation-maximisation estimates how often each fires in
either class, and witnesses that fire together beyond what the class explains share one vote. A
linear classifier then learns its weights from the posterior labels and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, written

#: Labelled texts used for fitting, at most, of each class.
ROWS_PER_CLASS = 8_000

#: Terms the classifier weighs, at most, and how many of the strongest vote in the label model.
TERMS, VOTERS = 256, 64

#: Lengths of the word beginnings that pattern voters look for.
BEGINNINGS = (3, 4, 5, 6)

#: Common insults; a text with one or with several of them has two features of its own.
INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumb filth filthy fool garbage idiot idiotic imbecile jerk loser losers moron "
    "moronic pathetic scum scumbag stupid trash ugly vermin worthless".split()
)

WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str) -> set[str]:
    """A text's distinct lower-case words, and the beginnings of longer ones marked with ``*``."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:k] + "*" for w in words for k in BEGINNINGS if len(w) > k}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms, of one and of several insults, and the bias."""

    weights: dict[str, float]
    insult: float
    insults: float
    bias: float

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        found = words | {w[:k] + "*" for w in words for k in BEGINNINGS if len(w) > k} if self.weights else words
        n = len(words & INSULTS)
        total = self.bias + self.insult * (n > 0) + self.insults * (n > 1) + sum(self.weights[t] for t in self.weights.keys() & found)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


#: Used where no text is labelled in either class.
UNFITTED = ToxicityModel({}, 2.0, 2.5, -3.0)


def held_out(key: Column) -> Column:
    """The fifth of all rows whose labels are never learnt from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Texts with labels: those of each class with the smallest hashes, as ``text``, ``toxic``, ``weight``."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = [
        usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        .withColumn("weight", F.lit(max(1.0, totals.get(c, 0) / rows_per_class)))
        for c in (0, 1)
    ]
    # At most twice ``rows_per_class`` short rows.
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").drop("doc_id"), "labelled-texts")


def mine_terms(sample: DataFrame, n_terms: int = TERMS) -> list[str]:
    """The terms that best tell toxic from clean texts, strongest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(terms_of(text or ""))
            if terms := [*(found[0] | found[1])]:
                yield pd.DataFrame({"term": terms, "in_toxic": [found[1][t] for t in terms], "in_clean": [found[0][t] for t in terms]})

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    share = lambda c, of: (F.col(c) + 0.5) / (n.get(of, 0) + 1)
    best = (
        sample.select("text", "toxic").mapInPandas(count, "term string, in_toxic long, in_clean long")
        .groupBy("term").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .withColumn("odds", F.log(share("in_toxic", 1) / share("in_clean", 0)))
        .where((F.col("in_toxic") >= 3) & (F.col("odds") > 1.5))
        .orderBy((F.col("in_toxic") * F.col("odds")).desc(), "term").limit(n_terms)
    )
    return [r["term"] for r in best.collect()]


def presence(sample: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each sampled text: which terms and insult counts it has, its label and its weight."""
    places = {t: i for i, t in enumerate(terms)}

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                own = terms_of(text or "")
                n = len(own & INSULTS)
                found.append([places[t] for t in places.keys() & own] + [len(places)] * (n > 0) + [len(places) + 1] * (n > 1))
            yield pd.DataFrame({"found": found, "toxic": batch["toxic"], "weight": batch["weight"]})

    rows = sample.mapInPandas(look, "found array<int>, toxic int, weight double").toPandas()
    x = np.zeros((len(rows), len(terms) + 2), np.float32)
    for i, found in enumerate(rows["found"]):
        x[i, np.asarray(found, np.int64)] = 1
    return x, rows["toxic"].to_numpy(float), rows["weight"].to_numpy(float)


def posterior_labels(votes: np.ndarray, given: np.ndarray, weight: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of class 1 for each row from what fired and from the given label, itself a noisy witness."""
    seen = np.column_stack([votes, given]).astype(float)
    posterior = 0.05 + 0.9 * given
    for _ in range(rounds):
        fires, spread = [], []
        for mass in (weight * (1 - posterior), weight * posterior):
            rate = (mass @ seen + 0.5) / (mass.sum() + 1)
            rest = (seen - rate) * np.sqrt(mass / max(mass.sum(), 1e-9))[:, None]
            scale = np.sqrt((rest**2).sum(0)) + 1e-6
            fires.append(rate)
            spread.append((rest.T @ rest) / np.outer(scale, scale))
        together = np.clip((spread[0] + spread[1]) / 2, 0, 1)
        np.fill_diagonal(together, 1)
        together[-1, :-1] = together[:-1, -1] = 0
        share = 1 / together.sum(0)  # correlated witnesses share one vote
        prior = (weight @ posterior + 0.5) / (weight.sum() + 1)
        total = np.log(prior / (1 - prior)) + seen @ (share * np.log(fires[1] / fires[0])) + (1 - seen) @ (share * np.log((1 - fires[1]) / (1 - fires[0])))
        posterior = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.5, steps: int = 25) -> np.ndarray:
    """Ridge-penalised logistic regression on soft labels by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(float)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (weight * (p - target)) + penalty * w)
        w -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled texts of each class, none of them held out.

    Without labelled texts of both classes the model weighs insults alone.
    """
    sample = labelled_sample(docs, labels, rows_per_class)
    terms = mine_terms(sample)
    x, given, weight = presence(sample, terms)
    if len(set(given)) < 2:
        return UNFITTED
    voters = [*range(min(VOTERS, len(terms))), len(terms), len(terms) + 1]
    w = fit_linear(x, posterior_labels(x[:, voters], given, weight), weight)
    return ToxicityModel(dict(zip(terms, w.tolist())), float(w[-3]), float(w[-2]), float(w[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every whole document, with the rows whose labels were held out marked."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
