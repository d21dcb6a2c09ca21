"""Personal data spans: strict patterns, plus spans that a weakly supervised classifier adds.

Candidates are found by loose patterns. Labelers (format, checksum, gazetteer, context) vote for or
against each candidate or abstain. Expectation-maximisation over the counts of vote patterns in the
whole corpus estimates how reliable each labeler is, and a classifier of span features learns from
the resulting probabilities. Spans of the strict patterns always stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

# ---- strict patterns ----

NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIGIT = re.compile(r"[0-9]")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``name@domain.part``, found from each @ so that long runs are read once."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in NAME_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of the strict matches, in that order."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.group().split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = digits_of(m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m.group())) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


# ---- candidates and labelers ----

#: Loose candidates: spelled-out addresses, long mixed tokens, numbers with separators.
SPELLED = re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,64})+")
NUMBERS = re.compile(
    r"(?P<secret>(?<![A-Za-z0-9_])(?=[A-Za-z_]*[0-9])[A-Za-z0-9_]{20,}+)"
    r"|(?P<phone>(?<![0-9.])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9]))"
)

#: Gazetteers: starts of well-known access tokens, country calling codes of one or two digits, and common top-level domains.
TOKEN_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "xox", "sk_live_", "sk_test_", "AIza", "glpat")
CALLING_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
TOP_DOMAINS = frozenset("com org net edu gov info biz io dev app at be ch de dk es eu fi fr ie it nl no pl pt se uk us example".split())

#: A dialling format that names an area.
AREA = re.compile(r"\(?0?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$")

#: Words just before a span that speak for or against personal data of each kind.
CONTEXT_FOR = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b"),
    "phone": re.compile(r"(?i)\b(?:tel|telephone|phone|mobile|cell|call|fax|whatsapp|contact)\b"),
    "secret": re.compile(r"(?i)(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|bearer)\b"),
}
CONTEXT_AGAINST = re.compile(r"(?i)\b(?:isbn|issn|doi|version|order|invoice|page|pages|figure|total|commit|sha\d*|md5|checksum|uuid|rows?)\b")
CONTEXT_CHARS = 32

#: Votes on each candidate.
LABELERS = 5


def votes_of(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """Votes for (1), against (-1) or neither (0): format, gazetteer, context for, context against, make-up."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    digits = digits_of(span)
    if kind == "phone":
        shape = 1 if AREA.match(span) else -1 if len(digits) > 15 or span.isdigit() else 0
        known = int(digits.startswith("00") and not CALLING_CODES.isdisjoint((digits[2:3], digits[2:4])))
        makeup = -1 if len(set(digits)) < 3 else 0
    elif kind == "secret":
        shape = 1 if text[start - 1 : start] in "\"'" and text[end : end + 1] in "\"'" and start else 0
        known = 1 if span.startswith(TOKEN_STARTS) else 0
        makeup = 1 if len(set(span)) >= 10 and len(digits) >= 4 else -1
    else:
        shape, known, makeup = 1, int(re.split(r"[\W_]+", span.lower())[-1] in TOP_DOMAINS), 0
    return shape, known, int(bool(CONTEXT_FOR[kind].search(before))), -int(bool(CONTEXT_AGAINST.search(before))), makeup


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    if "at]" in text or "at)" in text:
        for m in SPELLED.finditer(text):
            yield "email", m.start(), m.end()
    if DIGIT.search(text):
        for m in NUMBERS.finditer(text):
            yield m.lastgroup, m.start(), m.end()


def features(cells: np.ndarray) -> np.ndarray:
    """Span features of cells (kind, votes...): each vote for and against, by kind, and the kind."""
    kind, votes = cells[:, 0], cells[:, 1:]
    each = np.concatenate([votes > 0, votes < 0], axis=1).astype(float)
    return np.concatenate([np.where((kind == k)[:, None], np.column_stack([each, np.ones(len(kind))]), 0.0) for k in (0, 3, 4)], axis=1)


@dataclass(frozen=True)
class SpanClassifier:
    """Probability that a candidate is personal data, by kind and votes."""

    weights: np.ndarray

    @cached_property
    def accepted(self) -> frozenset[tuple[int, ...]]:
        """Every kind's place in KINDS with the votes that make a candidate of it personal data."""
        cells = np.array([*product((0, 3, 4), *[(-1, 0, 1)] * LABELERS)])
        return frozenset(map(tuple, cells[features(cells) @ self.weights > 0].tolist()))

    def accepts(self, kind: str, votes: tuple[int, ...]) -> bool:
        return (KINDS.index(kind), *votes) in self.accepted


def reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each vote pattern and each labeler's accuracy where it votes (within 0.55 to 0.99)."""
    accuracy = np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        posterior = 1 / (1 + np.exp(-(votes @ np.log(accuracy / (1 - accuracy)) - 0.5)))
        right = np.where(votes > 0, posterior[:, None], 1 - posterior[:, None]) * (votes != 0)
        # Eight pseudo-votes at 0.8 keep labelers that rarely vote near where they began.
        accuracy = np.clip((n @ right + 6.4) / (n @ (votes != 0) + 8), 0.55, 0.99)
    return posterior, accuracy


def fit_spans(docs: DataFrame, column: str = "text") -> SpanClassifier:
    """Fit on the vote patterns of every candidate in every text.

    Only pattern counts leave the tasks: at most 3 kinds times 3^5 patterns, however large the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch[column]:
                if text:
                    seen.update((KINDS.index(k), *votes_of(k, text, a, b)) for k, a, b in candidates(text))
        if seen:
            yield pd.DataFrame({"cell": [list(c) for c in seen], "n": list(seen.values())})

    rows = docs.select(column).mapInPandas(count, "cell array<int>, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    # Two plain cases join the counts, so that a corpus without candidates still gives a classifier.
    table = [([4, 1, 0, 1, 0, 1], 1), ([4, 0, 0, 0, 0, -1], 1)] + [(r["cell"], r["n"]) for r in rows]
    cells, n = np.array([c for c, _ in table]), np.array([float(m) for _, m in table])
    posterior, _ = reliabilities(cells[:, 1:], n)
    x, mass = features(cells), np.sqrt(n)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (mass * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (mass * (p - posterior)) + 0.1 * w)
    return SpanClassifier(w)


# ---- applying ----


def find_spans(text: str, classifier: SpanClassifier) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The strict spans, and all spans: candidates that the classifier accepts join where no strict one lies."""
    strict = strict_spans(text)
    starts, reached = [a for a, _, _ in strict], [0, *accumulate((b for _, _, b in strict), max)]
    more = []
    for kind, a, b in candidates(text):
        # The strict spans that start before the candidate's end don't reach its start.
        if reached[bisect_left(starts, b)] <= a and classifier.accepts(kind, votes_of(kind, text, a, b)):
            more.append((a, KINDS.index(kind), b))
    return strict, sorted(strict + more)


def detect_spans(docs: DataFrame, classifier: SpanClassifier, column: str = "text") -> DataFrame:
    """Add ``strict_spans`` and ``all_spans``: arrays of (kind, start, end) in code points, end exclusive.

    A null or empty text has none. Existing columns of these names are replaced.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"struct<strict: {span}, every: {span}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        found = [find_spans(t or "", classifier) for t in texts]
        return pd.DataFrame({"strict": [named(s) for s, _ in found], "every": [named(e) for _, e in found]})

    return (
        docs.withColumn("_spans", find(F.col(column)))
        .withColumns({"strict_spans": F.col("_spans.strict"), "all_spans": F.col("_spans.every")}).drop("_spans")
    )


def redact(docs: DataFrame, classifier: SpanClassifier, column: str = "text") -> DataFrame:
    """Replace every span of ``column`` by its kind in brackets; overlapping spans become the first one's."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                parts, at = [], 0
                for a, kind, b in find_spans(text, classifier)[1]:
                    if a >= at:
                        parts += [text[at:a], f"[{KINDS[kind].upper()}]"]
                    at = max(at, b)
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(column, mask(F.col(column)))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of strict matches by kind, a digest of their places, and all spans, for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = detect_spans(docs, fit_spans(docs))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    n = lambda kind: F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(n, KINDS[:4]), F.sha2(joined("strict_spans"), 256).alias("base_sha256"), joined("all_spans").alias("spans")
    )
