"""Document quality by weak supervision, by built-in functions.

Rules vote good or bad, or abstain. Every kind of fault has several rules that witness it.
Expectation-maximisation over the counts of vote patterns estimates how often each rule gives each
vote to good documents and to those with each kind of fault. A document stays when it is probably
good: a bad vote that the other witnesses don't share says little about it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import log
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, text_or_empty, words_of, written

INK = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

#: A measure of the text, and the bounds below which a rule votes good and above which it votes bad.
RULES: Mapping[str, tuple[str, float, float]] = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.05, 0.25),
    "symbol_words": ("try_divide(n_symbol_words, n_words)", 0.05, 0.2),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.15, 0.4),
    "shouting": ("try_divide(n_shouts, n_words)", 0.05, 0.3),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.25, 0.45),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.2, 0.4),
    "stutter": ("try_divide(n_stutters, n_words)", 0.05, 0.2),
    "word_length": ("abs(try_divide(word_chars, n_words) - 6)", 2.5, 5),
    "long_words": ("try_divide(n_long_words, n_words)", 0.02, 0.2),
}

#: Kinds of fault and the rules that witness them.
FAULTS: Mapping[str, tuple[str, ...]] = {
    "noise": ("symbols", "symbol_words"), "shouting": ("capitals", "shouting"), "repetition": ("repeated_words", "repeated_lines", "stutter"),
    "no_words": ("word_length", "long_words"),
}

VOTES = BAD, ABSTAIN, GOOD = -1, 0, 1

#: Code points of a long word.
LONG = 20


def count_of(text: Column, pattern: str) -> Column:
    """How many matches of ``pattern`` a text has."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules are stated in; a null text counts as empty.

    n_repeat_words counts the words inside three-word windows that occur twice or more, the first
    occurrence included; n_dup_lines the lines that equal an earlier one, lines without words aside;
    n_stutters the words that equal the word before; n_symbol_words those that hold a symbol.
    """
    own = text_or_empty(text)
    with_words = F.filter(F.split(own, "\n", -1), lambda line: line.rlike(INK))
    arrays = docs.withColumns({"_words": words_of(own), "_lines": with_words})
    hashes = "transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"
    windows = arrays.withColumn("_windows", F.expr(f"slice({hashes}, 1, greatest(size(_words) - 2, 0))"))
    # Sorted by hash, so that equal windows are neighbours; texts without equal ones need no sorting.
    placed = windows.withColumn("_placed", F.expr(
        "if(size(array_distinct(_windows)) < size(_windows), sort_array(transform(_windows, (h, i) -> struct(h, i))), array())"
    ))
    repeated = placed.withColumn(
        "_repeated", F.expr("transform(filter(_placed, (x, i) -> x.h <=> get(_placed, i - 1).h or x.h <=> get(_placed, i + 1).h), x -> x.i)")
    )
    return repeated.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_of(own, SYMBOL),
        "n_capitals": count_of(own, "[A-Z]"),
        "n_shouts": count_of(own, "!"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr("size(array_distinct(flatten(transform(_repeated, i -> array(i, i + 1, i + 2)))))").cast("long"),
        "n_symbol_words": count_of(own, f"{SYMBOL}{INK}*"),
        "n_long_words": F.size(F.filter("_words", lambda w: F.length(w) > LONG)).cast("long"),
        "n_stutters": F.expr("size(filter(_words, (w, i) -> w <=> get(_words, i - 1)))").cast("long"),
    }).drop("_words", "_lines", "_windows", "_placed", "_repeated")


def vote(measure: str, good_below: float, bad_above: float) -> Column:
    """A rule's vote; it abstains between its bounds and where its measure is undefined."""
    value = F.expr(measure)
    return F.when(value < good_below, GOOD).when(value > bad_above, BAD).otherwise(ABSTAIN)


def fit_votes(votes: DataFrame, rounds: int = 12) -> Column:
    """Column with the probability that a row of votes is good.

    Faults come one at a time, so there is a latent class of good documents and one for each kind of
    fault, which begins with the documents that most of its witnesses call bad. ``votes`` has a column
    for each rule; they are counted by pattern (at most 3 to the number of rules). Each round
    re-estimates, for every class, its share and how often each rule, where it votes, calls it good or
    bad. Abstaining says nothing.
    """
    patterns = written(votes.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    against = {fault: reduce(add, [F.col(r) for r in rules]) < 0 for fault, rules in FAULTS.items()}
    weight = {"good": F.when(reduce(or_, against.values()), 1e-3).otherwise(1.0)} | {c: F.when(a, 1.0).otherwise(1e-3) for c, a in against.items()}
    by_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in RULES])).alias("one")
    for _ in range(rounds):
        total = reduce(add, weight.values())
        masses = patterns.select(by_rule, *[(F.col("n") * w / total).alias(f"in_{c}") for c, w in weight.items()])
        sums = masses.groupBy("one.rule", "one.vote").agg(*[F.sum(f"in_{c}").alias(c) for c in weight]).collect()
        mass = {(c, r["rule"], r["vote"]): r[c] for r in sums for c in weight}

        def likelihood(c: str) -> Column:
            logs = [F.lit(log(sum(mass.get((c, next(iter(RULES)), v), 0.0) for v in VOTES) + 0.1))]
            for r in RULES:
                cast = {v: mass.get((c, r, v), 0.0) + 0.1 for v in (BAD, GOOD)}
                share = {v: m / sum(cast.values()) for v, m in cast.items()}
                logs.append(F.element_at(F.array(*[F.lit(log(share.get(v, 1.0))) for v in VOTES]), F.col(r) + 2))
            return F.exp(reduce(add, logs))

        weight = {c: likelihood(c) for c in weight}
    return weight["good"] / reduce(add, weight.values())


def judge(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The measures, each rule's vote, ``base_failed``, ``p_good`` and ``kept`` of every row.

    The columns ``carry`` come along, all of them by default; those named like a result are replaced. A text of fewer than 50 words, or with
    more than half of its words in repeated windows, fails outright; so do null and empty texts. An
    empty table stays empty.
    """
    carry = docs.columns if carry is None else carry
    rows = measured(docs.select(*{text: None, **dict.fromkeys(carry)}), text).withColumns({r: vote(*rule) for r, rule in RULES.items()}).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    rows = written(rows if text in carry else rows.drop(text), "measured-documents")
    return rows.withColumn("p_good", fit_votes(rows)).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every whole document and whether it is worth keeping."""
    return judge(read_table(spark, folder, "documents"), carry=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good", *RULES
    )
