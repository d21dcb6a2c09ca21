"""Cross-validation and adaptive hyperparameter search for the kernel classifier.

Cross-validation refits the whole encoding inside every fold: per-fold scaling statistics and
category lists come from one grouped aggregate (totals minus the fold's own sums), and each
fold's landmark rows are the training rows outside the fold with the smallest landmark hash.
Every (trial, fold) model of a search round is trained in the same solver passes.

The search follows the tree-structured Parzen estimator (Bergstra et al., 2011): the first trials
are seeded log-uniform draws; later ones fit one Parzen density to the best-scoring trials and
one to the rest, in log space, draw candidates from the first and keep the one with the highest
density ratio. Proposals need only the small trial history of one search.
"""

from __future__ import annotations

import hashlib
import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhold import schema as S
from starhold.functions import hash_uniform
from starhold.operators.encoding import EncoderModel
from starhold.operators.profiling import unpivot_text
from starhold.operators.splitting import smallest_by_hash
from starhold.operators.svm import FitTask, KernelSVMModel, evaluate_many, fit_many
from starhold.storage import cut_lineage, run_folder, solver_layout, write_table

# Functions of this module run inside Spark tasks; ship them by value so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_STARTUP = 10
N_CANDIDATES = 24
GOOD_FRACTION = 0.1


# ---------------------------------------------------------------------------------------------
# Seeded draws


def seeded_uniform(name: str, seed: int, trial: int) -> float:
    """u in [0, 1): the first 13 hex digits of md5('<name>:<seed>:<trial>') over 16**13."""
    digest = hashlib.md5(f"{name}:{seed}:{trial}".encode()).hexdigest()
    return int(digest[:13], 16) / float(16 ** 13)


def log_uniform(lo: float, hi: float, u: float) -> float:
    return math.exp(math.log(lo) + u * math.log(hi / lo))


@dataclass(frozen=True)
class Space:
    """Log-uniform bounds of C and gamma and the seed of a search."""

    c_low: float
    c_high: float
    gamma_low: float
    gamma_high: float
    seed: int

    @staticmethod
    def of(t: tuple) -> "Space":
        return Space(*t)


def startup_candidate(space: Space, trial: int) -> tuple[float, float]:
    """Seeded log-uniform draw of trial number ``trial``."""
    return (
        log_uniform(space.c_low, space.c_high, seeded_uniform("C", space.seed, trial)),
        log_uniform(space.gamma_low, space.gamma_high, seeded_uniform("gamma", space.seed, trial)),
    )


def candidates_frame(studies: DataFrame) -> DataFrame:
    """(study_id, trial, C, gamma): every study's seeded draws for trials 0 .. n_trials - 1."""
    def draw(name: str, lo: str, hi: str):
        digits = F.substring(F.md5(F.concat(F.lit(f"{name}:"), F.col("sampler_seed").cast("string"),
                                            F.lit(":"), F.col("trial").cast("string"))), 1, 13)
        u = F.conv(digits, 16, 10).cast("bigint").cast("double") / float(16 ** 13)
        return F.exp(F.log(F.col(lo)) + u * F.log(F.col(hi) / F.col(lo)))

    trials = studies.where("n_trials > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("n_trials") - 1)).alias("trial"))
    return trials.select(
        "study_id", F.col("trial").cast("int").alias("trial"),
        draw("C", "c_low", "c_high").alias("C"), draw("gamma", "gamma_low", "gamma_high").alias("gamma"),
    )


# ---------------------------------------------------------------------------------------------
# Tree-structured Parzen estimator


def _parzen(obs: np.ndarray, lo: float, hi: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, bandwidths and weights of a truncated Gaussian mixture with a broad prior."""
    prior_mu, prior_sigma = (lo + hi) / 2.0, hi - lo
    mus = np.append(obs, prior_mu)
    order = np.argsort(mus)
    srt = mus[order]
    padded = np.concatenate([[lo], srt, [hi]])
    gaps = np.maximum(padded[1:-1] - padded[:-2], padded[2:] - padded[1:-1])
    sig_sorted = np.clip(gaps, (hi - lo) / min(100.0, 1.0 + len(mus)), hi - lo)
    sigmas = np.empty_like(mus)
    sigmas[order] = sig_sorted
    sigmas[-1] = prior_sigma
    weights = np.ones_like(mus) / len(mus)
    return mus, sigmas, weights


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.vectorize(math.erf)(x / math.sqrt(2.0)))


def _log_density(x: np.ndarray, mix, lo: float, hi: float) -> np.ndarray:
    mus, sigmas, weights = mix
    mass = _norm_cdf((hi - mus) / sigmas) - _norm_cdf((lo - mus) / sigmas)
    z = (x[:, None] - mus[None, :]) / sigmas[None, :]
    comp = np.exp(-0.5 * z * z) / (sigmas[None, :] * math.sqrt(2 * math.pi) * np.maximum(mass[None, :], 1e-300))
    return np.log(np.maximum(comp @ weights, 1e-300))


def _sample(mix, lo: float, hi: float, n: int, rng: np.random.Generator) -> np.ndarray:
    mus, sigmas, weights = mix
    out = np.empty(n)
    for i in range(n):
        c = rng.choice(len(mus), p=weights)
        for _ in range(100):
            v = rng.normal(mus[c], sigmas[c])
            if lo <= v <= hi:
                break
        out[i] = min(max(v, lo), hi)
    return out


def tpe_propose(
    history: list[tuple[int, float, float, float]], space: Space, trial: int, max_good: int | None = 25
) -> tuple[float, float]:
    """Next (C, gamma) from completed trials (trial, C, gamma, score); seeded by search and trial.

    The best ceil(0.1 n) trials (at most ``max_good``, or any number with None; the earlier trial
    first on a tie) form the good set.
    """
    if not history:
        return startup_candidate(space, trial)
    ranked = sorted(history, key=lambda t: (-t[3], t[0]))
    n_good = max(1, math.ceil(GOOD_FRACTION * len(ranked)))
    n_good = n_good if max_good is None else min(n_good, max_good)
    good, bad = ranked[:n_good], ranked[n_good:]
    digest = hashlib.md5(f"tpe:{space.seed}:{trial}".encode()).hexdigest()
    rng = np.random.default_rng(int(digest[:13], 16))
    bounds = [(math.log(space.c_low), math.log(space.c_high)), (math.log(space.gamma_low), math.log(space.gamma_high))]
    score = np.zeros(N_CANDIDATES)
    draws = []
    for dim, (lo, hi) in enumerate(bounds):
        g_obs = np.array([math.log(t[1 + dim]) for t in good])
        b_obs = np.array([math.log(t[1 + dim]) for t in bad])
        l_mix = _parzen(g_obs, lo, hi)
        g_mix = _parzen(b_obs, lo, hi)
        x = _sample(l_mix, lo, hi, N_CANDIDATES, rng)
        draws.append(x)
        score += _log_density(x, l_mix, lo, hi) - _log_density(x, g_mix, lo, hi)
    best = int(np.argmax(score))
    c = min(max(math.exp(draws[0][best]), space.c_low), space.c_high)
    g = min(max(math.exp(draws[1][best]), space.gamma_low), space.gamma_high)
    return c, g


# ---------------------------------------------------------------------------------------------
# Cross-validation setup


@dataclass
class FoldSetup:
    """Per-fold encoders and landmarks over a cached table of training rows.

    ``data`` holds label, fold and one unscaled feature vector for every row; ``scaling`` turns it
    into the vector of the encoder fitted on the rows outside each fold.
    """

    data: DataFrame
    k: int
    encoders: list[EncoderModel]
    landmarks: list[np.ndarray]
    landmark_ids: list[list[str]]
    scaling: list[tuple[np.ndarray, np.ndarray]]
    fold_rows: list[int] = field(default_factory=list)

    def tasks(self, C: float, gamma: float) -> list[FitTask]:
        return [
            FitTask(self.landmarks[f], gamma, C, f, self.landmark_ids[f], *self.scaling[f])
            for f in range(self.k)
        ]


def fold_encoders(folds: DataFrame, k: int, numeric=S.NUMERIC, categorical=S.CATEGORICAL) -> list[EncoderModel]:
    """Encoder of each fold's training part, from one grouped aggregate per statistic.

    The folds' means and squared deviations are combined, so no large sums are subtracted, and a
    column that is constant outside a fold has a standard deviation of exactly 0 there.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    per_fold = {r["fold"]: r for r in folds.groupBy("fold").agg(*aggs).collect()}
    cats = (
        unpivot_text(folds, categorical, keep=["fold"]).where(F.col("value").isNotNull())
        .groupBy("fold", "column_name", "value").count().collect()
    )
    encoders = []
    for f in range(k):
        rest = [per_fold[g] for g in per_fold if g != f]
        n = sum(r["n"] for r in rest)
        if n == 0:
            raise ValueError(f"fold {f} leaves no training rows")
        means, stds = [], []
        for i in range(len(numeric)):
            if min(r[f"lo{i}"] for r in rest) == max(r[f"hi{i}"] for r in rest):
                mean, variance = rest[0][f"lo{i}"], 0.0
            else:
                mean = sum(r["n"] * r[f"m{i}"] for r in rest) / n
                variance = sum(r["n"] * (r[f"v{i}"] + (r[f"m{i}"] - mean) ** 2) for r in rest) / n
            means.append(mean)
            stds.append(math.sqrt(variance))
        seen: dict[str, set] = {c: set() for c in categorical}
        for r in cats:
            if r["fold"] != f:
                seen[r["column_name"]].add(r["value"])
        encoders.append(EncoderModel(list(numeric), means, stds, list(categorical), {c: sorted(v) for c, v in seen.items()}))
    return encoders


def fold_scaling(encoder: EncoderModel, whole: EncoderModel) -> tuple[np.ndarray, np.ndarray]:
    """Shift and scale that turn vectors of ``whole`` into those of a fold; unseen categories become zeros."""
    shift, scale = np.zeros(whole.width), np.ones(whole.width)
    shift[: len(encoder.means)], scale[: len(encoder.means)] = encoder.means, 1.0 / np.array(encoder.divisors)
    for position, column, category in whole.layout()[len(encoder.means):]:
        scale[position] = float(category in encoder.categories[column])
    return shift, scale


def prepare_folds(folds: DataFrame, k: int, m: int = S.N_LANDMARKS, seed: int = S.SPLIT_SEED) -> FoldSetup:
    """Fit fold encoders, store every row once without scaling, cache it, and pick fold landmarks.

    The folds are stored first, so that the fits don't rank all rows anew.
    """
    folds = write_table(folds.select(S.KEY, "label", "fold", *S.FEATURES), f"{run_folder(folds.sparkSession, 'folds')}/rows")
    encoders = fold_encoders(folds, k)
    numeric, categorical = encoders[0].numeric, encoders[0].categorical
    every = {c: sorted(set().union(*(e.categories[c] for e in encoders))) for c in categorical}
    whole = EncoderModel(numeric, [0.0] * len(numeric), [1.0] * len(numeric), categorical, every)
    encoded = folds.select(
        S.KEY, "label", "fold", hash_uniform(F.concat(F.lit("hessian:"), F.col(S.KEY))).alias("_u"), whole.features(),
    )
    counts = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    data = cut_lineage(solver_layout(encoded, S.KEY, sum(counts.values()))).persist()
    scaling = [fold_scaling(e, whole) for e in encoders]
    landmarks, ids = [], []
    for f, (shift, scale) in enumerate(scaling):
        top = smallest_by_hash(data.where(F.col("fold") != f), "landmark", seed, m).select("rank", S.KEY, "features")
        rows = sorted(top.collect(), key=lambda r: r["rank"])
        landmarks.append((np.array([r["features"] for r in rows], dtype=np.float64) - shift) * scale)
        ids.append([r[S.KEY] for r in rows])
    return FoldSetup(data, k, encoders, landmarks, ids, scaling, [counts.get(f, 0) for f in range(k)])


def cross_validate(setup: FoldSetup, params: list[tuple[float, float]], **solver) -> list[list[tuple[int, int]] | None]:
    """(correct, rows) of every fold for every (C, gamma), all models trained together.

    None stands for a (C, gamma) of which a model did not converge.
    """
    tasks: list[FitTask] = []
    for C, gamma in params:
        tasks += setup.tasks(C, gamma)
    models = fit_many(setup.data, tasks, **solver)
    evals = evaluate_many(setup.data, tasks, models)
    of = lambda x, i: x[i * setup.k:(i + 1) * setup.k]
    return [of(evals, i) if all(m.converged for m in of(models, i)) else None for i in range(len(params))]


def fold_accuracies(evals: list[tuple[int, int]]) -> list[float]:
    return [c / n if n else 0.0 for c, n in evals]


# ---------------------------------------------------------------------------------------------
# Search


@dataclass
class Trial:
    trial: int
    C: float
    gamma: float
    fold_accuracy: list | None = None
    mean_accuracy: float | None = None
    state: str = "COMPLETE"
    resumed: bool = False


@dataclass
class SearchState:
    """One search being run: its space, planned trial count and trials so far."""

    space: Space
    n_trials: int
    trials: dict

    def finished(self) -> int:
        return sum(1 for t in self.trials.values() if t.state in ("COMPLETE", "FAIL"))


def due_trials(search: SearchState, n_startup: int = N_STARTUP) -> list[Trial]:
    """The trials that an unfinished search runs next, marked as resumed; none if it is finished.

    Trials that were cut off (RUNNING) are rerun with their own number, C and gamma, together with the
    missing seeded startup trials. After those comes one proposal at a time, adapted to the completed trials.
    """
    missing = search.n_trials - search.finished()
    if missing <= 0:
        return []
    due = [Trial(t.trial, t.C, t.gamma, resumed=True) for t in search.trials.values() if t.state == "RUNNING"]
    number = max(search.trials, default=-1) + 1
    while len(due) < missing and number < n_startup:
        due.append(Trial(number, *startup_candidate(search.space, number), resumed=True))
        number += 1
    if not due:
        done = [(t.trial, t.C, t.gamma, t.mean_accuracy) for t in search.trials.values() if t.state == "COMPLETE"]
        due.append(Trial(number, *tpe_propose(done, search.space, number), resumed=True))
    return due


DUE_SCHEMA = "study_id bigint, n_folds int, trial int, C double, gamma double"


def due_in_study(study: pd.DataFrame, trials: pd.DataFrame) -> pd.DataFrame:
    """Rows of DUE_SCHEMA: what one search runs next, from its row and its trials so far."""
    due = []
    for s in study.itertuples():
        logged = {t.trial: Trial(t.trial, t.C, t.gamma, None, t.mean_accuracy, t.state) for t in trials.itertuples()}
        search = SearchState(Space(s.c_low, s.c_high, s.gamma_low, s.gamma_high, int(s.sampler_seed)), int(s.n_trials), logged)
        due += [(s.study_id, s.n_folds, t.trial, t.C, t.gamma) for t in due_trials(search)]
    return pd.DataFrame(due, columns=["study_id", "n_folds", "trial", "C", "gamma"])


def score_trials(setup: FoldSetup, trials: list[Trial], **solver) -> None:
    """Fill in the accuracies and states of trials; all their models are trained in the same solver passes."""
    for t, evals in zip(trials, cross_validate(setup, [(t.C, t.gamma) for t in trials], **solver)):
        accuracies = fold_accuracies(evals) if evals else None
        t.fold_accuracy, t.mean_accuracy, t.state = (
            (accuracies, float(sum(accuracies) / len(accuracies)), "COMPLETE") if accuracies else (None, None, "FAIL")
        )


def run_searches(setup: FoldSetup, searches: list[SearchState], n_startup: int = N_STARTUP, on_round=None, **solver) -> None:
    """Run several searches on the same folds, round by round, until each has n_trials finished trials."""
    while batch := [(search, t) for search in searches for t in due_trials(search, n_startup)]:
        score_trials(setup, [t for _, t in batch], **solver)
        for search, t in batch:
            search.trials[t.trial] = t
        if on_round is not None:
            on_round(batch)


def run_search(
    setup: FoldSetup,
    space: Space,
    n_trials: int = S.N_TRIALS,
    n_startup: int = N_STARTUP,
    history: list[Trial] | None = None,
    on_round=None,
    **solver,
) -> list[Trial]:
    """One search; returns every trial in number order."""
    st = SearchState(space, n_trials, {t.trial: t for t in (history or [])})
    run_searches(setup, [st], n_startup, on_round, **solver)
    return [st.trials[i] for i in sorted(st.trials)]


def best_of(trials: list[Trial]) -> Trial:
    """Highest mean accuracy among completed trials; the earliest trial wins a tie."""
    done = [t for t in trials if t.state == "COMPLETE" and t.mean_accuracy is not None]
    return sorted(done, key=lambda t: (-t.mean_accuracy, t.trial))[0]


def fit_single(data: DataFrame, landmarks: np.ndarray, ids: list[str], C: float, gamma: float, **solver) -> KernelSVMModel:
    """One model on every row of ``data``; fails if it does not converge."""
    model = fit_many(data, [FitTask(landmarks, gamma, C, None, ids)], **solver)[0]
    if not model.converged:
        raise RuntimeError(f"the classifier did not converge in {model.passes} passes (C={C}, gamma={gamma})")
    return model
