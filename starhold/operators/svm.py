"""A soft-margin RBF-kernel support vector machine trained as Spark jobs.

Model. The kernel is approximated with the Nystroem method (Williams and Seeger, 2001): for m
landmark rows L, the kernel block K_LL = U diag(s) U' gives the feature map
z(x) = k(x, L) W with W = U diag(s)^(-1/2), dropping eigenvalues below 1e-10 of the largest.
With every training row as a landmark this reproduces the exact kernel problem. The classifier
minimises

    0.5 ||w||^2 + C * sum_i loss(y_i (z_i . w + b))

with an unregularised intercept b, no class weights and the penalty C on the summed loss. The
decision value is k(x, L) . beta + b with beta = W w, so scoring needs only the landmarks, beta,
b and gamma.

Solver. The hinge loss is replaced by its Huber smoothing with half-width h. Where the rows carry
seeded numbers, about START_ROWS of them are sent to the executors. Every model first solves its problem
on these rows alone. Then each pass over all rows gives its exact loss and gradient, and the next step
minimises the sampled rows' loss with its gradient corrected to that of all rows (Shamir, Srebro and
Zhang, 2014). So a few passes, which gather no second derivatives, reach the solution for all rows. The
steps of many models are sought at once, each in a task of its own.

What isn't solved so, and rows without such numbers, take damped Newton steps: h shrinks geometrically
towards a small floor, so early steps see a smooth problem and late ones nearly the hinge, and a pass
also gathers the Hessian at the full step.

In both cases a pass is one ``mapInArrow`` job over the stored rows: it computes, for every model being
trained, kernel blocks, margins, the losses along the current direction at several step lengths (the
line search) and gradients at four of them. The sums of the tasks are added up by a JVM-side
``Summarizer`` aggregate grouped by model, so what leaves the tasks doesn't grow with the rows. Many
models (every fold of every trial of a search round) are trained in the same passes, so the number of
Spark jobs does not grow with the number of models.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run inside Spark tasks; ship them by value so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EIGEN_FLOOR = 1e-10
H_START = 1.5
H_FLOOR = 0.1
H_SHRINK = 0.25
ARMIJO = 1e-4
# Step lengths whose objective every pass evaluates along the current direction.
STEP_GRID = (0.0, 1.0 / 64, 1.0 / 16, 1.0 / 8, 1.0 / 4, 1.0 / 2, 1.0)
# Step lengths at which every pass also gathers gradient and Hessian (indices into STEP_GRID).
PROBES = (6, 4, 2, 1)
# A guard against endless passes; fits take up to about 40. What isn't converged by then counts as failed.
DEFAULT_MAX_PASSES = 500
DEFAULT_TOL = 1e-3
# Rows, about, that give a model its starting point and its steps.
START_ROWS = 50_000
# Passes with steps from sampled rows; a model that needs more goes on with the curvature of all rows.
SAMPLED_PASSES = 12
# Rows of that sample on which a model's starting point is sought first.
FIRST_ROWS = 8_000
# Rows of a kernel block, so that it stays in a core's cache.
BLOCK_ROWS = 512
# Newton steps on a sample, at most; what isn't solved by then is still a step.
SAMPLE_STEPS = 50


def _distance_factors(x: np.ndarray, landmarks: np.ndarray, landmark_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product holds the squared distances between rows and landmarks."""
    rows = np.column_stack([x, np.einsum("ij,ij->i", x, x), np.ones(len(x))])
    return rows, np.vstack([-2.0 * landmarks.T, np.ones(len(landmarks)), landmark_norms])


def squared_distances(x: np.ndarray, landmarks: np.ndarray, landmark_norms: np.ndarray | None = None) -> np.ndarray:
    """Pairwise squared Euclidean distances, from one matrix product; rounding never makes them negative."""
    ln = landmark_norms if landmark_norms is not None else np.einsum("ij,ij->i", landmarks, landmarks)
    rows, marks = _distance_factors(x, landmarks, ln)
    d2 = rows @ marks
    return np.abs(d2, out=d2)


def nystroem_map(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """W with z(x) = k(x, L) W; eigenvalues below EIGEN_FLOOR of the largest are dropped."""
    k = np.exp(-gamma * squared_distances(landmarks, landmarks))
    s, u = np.linalg.eigh((k + k.T) / 2.0)
    keep = s > EIGEN_FLOOR * max(s.max(), 0.0)
    return u[:, keep] / np.sqrt(s[keep])


def _huber(t: np.ndarray, h: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smoothed hinge loss of margins t with half-width h: value, first and second derivative."""
    z = 1.0 - t
    u = np.clip((z + h) / (2.0 * h), 0.0, 1.0)  # place in the smoothed band
    return np.where(u < 1.0, h * u * u, z), -u, ((u > 0.0) & (u < 1.0)) / (2.0 * h)


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    """A list<double> Arrow column of equal-length rows as an (n, d) array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(n, -1) if n else values.reshape(0, 0)


def _emit(acc: dict[int, list]):
    if not acc:
        return
    keys = sorted(acc)
    sums = {k: _flat(acc[k]) for k in keys}
    offsets = np.zeros(len(keys) + 1, dtype=np.int32)
    offsets[1:] = np.cumsum([sums[k].size for k in keys])
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([sums[k] for k in keys])))],
        names=["task", "v"],
    )


def _flat(sums: list) -> np.ndarray:
    """A model's sums, the Hessian's upper triangle last."""
    vector, hessian = sums
    return vector if hessian is None else np.concatenate([vector, hessian[np.triu_indices(len(hessian))]])


def _pass_partition(batches, params):
    """One solver pass over a partition: per-model loss grid and derivatives, summed."""
    p = params.value
    acc: dict[int, list] = {}
    for rb in batches:
        if rb.num_rows:
            _add_sums(_Rows.of(rb), p["tasks"], p["landmarks"], acc)
    yield from _emit(acc)


@dataclass
class _Rows:
    """Training rows as arrays: features, labels as -1 and 1, folds and seeded numbers."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    u: np.ndarray

    @staticmethod
    def of(rb: pa.RecordBatch | pa.Table) -> "_Rows":
        y = 2.0 * rb.column("label").to_numpy().astype(np.float64) - 1.0
        return _Rows(_matrix(rb.column("features"), rb.num_rows), y, rb.column("fold").to_numpy(), rb.column("_u").to_numpy())

    def at(self, rows) -> "_Rows":
        return _Rows(self.x[rows], self.y[rows], self.fold[rows], self.u[rows])


def _add_sums(data: _Rows, tasks: list[dict], landmark_sets: dict, acc: dict[int, list]) -> None:
    """Add every model's sums over some rows to ``acc``; models with the same landmarks and rows share the distances."""
    together: dict[tuple, list[dict]] = {}
    for t in tasks:
        together.setdefault((t["landmark_set"], t["exclude_fold"], t["mode"]), []).append(t)
    for (lk, excl, mode), group in together.items():
        rows = data if excl is None else data.at((data.fold == excl) if mode == "eval" else (data.fold != excl))
        marks, norms, shift, scale = landmark_sets[lk]
        left, right = _distance_factors(rows.x if scale is None else (rows.x - shift) * scale, marks, norms)
        # A model by itself needs no distances of its own: the product gives its exponents at once.
        alone = len(group) == 1
        right *= -group[0]["gamma"] if alone else -1.0
        products, kernel = np.empty((2, BLOCK_ROWS, len(marks)))
        for i in range(0, len(rows.y), BLOCK_ROWS):
            y = rows.y[i : i + BLOCK_ROWS]
            product, k = np.matmul(left[i : i + BLOCK_ROWS], right, out=products[: len(y)]), kernel[: len(y)]
            for t in group:
                np.exp(product if alone else np.multiply(product, t["gamma"], out=k), out=k)
                if mode == "eval":
                    right_ones = ((k @ t["beta"] + t["b"]) > 0) == (y > 0)
                    vector, hessian = np.array([float(np.sum(right_ones)), float(y.size)]), None
                else:
                    vector, hessian = _fit_sums(k, y, t)
                if t["task"] not in acc:
                    acc[t["task"]] = [vector, np.zeros((k.shape[1],) * 2) if hessian is None and t.get("hessian") else hessian]
                else:
                    acc[t["task"]][0] += vector
                    if hessian is not None:
                        acc[t["task"]][1] += hessian


def _fit_sums(k: np.ndarray, y: np.ndarray, t: dict) -> tuple[np.ndarray, np.ndarray | None]:
    """Losses of the step grid, gradient sums of the probes and the Hessian (None without rows in its band)."""
    grid = np.asarray(STEP_GRID)
    probes = list(PROBES if t["has_dir"] else PROBES[:1])
    along = k @ np.column_stack([t["beta"], t["dbeta"]])
    margins = y * (along[:, 0] + t["b"]) + grid[:, None] * (y * (along[:, 1] + t["db"]))
    losses, d1, d2 = _huber(margins, t["h_loss"])
    if t["h_stat"] != t["h_loss"]:
        _, d1, d2 = _huber(margins, t["h_stat"])
    d1, d2 = d1[probes] * y, d2[probes]
    gradients = np.column_stack([d1.sum(axis=1), d2.sum(axis=1), np.full(len(probes), float(y.size)), d1 @ k])
    losses = losses.sum(axis=1)
    if not t["hessian"]:
        return np.concatenate([losses, gradients.ravel()]), None
    # The Hessian is gathered at the full step only; shorter accepted steps reuse it.
    band = d2[0] > 0
    kb, weight = k[band], d2[0][band]
    hessian = (kb * weight[:, None]).T @ kb if len(kb) else None
    return np.concatenate([losses, gradients.ravel(), weight @ kb]), hessian


def _run_pass(data: DataFrame, params: dict) -> dict[int, np.ndarray]:
    """Sums of every model over all rows. Each row is read once, whatever the number of models."""
    bc = data.sparkSession.sparkContext.broadcast(params)
    rows = data.select(
        "label", F.col("fold") if "fold" in data.columns else F.lit(-1).alias("fold"),
        F.col("_u") if "_u" in data.columns else F.lit(0.0).alias("_u"), "features",
    )
    try:
        parts = rows.mapInArrow(partial(_pass_partition, params=bc), "task int, v array<double>")
        summed = parts.groupBy("task").agg(Summarizer.sum(array_to_vector("v")).alias("s"))
        table = summed.select("task", vector_to_array("s").alias("s")).toArrow()
    finally:
        bc.destroy()
    sums = table.column("s").combine_chunks()
    return {k: sums[i].values.to_numpy() for i, k in enumerate(table.column("task").to_pylist())}


@dataclass
class FitTask:
    """One model to train: its landmark rows, gamma, C and held-out fold.

    ``shift`` and ``scale`` turn stored features x into those of the model, (x - shift) * scale;
    without them the features are used as stored.
    """

    landmarks: np.ndarray
    gamma: float
    C: float
    exclude_fold: int | None = None
    landmark_ids: list = field(default_factory=list)
    shift: np.ndarray | None = None
    scale: np.ndarray | None = None


@dataclass
class KernelSVMModel:
    """Decision value k(x, L) . beta + intercept with k the RBF kernel of width gamma."""

    landmarks: np.ndarray
    beta: np.ndarray
    intercept: float
    gamma: float
    landmark_ids: list = field(default_factory=list)
    passes: int = 0
    converged: bool = False

    def decision(self, x: np.ndarray) -> np.ndarray:
        return np.exp(-self.gamma * squared_distances(x, self.landmarks)) @ self.beta + self.intercept

    def to_json(self) -> str:
        return json.dumps({
            "landmarks": self.landmarks.tolist(), "beta": self.beta.tolist(), "intercept": self.intercept,
            "gamma": self.gamma, "landmark_ids": list(self.landmark_ids),
        })

    @staticmethod
    def from_json(text: str) -> "KernelSVMModel":
        d = json.loads(text)
        return KernelSVMModel(
            np.asarray(d["landmarks"], dtype=np.float64), np.asarray(d["beta"], dtype=np.float64),
            float(d["intercept"]), float(d["gamma"]), d.get("landmark_ids", []),
        )

    def score(self, df: DataFrame, features: str = "features", keep: list[str] | None = None) -> DataFrame:
        """Add ``decision`` (and keep the ``keep`` columns) with a broadcast copy of the model."""
        return score_rows(df, self, features, keep)


@dataclass
class _State:
    task: FitTask
    W: np.ndarray
    w: np.ndarray
    b: float = 0.0
    h: float = H_START
    h_next: float = H_START
    dw: np.ndarray | None = None
    db: float = 0.0
    gdot: float = 0.0
    damping: float = 0.0
    objective: float = 0.0
    stats: np.ndarray | None = None
    done: bool = False
    passes: int = 0


def _probe_block(s: np.ndarray, m: int, q: int, n_probes: int) -> np.ndarray:
    """Gradient statistics of the q-th probe point with the pass's Hessian block (full form)."""
    g = len(STEP_GRID)
    size = 3 + m
    grad = s[g + q * size:g + (q + 1) * size]
    first = s[g:g + size]
    hess = s[g + n_probes * size:]
    full = np.zeros((m, m))
    full[np.triu_indices(m)] = hess[m:]
    full = full + full.T - np.diag(np.diag(full))
    return np.concatenate([[grad[0], first[1], grad[2]], grad[3:], hess[:m], full.ravel()])


def _direction(st: _State) -> None:
    """Damped Newton direction at the current point from the summed pass statistics."""
    s = st.stats
    m = st.W.shape[0]
    C = st.task.C
    sum_d1y, sum_d2, n_rows = s[0], s[1], s[2]
    gk = s[3:3 + m]
    a = s[3 + m:3 + 2 * m]
    A = s[3 + 2 * m:].reshape(m, m)
    W = st.W
    r = W.shape[1]
    grad = np.concatenate([st.w + C * (W.T @ gk), [C * sum_d1y]])
    H = np.empty((r + 1, r + 1))
    H[:r, :r] = np.eye(r) + C * (W.T @ A @ W)
    H[:r, r] = H[r, :r] = C * (W.T @ a)
    H[r, r] = C * sum_d2 + 1e-10 * (1.0 + C * n_rows)
    H[np.diag_indices(r + 1)] += st.damping
    try:
        step = -np.linalg.solve(H, grad)
    except np.linalg.LinAlgError:
        step = -np.linalg.lstsq(H, grad, rcond=None)[0]
    st.dw, st.db = step[:r], float(step[r])
    st.gdot = float(grad @ step)


def _objective(st: _State, alpha: float, data_loss: float) -> float:
    w = st.w + alpha * st.dw if st.dw is not None else st.w
    return 0.5 * float(w @ w) + st.task.C * data_loss


def _landmark_sets(tasks: list[FitTask]) -> tuple[dict[int, tuple], list[int]]:
    """Distinct landmark sets with their norms and scaling, and the set of each task."""
    sets: dict[int, tuple] = {}
    seen: dict[int, int] = {}
    set_of: list[int] = []
    for t in tasks:
        key = id(t.landmarks)
        if key not in seen:
            seen[key] = len(sets)
            sets[seen[key]] = (t.landmarks, np.einsum("ij,ij->i", t.landmarks, t.landmarks), t.shift, t.scale)
        set_of.append(seen[key])
    return sets, set_of


def _training_rows(data: DataFrame, tasks: list[FitTask]) -> list[int]:
    """Rows that each model is trained on."""
    if "fold" in data.columns:
        per_fold = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    else:
        per_fold = {None: data.count()}
    total = sum(per_fold.values())
    return [total - per_fold.get(t.exclude_fold, 0) if t.exclude_fold is not None else total for t in tasks]


def _settled(st: _State, objective: float, tol: float) -> bool:
    """Whether the Newton decrement at the current point of the final problem is small: no step would gain much."""
    return st.h <= H_FLOOR * (1 + 1e-12) and st.damping <= 0.1 and -st.gdot <= 0.1 * tol * max(1.0, abs(objective))


def _spec(i: int, st: _State, landmark_set: int, h_loss: float, h_stat: float, hessian: bool = True) -> dict:
    """What a pass has to know of a model."""
    has_dir = st.dw is not None
    return {
        "task": i, "mode": "fit", "landmark_set": landmark_set, "gamma": st.task.gamma, "exclude_fold": st.task.exclude_fold,
        "beta": st.W @ st.w, "b": st.b, "dbeta": st.W @ st.dw if has_dir else np.zeros(len(st.W)), "db": st.db if has_dir else 0.0,
        "h_loss": h_loss, "h_stat": h_stat, "has_dir": has_dir, "hessian": hessian,
    }


def _newton(states: list[_State], set_of: list[int], run_pass, max_passes: int, tol: float) -> None:
    """Take Newton steps for all models together; ``run_pass`` gives the sums over their rows for a list of models.

    A pass evaluates each model at its probe point (the full damped Newton step): if the step
    decreases the objective enough it is taken; otherwise the longest sufficient step of the grid is
    taken, or, when none is, the damping grows and a shorter direction is tried from the same statistics.
    """
    for _ in range(max_passes):
        active = [i for i, st in enumerate(states) if not st.done]
        if not active:
            break
        specs = [_spec(i, states[i], set_of[i], states[i].h, states[i].h_next if states[i].dw is not None else states[i].h) for i in active]
        stats = run_pass(specs)
        for i in active:
            st = states[i]
            st.passes += 1
            s = stats.get(i)
            if s is None:
                raise ValueError("a model has no training rows")
            m = st.W.shape[0]
            losses = s[: len(STEP_GRID)]
            if st.dw is None:
                st.stats = _probe_block(s, m, 0, 1)
                _direction(st)
                st.done = _settled(st, 0.5 * float(st.w @ st.w) + st.task.C * losses[0], tol)
                continue
            j = [_objective(st, a, losses[k]) for k, a in enumerate(STEP_GRID)]
            j0 = j[0]
            good = [k for k in range(1, len(STEP_GRID)) if j[k] <= j0 + ARMIJO * STEP_GRID[k] * st.gdot]
            probe = next((q for q, k in enumerate(PROBES) if k in good), None)
            if probe is not None:
                alpha = STEP_GRID[PROBES[probe]]
                decrement = -st.gdot * alpha
                st.w = st.w + alpha * st.dw
                st.b += alpha * st.db
                st.h = st.h_next
                st.stats = _probe_block(s, m, probe, len(PROBES))
                st.damping = st.damping / 10.0 if probe == 0 else max(st.damping * 4.0 ** probe, 1e-2)
                if st.h <= H_FLOOR * (1 + 1e-12) and probe == 0 and decrement <= tol * max(1.0, abs(j[PROBES[0]])):
                    st.done = True
                    st.dw = None
                    continue
                _direction(st)
                st.done = _settled(st, j[PROBES[probe]], tol)
                st.h_next = max(H_FLOOR, st.h * H_SHRINK)
            elif good:
                alpha = STEP_GRID[max(good)]
                st.w = st.w + alpha * st.dw
                st.b += alpha * st.db
                st.dw = None
                st.h_next = st.h
                st.damping = max(st.damping * 10.0, 1.0)
            elif -st.gdot <= 1e-12 * max(1.0, abs(j0)):
                st.done = True
                st.dw = None
            else:
                st.damping = max(st.damping * 10.0, 1.0)
                st.h_next = st.h
                _direction(st)


def _sampled_minimum(z: np.ndarray, y: np.ndarray, C: float, start: np.ndarray, tol: float, h: float = H_FLOOR,
                     gradient: np.ndarray | None = None, damping: float = 0.0) -> np.ndarray:
    """Weights and intercept (last) that minimise the loss of sampled rows, found by Newton steps from ``start``.

    ``z`` holds the rows' features, then a 1. A ``gradient`` over all rows at ``start`` takes the place of
    the sample's own one there, and ``damping`` holds the decision values near those at ``start``.
    """
    v, along, ridge = start.copy(), z @ start, np.append(np.ones(len(start) - 1), 0.0)
    tilt = np.zeros(len(v))
    near = damping * C * (z.T @ z) if damping else np.zeros((len(v),) * 2)

    def objective(v: np.ndarray, along: np.ndarray) -> float:
        moved = v - start
        return C * _huber(y * along, h)[0].sum() + 0.5 * (ridge * v) @ v + tilt @ moved + 0.5 * moved @ near @ moved

    enough = 0.01 * tol * max(1.0, objective(v, along))
    for i in range(SAMPLE_STEPS):
        _, d1, d2 = _huber(y * along, h)
        slope = C * ((d1 * y) @ z) + ridge * v
        if i == 0 and gradient is not None:
            tilt = gradient - slope
        slope = slope + tilt + near @ (v - start)
        band = z[d2 > 0]
        hessian = C / (2.0 * h) * (band.T @ band) + np.diag(ridge) + near
        hessian[np.diag_indices(len(v))] += 1e-9 * np.trace(hessian) / len(v)
        step = -np.linalg.solve(hessian, slope)
        gain, before, length, change = -float(slope @ step), objective(v, along), 1.0, z @ step
        while length > 1e-6 and objective(v + length * step, along + length * change) > before - ARMIJO * length * gain:
            length /= 2.0
        v, along = v + length * step, along + length * change
        if gain <= enough:
            break
    return v


def _sampled_step(rows: _Rows, model: dict, landmark_set: tuple, at: dict, tol: float) -> np.ndarray:
    """Where a model goes next from its place ``at``; without a gradient there, the solution on the sampled rows."""
    if model["exclude_fold"] is not None:
        rows = rows.at(rows.fold != model["exclude_fold"])
    marks, norms, shift, scale = landmark_set
    z = np.ones((len(rows.y), model["W"].shape[1] + 1))
    for i in range(0, len(z), BLOCK_ROWS):
        x = rows.x[i : i + BLOCK_ROWS]
        x = x if scale is None else (x - shift) * scale
        z[i : i + BLOCK_ROWS, :-1] = np.exp(-model["gamma"] * squared_distances(x, marks, norms)) @ model["W"]
    penalty = model["C"] * model["rows"]
    if at["gradient"] is not None:
        return _sampled_minimum(z, rows.y, penalty / max(len(z), 1), at["v"], tol, gradient=at["gradient"], damping=at["damping"])
    v, first = at["v"], min(len(z), FIRST_ROWS)
    for h in (H_START, H_START * H_SHRINK, H_FLOOR):
        v = _sampled_minimum(z[:first], rows.y[:first], penalty / max(first, 1), v, tol, h)
    return _sampled_minimum(z, rows.y, penalty / max(len(z), 1), v, tol)


class _Sample:
    """The rows with the smallest seeded numbers, at the executors, and the models that take their steps from them."""

    def __init__(self, data: DataFrame, states: list[_State], sets: dict, set_of: list[int], sizes: list[int], share: float, tol: float) -> None:
        fold = F.col("fold") if "fold" in data.columns else F.lit(-1).alias("fold")
        rows = _Rows.of(data.where(F.col("_u") < share).select("label", fold, "_u", "features").toArrow())
        rows = rows.at(np.lexsort((*rows.x.T, rows.y, rows.u)))
        models = [
            {"W": st.W, "gamma": st.task.gamma, "C": st.task.C, "exclude_fold": st.task.exclude_fold, "rows": n, "landmark_set": k}
            for st, n, k in zip(states, sizes, set_of)
        ]
        self.spark, self.tol = data.sparkSession, tol
        # Plain arrays only: executors need not have this module to read them.
        self.shared = self.spark.sparkContext.broadcast(((rows.x, rows.y, rows.fold, rows.u), models, sets))

    def steps(self, places: dict[int, dict]) -> dict[int, np.ndarray]:
        """The next place of each of some models, every one sought in a task of its own."""
        shared, tol, numbers = self.shared, self.tol, sorted(places)

        def solve(batches):
            arrays, models, sets = shared.value
            for rb in batches:
                for i in (numbers[k] for k in rb.column("id").to_pylist()):
                    v = _sampled_step(_Rows(*arrays), models[i], sets[models[i]["landmark_set"]], places[i], tol)
                    yield pa.RecordBatch.from_pylist([{"model": i, "v": v.tolist()}])

        found = self.spark.range(0, len(numbers), 1, len(numbers)).mapInArrow(solve, "model long, v array<double>").collect()
        return {r["model"]: np.array(r["v"]) for r in found}


def _descend(states: list[_State], set_of: list[int], sample: _Sample, run_pass, max_passes: int, tol: float) -> None:
    """Train all models together with steps that solve their problem on sampled rows, corrected by the gradient over all rows.

    A pass gives the loss over all rows at several lengths of the last step, and the gradient at four of
    them. The longest step that lowers the loss enough is taken. After a shorter one, the next is damped.
    """
    for i, v in sample.steps({i: {"v": np.zeros(st.W.shape[1] + 1), "gradient": None} for i, st in enumerate(states)}).items():
        states[i].w, states[i].b, states[i].h = v[:-1], float(v[-1]), H_FLOOR
    for _ in range(max_passes):
        active = [i for i, st in enumerate(states) if not st.done]
        if not active:
            break
        stats = run_pass([_spec(i, states[i], set_of[i], H_FLOOR, H_FLOOR, hessian=False) for i in active])
        for i in active:
            st = states[i]
            st.passes += 1
            if i not in stats:
                raise ValueError("a model has no training rows")
            _take_step(st, stats[i], tol)
        waiting = {i: states[i] for i in active if not states[i].done and states[i].stats is not None}
        if not waiting:
            continue
        places = {i: {"v": np.append(st.w, st.b), "gradient": st.stats, "damping": st.damping} for i, st in waiting.items()}
        for i, v in sample.steps(places).items():
            st = states[i]
            st.dw, st.db = v[:-1] - st.w, float(v[-1]) - st.b
            st.gdot = float(st.stats[:-1] @ st.dw + st.stats[-1] * st.db)
            st.done = _settled(st, st.objective, tol)
    for st in states:
        st.dw, st.stats, st.damping, st.h_next = None, None, 0.0, st.h


def _take_step(st: _State, s: np.ndarray, tol: float) -> None:
    """Move a model along its last step, as far as the sums over all rows allow; ``stats`` is then the gradient there, if known."""
    probe, length = 0, 0.0
    if st.dw is not None:
        values = [_objective(st, a, s[k]) for k, a in enumerate(STEP_GRID)]
        good = [k for k in range(1, len(STEP_GRID)) if values[k] <= values[0] + ARMIJO * STEP_GRID[k] * st.gdot]
        if not good:
            st.done = -st.gdot <= 1e-12 * max(1.0, abs(values[0]))
            st.damping = max(st.damping * 10.0, 0.01)
            return
        probe = next((q for q, k in enumerate(PROBES) if k in good), None)
        length = STEP_GRID[max(good) if probe is None else PROBES[probe]]
        st.w, st.b = st.w + length * st.dw, st.b + length * st.db
        st.done = probe == 0 and st.damping <= 0.1 and -st.gdot <= tol * max(1.0, abs(values[-1]))
        st.damping = st.damping / 10.0 if probe == 0 else max(st.damping * 4.0, 0.001)
    st.dw, st.stats = None, None
    if probe is not None:
        m = st.W.shape[0]
        sums = s[len(STEP_GRID) + probe * (3 + m):][: 3 + m]
        st.stats = np.append(st.w + st.task.C * (st.W.T @ sums[3:]), st.task.C * sums[0])
        st.objective = 0.5 * float(st.w @ st.w) + st.task.C * float(s[STEP_GRID.index(length)])


def fit_many(
    data: DataFrame,
    tasks: list[FitTask],
    max_passes: int = DEFAULT_MAX_PASSES,
    tol: float = DEFAULT_TOL,
    start_rows: int = START_ROWS,
) -> list[KernelSVMModel]:
    """Train every task in shared passes over ``data`` (columns label, optional fold and _u, features).

    ``data`` should be cached or checkpointed; each pass is one Spark job. Rows with seeded numbers
    ``_u`` give the models a starting point near the solution.
    """
    sets, set_of = _landmark_sets(tasks)
    sizes = _training_rows(data, tasks) if "_u" in data.columns else []
    states = []
    for t in tasks:
        W = nystroem_map(t.landmarks, t.gamma)
        states.append(_State(task=t, W=W, w=np.zeros(W.shape[1])))

    def run_pass(specs: list[dict]) -> dict[int, np.ndarray]:
        used = {s["landmark_set"] for s in specs}
        return _run_pass(data, {"tasks": specs, "landmarks": {k: v for k, v in sets.items() if k in used}})

    if sizes:
        sample = _Sample(data, states, sets, set_of, sizes, start_rows / max(*sizes, 1), tol)
        try:
            _descend(states, set_of, sample, run_pass, min(SAMPLED_PASSES, max_passes), tol)
        finally:
            sample.shared.destroy()
    _newton(states, set_of, run_pass, max_passes, tol)
    models = []
    for st in states:
        models.append(KernelSVMModel(
            landmarks=st.task.landmarks, beta=st.W @ st.w, intercept=float(st.b), gamma=st.task.gamma,
            landmark_ids=list(st.task.landmark_ids), passes=st.passes, converged=st.done,
        ))
    return models


def evaluate_many(data: DataFrame, tasks: list[FitTask], models: list[KernelSVMModel]) -> list[tuple[int, int]]:
    """(correct, rows) of each model on its held-out fold (or on every row), in one pass."""
    sets, set_of = _landmark_sets(tasks)
    specs = [
        {"task": i, "mode": "eval", "landmark_set": set_of[i], "gamma": t.gamma, "exclude_fold": t.exclude_fold,
         "beta": mdl.beta, "b": mdl.intercept}
        for i, (t, mdl) in enumerate(zip(tasks, models))
    ]
    stats = _run_pass(data, {"tasks": specs, "landmarks": sets})
    return [(int(round(stats[i][0])), int(round(stats[i][1]))) if i in stats else (0, 0) for i in range(len(tasks))]


def _score_partition(batches, model, features: str, keep: list[str]):
    mdl = model.value
    norms = np.einsum("ij,ij->i", mdl["landmarks"], mdl["landmarks"])
    for rb in batches:
        n = rb.num_rows
        if n == 0:
            continue
        x = _matrix(rb.column(features), n)
        dec = np.exp(-mdl["gamma"] * squared_distances(x, mdl["landmarks"], norms)) @ mdl["beta"] + mdl["intercept"]
        cols = [rb.column(c) for c in keep] + [pa.array(dec, pa.float64())]
        yield pa.RecordBatch.from_arrays(cols, names=list(keep) + ["decision"])


def score_rows(df: DataFrame, model: KernelSVMModel, features: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Decision value of every row; a map-only job, each row scored on its own."""
    keep = list(keep if keep is not None else [c for c in df.columns if c != features])
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast({
        "landmarks": model.landmarks, "beta": model.beta, "intercept": model.intercept, "gamma": model.gamma,
    })
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    schema = (schema + ", " if schema else "") + "decision double"
    return df.select(*keep, features).mapInArrow(
        partial(_score_partition, model=bc, features=features, keep=keep), schema
    )


def model_frame(spark: SparkSession, model: KernelSVMModel) -> DataFrame:
    """The kernel expansion: one row per landmark with a non-zero coefficient."""
    rows = [
        (str(pid), float(c), float(model.intercept), float(model.gamma))
        for pid, c in zip(model.landmark_ids, model.beta) if c != 0.0
    ]
    return spark.createDataFrame(rows, "PassengerId string, coefficient double, intercept double, gamma double")

