"""A small exact kernel SVM (SMO with maximal-violating-pair selection) used as a referee."""

from __future__ import annotations

import numpy as np


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0))


def smo(x: np.ndarray, y01: np.ndarray, C: float, gamma: float, tol: float = 1e-4, max_iter: int = 200000):
    """Dual coordinate pairs until the KKT gap is below tol; returns (alpha * y, b)."""
    y = np.where(y01 > 0, 1.0, -1.0)
    K = rbf(x, x, gamma)
    n = len(y)
    alpha = np.zeros(n)
    grad = -np.ones(n)
    for _ in range(max_iter):
        yg = -y * grad
        up = ((y > 0) & (alpha < C)) | ((y < 0) & (alpha > 0))
        low = ((y > 0) & (alpha > 0)) | ((y < 0) & (alpha < C))
        i = np.where(up)[0][np.argmax(yg[up])]
        j = np.where(low)[0][np.argmin(yg[low])]
        if yg[i] - yg[j] < tol:
            break
        a = K[i, i] + K[j, j] - 2 * K[i, j]
        a = a if a > 1e-12 else 1e-12
        step = (yg[i] - yg[j]) / a
        # Clip the step so both multipliers stay in [0, C].
        step = min(step, C - alpha[i] if y[i] > 0 else alpha[i], alpha[j] if y[j] > 0 else C - alpha[j])
        alpha[i] += y[i] * step
        alpha[j] -= y[j] * step
        grad += step * (K[:, i] - K[:, j]) * y
    yg = -y * grad
    free = (alpha > 1e-8) & (alpha < C - 1e-8)
    b = float(np.mean(yg[free])) if free.any() else float((yg[up].max() + yg[low].min()) / 2)
    return alpha * y, b


def decision(coef: np.ndarray, b: float, train: np.ndarray, x: np.ndarray, gamma: float) -> np.ndarray:
    return rbf(x, train, gamma) @ coef + b
