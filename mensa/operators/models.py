"""Small regression models fitted inside grouped pandas tasks.

Cross-validated demand forecasting fits many models (venues x folds x labels)
on training sets of a few dozen rows each.  The many-models pattern suits it:
Spark groups the rows by model, and each group's model is fitted in numpy in
the group's task.  These helpers are that per-group fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def _best_split(x: np.ndarray, r: np.ndarray, min_leaf: int):
    """Best (feature, threshold, gain) for squared loss, or None when no split helps.

    All features are searched at once: one column-wise sort, cumulative sums
    of the residuals in each column's order, and the gain of every cut.
    """
    n, d = x.shape
    order = np.argsort(x, axis=0, kind="mergesort")
    xs = np.take_along_axis(x, order, axis=0)
    rs = r[order]
    total = r.sum()
    left_sum = np.cumsum(rs, axis=0)[:-1]
    left_n = np.arange(1, n, dtype=float)[:, None]
    right_n = n - left_n
    valid = (xs[1:] > xs[:-1]) & (left_n >= min_leaf) & (right_n >= min_leaf)
    if not valid.any():
        return None
    gain = left_sum**2 / left_n + (total - left_sum) ** 2 / right_n - total * total / n
    gain = np.where(valid, gain, -np.inf)
    k, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    if not gain[k, j] > 1e-12:
        return None
    return int(j), (xs[k, j] + xs[k + 1, j]) / 2.0, float(gain[k, j])


class BoostedTrees(NamedTuple):
    """A fitted model as flat arrays over the nodes of all its trees.

    A node with ``feature`` -1 is a leaf with its ``value``.  Others send a row on to node ``low`` if
    the feature is at most ``threshold``, else to ``high``.
    """

    base: float
    learning_rate: float
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """All trees are walked at once, one level a step."""
        at = np.tile(np.asarray(self.roots), (len(x), 1))
        rows = np.arange(len(x))[:, None]
        feature, threshold, low, high = (np.asarray(a) for a in (self.feature, self.threshold, self.low, self.high))
        while (inner := feature[at] >= 0).any():
            onward = np.where(x[rows, np.maximum(feature[at], 0)] <= threshold[at], low[at], high[at])
            at = np.where(inner, onward, at)
        return self.base + self.learning_rate * np.asarray(self.value)[at].sum(1)


def boosted_trees_fit(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    min_leaf: int = 1,
) -> BoostedTrees:
    """Gradient-boosted regression trees with squared loss (Friedman, 2001).

    Starts from the mean label; each tree fits the current residuals with
    exhaustive splits and is added with shrinkage ``learning_rate``.  No
    subsampling, so the fit is deterministic.
    """
    nodes: list[list] = []
    fitted = np.full(len(y), y.mean())

    def grow(rows: np.ndarray, residuals: np.ndarray, depth: int) -> int:
        here, own = len(nodes), residuals[rows]
        nodes.append([-1, 0.0, 0, 0, float(own.mean())])
        split = _best_split(x[rows], own, min_leaf) if depth > 0 and len(rows) >= 2 * min_leaf else None
        if split is None:
            fitted[rows] += learning_rate * nodes[here][4]
        else:
            feature, threshold, _ = split
            left = x[rows, feature] <= threshold
            low, high = grow(rows[left], residuals, depth - 1), grow(rows[~left], residuals, depth - 1)
            nodes[here] = [feature, threshold, low, high, 0.0]
        return here

    roots = [grow(np.arange(len(y)), y - fitted, max_depth) for _ in range(n_trees)]
    columns = [np.array(c) for c in zip(*nodes)]
    return BoostedTrees(float(y.mean()), learning_rate, *columns, np.array(roots))


def boosted_trees_fit_predict(x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, *settings, **more) -> np.ndarray:
    """Predictions for ``x_test`` of trees fitted by :func:`boosted_trees_fit`."""
    return boosted_trees_fit(x_train, y_train, *settings, **more).predict(x_test)


class KernelRegression(NamedTuple):
    """A fitted Gaussian-kernel regression as flat arrays; features are shifted by ``centre`` and divided by ``spread``.

    ``support`` holds the training rows with a ``weight`` one after another.
    """

    gamma: float
    intercept: float
    centre: np.ndarray
    spread: np.ndarray
    support: np.ndarray
    weight: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        support = np.asarray(self.support, float).reshape(-1, x.shape[1])
        return gaussian_kernel((x - self.centre) / self.spread, support, self.gamma) @ self.weight + self.intercept


def gaussian_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(sq, 0.0))


def kernel_svr_fit(
    x: np.ndarray,
    y: np.ndarray,
    c: float = 1.0,
    epsilon: float = 0.1,
    gamma: float | None = None,
    most_steps: int = 20_000,
    standardize: bool = False,
) -> KernelRegression:
    """Epsilon-insensitive support vector regression with a Gaussian (RBF) kernel.

    Solves the dual with a free intercept: the multipliers sum to zero and stay
    within ``c``, and each step moves the pair that violates optimality most.
    ``gamma`` defaults to 1 / number of features.  With ``standardize`` features
    and labels are brought to mean 0 and deviation 1 first, so that ``c``,
    ``epsilon`` and ``gamma`` mean the same whatever they are measured in.
    """
    gamma = 1.0 / x.shape[1] if gamma is None else gamma
    centre, spread, base, scale = np.zeros(x.shape[1]), np.ones(x.shape[1]), 0.0, 1.0
    if standardize:
        centre, spread = x.mean(0), x.std(0)
        spread[spread == 0] = 1.0
        base, scale = float(y.mean()), float(y.std()) or 1.0
    x, y = (x - centre) / spread, (y - base) / scale

    k = gaussian_kernel(x, x, gamma)
    beta = np.zeros(len(y))
    error = -y.astype(float)  # K @ beta - y
    for _ in range(most_steps):
        # Slopes of the objective for raising and for lowering each multiplier.
        up = np.where(beta < c, error + np.where(beta >= 0, epsilon, -epsilon), np.inf)
        down = np.where(beta > -c, -error + np.where(beta <= 0, epsilon, -epsilon), np.inf)
        i, j = int(up.argmin()), int(down.argmin())
        slope = up[i] + down[j]
        if slope > -1e-6:
            break
        # Up to the next bound or change of sign, where the slope jumps.
        room = min(-beta[i] if beta[i] < 0 else c - beta[i], beta[j] if beta[j] > 0 else c + beta[j])
        step = min(-slope / max(k[i, i] + k[j, j] - 2.0 * k[i, j], 1e-12), room)
        beta[i] += step
        beta[j] -= step
        error += step * (k[:, i] - k[:, j])
    intercept = (down.min() - up.min()) / 2.0
    kept = beta != 0
    return KernelRegression(gamma, float(base + scale * intercept), centre, spread, x[kept].ravel(), scale * beta[kept])


def kernel_svr_fit_predict(x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, *settings, **more) -> np.ndarray:
    """Predictions for ``x_test`` of a regression fitted by :func:`kernel_svr_fit`."""
    return kernel_svr_fit(x_train, y_train, *settings, **more).predict(x_test)
