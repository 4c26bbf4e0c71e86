"""Linear classifiers and Gaussian naive Bayes for many settings and folds in shared passes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabsmith.operators import blocks as B


@dataclass
class LinearConfig:
    loss: str = "logistic"  # logistic | squared_hinge
    C: float = 1.0
    fold: int | None = None  # rows of this fold are left out


def _terms(loss: str, z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's loss at margin z, and its first and second derivative."""
    if loss == "logistic":
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        return np.logaddexp(0, z) - y * z, p - y, p * (1 - p)
    sign = 2 * y - 1
    short = np.maximum(0, 1 - sign * z)
    return short**2, -2 * sign * short, 2.0 * (short > 0)


def train_linear(blocks, configs: list[LinearConfig], d: int, mapping=None, max_iter: int = 50) -> list[np.ndarray]:
    """Class-balanced linear models: minimise C * sum(w * loss) + ||beta||^2 / 2, where rows weigh
    n / (2 n_y) and the intercept, which comes last, is penalised like a weight.

    Newton steps: one pass returns the loss, slope and curvature of every model that hasn't
    converged. A step that raises the loss is halved. ``mapping`` turns a block's rows into the
    ``d`` features to use."""
    def rows(blk):
        X = blk["X"] if mapping is None else mapping(blk["X"])
        return np.column_stack([X, np.ones(len(X))])

    balance, d = B.class_balance(blocks, [c.fold for c in configs]), d + 1
    beta, step = np.zeros((len(configs), d)), np.zeros((len(configs), d))
    state: list = [None] * len(configs)
    live = list(range(len(configs)))
    for _ in range(max_iter):
        trial = {i: beta[i] - step[i] for i in live}

        def fn(blk, trial=trial):
            X, out = rows(blk), []
            for i, b in trial.items():
                at = B.training_rows(blk, configs[i].fold)
                Z, y = X[at], blk["y"][at]
                w = configs[i].C * balance[i][y.astype(int)]
                loss, first, second = _terms(configs[i].loss, Z @ b, y)
                out += [[(w * loss).sum()], Z.T @ (w * first), ((Z * (w * second)[:, None]).T @ Z).ravel()]
            return np.concatenate(out)

        sums = B.tree_sum(blocks, fn).reshape(len(live), -1)
        for i, total in zip(live.copy(), sums):
            b = trial[i]
            loss = total[0] + b @ b / 2
            if state[i] is not None and loss > state[i] + 1e-9 * abs(state[i]):
                step[i] /= 2
                continue
            beta[i], state[i] = b, loss
            step[i] = np.linalg.solve(total[1 + d:].reshape(d, d) + np.eye(d), total[1:1 + d] + b)
            if np.abs(step[i]).max() < 1e-9:
                live.remove(i)
        if not live:
            break
    return list(beta)


def train_bayes(blocks, folds: list[int | None]) -> list[dict]:
    """Gaussian naive Bayes without the rows of each fold: class shares, and each class's means and
    population variances, plus 1e-9 times the largest variance of a feature over all rows."""
    def sums(blk, fn):
        out = []
        for i, fold in enumerate(folds):
            keep = B.training_rows(blk, fold)
            for c in (0, 1):
                X = blk["X"][keep & (blk["y"] == c)]
                out.append(np.append(fn(X, i, c), len(X)))
        return np.stack(out)

    total = B.tree_sum(blocks, lambda blk: sums(blk, lambda X, i, c: X.sum(axis=0))).reshape(len(folds), 2, -1)
    n = total[:, :, -1]
    mean = total[:, :, :-1] / np.maximum(n, 1)[:, :, None]
    spread = B.tree_sum(blocks, lambda blk: sums(blk, lambda X, i, c: ((X - mean[i, c])**2).sum(axis=0))).reshape(len(folds), 2, -1)[:, :, :-1]
    share = n / n.sum(axis=1, keepdims=True)
    middle = (share[:, :, None] * mean).sum(axis=1, keepdims=True)
    overall = (spread + n[:, :, None] * (mean - middle)**2).sum(axis=1) / n.sum(axis=1, keepdims=True)
    var = spread / np.maximum(n, 1)[:, :, None] + 1e-9 * np.maximum(overall.max(axis=1), 1e-300)[:, None, None]
    return [{"share": share[i], "mean": mean[i], "var": var[i]} for i in range(len(folds))]


def bayes_proba(model: dict, X: np.ndarray) -> np.ndarray:
    """Class-1 probability; a class without training rows has none."""
    with np.errstate(divide="ignore"):
        score = np.stack([np.log(model["share"][c]) - 0.5 * (np.log(2 * np.pi * model["var"][c])
                                                            + (X - model["mean"][c])**2 / model["var"][c]).sum(axis=1) for c in (0, 1)])
    return 1 / (1 + np.exp(np.clip(score[0] - score[1], -700, 700)))
