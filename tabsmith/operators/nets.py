"""Gradient-trained networks: many small models trained in lockstep.

Each pass over the cached dense blocks returns, for every model, the summed loss
and gradient over its training rows (a vector of model size); the driver applies
the solver step (SGD with momentum, Adam, or L-BFGS with backtracking) and
broadcasts the new weights with the next pass. A grid of candidates times folds
therefore costs one data pass per iteration, not one per model.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.operators import blocks as B
from tabsmith.session import ship_package

ACTIVATIONS = ("identity", "logistic", "tanh", "relu")
SOLVERS = ("lbfgs", "sgd", "adam")


def _act(name, z):
    if name == "identity":
        return z
    if name == "logistic":
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
    if name == "tanh":
        return np.tanh(z)
    return np.maximum(z, 0)


def _act_grad(name, a):
    if name == "identity":
        return np.ones_like(a)
    if name == "logistic":
        return a * (1 - a)
    if name == "tanh":
        return 1 - a * a
    return (a > 0).astype(a.dtype)


@dataclass
class NetConfig:
    layers: tuple = (10, 5)
    activation: str = "relu"
    alpha: float = 1e-4
    solver: str = "adam"
    iterations: int = 2000  # a limit for safety; training ends when the loss stops falling
    rate: float | None = None
    seed: int = 1
    fold: int | None = None

    def shapes(self, d: int):
        sizes = [d, *self.layers, 1]
        return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def init_weights(cfg: NetConfig, d: int) -> np.ndarray:
    rng = np.random.default_rng(cfg.seed)
    parts = []
    for fan_in, fan_out in cfg.shapes(d):
        bound = np.sqrt(6 / (fan_in + fan_out))
        parts += [rng.uniform(-bound, bound, size=(fan_in, fan_out)).ravel(), rng.uniform(-bound, bound, size=fan_out)]
    return np.concatenate(parts)


def unpack(cfg: NetConfig, d: int, w: np.ndarray):
    out, o = [], 0
    for fan_in, fan_out in cfg.shapes(d):
        W = w[o:o + fan_in * fan_out].reshape(fan_in, fan_out)
        o += fan_in * fan_out
        b = w[o:o + fan_out]
        o += fan_out
        out.append((W, b))
    return out


def forward(cfg: NetConfig, params, X):
    acts = [X]
    h = X
    for i, (W, b) in enumerate(params):
        z = h @ W + b
        h = _act(cfg.activation, z) if i < len(params) - 1 else 1 / (1 + np.exp(-np.clip(z, -35, 35)))
        acts.append(h)
    return acts


def loss_grad(cfg: NetConfig, d: int, w: np.ndarray, X: np.ndarray, y: np.ndarray):
    """Summed log loss and its gradient over the rows (penalty added on the driver)."""
    params = unpack(cfg, d, w)
    acts = forward(cfg, params, X)
    p = np.clip(acts[-1][:, 0], 1e-15, 1 - 1e-15)
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    delta = (acts[-1][:, 0] - y)[:, None]
    grads = []
    for i in range(len(params) - 1, -1, -1):
        W, _ = params[i]
        grads.append((acts[i].T @ delta, delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ W.T) * _act_grad(cfg.activation, acts[i])
    flat = []
    for gW, gb in reversed(grads):
        flat += [gW.ravel(), gb]
    return loss, np.concatenate(flat)


def _penalty_mask(cfg: NetConfig, d: int) -> np.ndarray:
    parts = []
    for fan_in, fan_out in cfg.shapes(d):
        parts += [np.ones(fan_in * fan_out), np.zeros(fan_out)]
    return np.concatenate(parts)


LEAST_GAIN = 1e-4  # a step that lowers the best loss by less counts as no progress
PATIENCE = {"sgd": 10, "adam": 10, "lbfgs": 30}  # steps without progress; lbfgs also tries step sizes


@dataclass
class _Solver:
    cfg: NetConfig
    w: np.ndarray
    t: int = 0
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    hist: list = field(default_factory=list)
    step: float = 1.0
    last: tuple | None = None
    direction: np.ndarray | None = None
    best: float = np.inf
    idle: int = 0

    def converged(self, loss: float) -> bool:
        """Whether the loss has stopped falling."""
        self.idle = 0 if loss < self.best - LEAST_GAIN else self.idle + 1
        self.best = min(self.best, loss)
        return self.idle >= PATIENCE[self.cfg.solver]

    def propose(self) -> np.ndarray:
        return self.w if self.direction is None else self.w + self.step * self.direction

    def observe(self, loss: float, grad: np.ndarray):
        cfg = self.cfg
        if cfg.solver == "lbfgs":
            cand = self.propose()
            if self.last is not None and self.direction is not None:
                f0, g0 = self.last
                if loss > f0 + 1e-4 * self.step * float(g0 @ self.direction) and self.step > 1e-8:
                    self.step *= 0.5
                    return
                s, yv = cand - self.w, grad - g0
                if float(s @ yv) > 1e-12:
                    self.hist.append((s, yv))
                    self.hist = self.hist[-10:]
            self.w, self.last, self.step = cand, (loss, grad), 1.0
            q = grad.copy()
            alphas = []
            for s, yv in reversed(self.hist):
                a = float(s @ q) / float(yv @ s)
                alphas.append(a)
                q -= a * yv
            if self.hist:
                s, yv = self.hist[-1]
                q *= float(s @ yv) / float(yv @ yv)
            else:
                q *= 1e-3 / max(1e-12, float(np.abs(q).max()))
            for (s, yv), a in zip(self.hist, reversed(alphas)):
                b = float(yv @ q) / float(yv @ s)
                q += s * (a - b)
            self.direction = -q
            return
        self.t += 1
        if cfg.solver == "sgd":
            lr = cfg.rate or 0.05
            self.m = grad if self.m is None else 0.9 * self.m + grad
            self.w = self.w - lr * self.m
        else:
            lr = cfg.rate or 0.01
            self.m = (0.1 * grad) if self.m is None else 0.9 * self.m + 0.1 * grad
            self.v = (0.001 * grad * grad) if self.v is None else 0.999 * self.v + 0.001 * grad * grad
            mh = self.m / (1 - 0.9 ** self.t)
            vh = self.v / (1 - 0.999 ** self.t)
            self.w = self.w - lr * mh / (np.sqrt(vh) + 1e-8)


@dataclass
class NetModel:
    cfg: NetConfig
    d: int
    w: np.ndarray
    loss_curve: list
    converged: bool = True  # false if training met the limit of its steps

    def proba(self, X: np.ndarray) -> np.ndarray:
        return forward(self.cfg, unpack(self.cfg, self.d, self.w), X)[-1][:, 0]

    def to_json(self) -> str:
        c = dict(self.cfg.__dict__)
        c["layers"] = list(c["layers"])
        return json.dumps({"config": c, "d": self.d, "w": self.w.tolist(), "loss_curve": self.loss_curve,
                           "converged": self.converged})

    @staticmethod
    def from_json(text: str) -> "NetModel":
        o = json.loads(text)
        c = o["config"]
        c["layers"] = tuple(c["layers"])
        return NetModel(NetConfig(**c), o["d"], np.asarray(o["w"]), o["loss_curve"], o["converged"])


def train_nets(blocks, configs: list[NetConfig], d: int) -> list[NetModel]:
    """Full-batch training of every config in shared passes, one for each step. A model whose loss
    has stopped falling drops out of the passes."""
    solvers = [_Solver(c, init_weights(c, d)) for c in configs]
    masks = [_penalty_mask(c, d) for c in configs]
    curves: list[list[float]] = [[] for _ in configs]
    live = list(range(len(configs)))
    while live:
        weights = {m: solvers[m].propose() for m in sorted(live, key=lambda m: configs[m].fold or 0)}
        ends = np.concatenate([[0], np.cumsum([len(w) + 2 for w in weights.values()])])

        def fn(blk, weights=weights, ends=ends):
            out = np.zeros(int(ends[-1]))
            fold = X = y = None
            for at, (m, w) in zip(ends, weights.items()):
                if X is None or configs[m].fold != fold:  # models of one fold follow each other and share its rows
                    fold = configs[m].fold
                    rows = B.training_rows(blk, fold)
                    X, y = (blk["X"], blk["y"]) if rows.all() else (blk["X"][rows], blk["y"][rows])
                if len(y):
                    loss, grad = loss_grad(configs[m], d, w, X, y)
                    out[at], out[at + 1], out[at + 2:at + 2 + len(w)] = loss, len(y), grad
            return out

        res = B.tree_sum(blocks, fn)
        for at, (m, w) in zip(ends, weights.items()):
            cfg, n = configs[m], max(res[at + 1], 1.0)
            loss = res[at] / n + cfg.alpha / (2 * n) * float((masks[m] * w * w).sum())
            curves[m].append(float(loss))
            done = solvers[m].converged(loss)
            solvers[m].observe(loss, res[at + 2:at + 2 + len(w)] / n + cfg.alpha / n * masks[m] * w)
            if done or len(curves[m]) >= cfg.iterations:
                live.remove(m)
    return [NetModel(c, d, s.w, curve, s.idle >= PATIENCE[c.solver]) for c, s, curve in zip(configs, solvers, curves)]


def predict_net(model: NetModel, df: DataFrame, id_col: str) -> DataFrame:
    ship_package(df.sparkSession)

    @F.pandas_udf(T.DoubleType())
    def prob(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(model.proba(np.stack(xs.to_numpy()).astype(np.float64)))

    return df.select(id_col, prob("x").alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


# ---------------------------------------------------------------- two-layer ReLU regression net


def relu_net_curve(blocks, d: int, hidden: int = 100, steps: int = 500, rate: float = 1e-6, seed: int = 0) -> list[float]:
    """relu(X W1) W2 against one-hot targets, summed squared error, full-batch gradient
    descent; returns the loss before each step's update."""
    rng = np.random.default_rng(seed)
    W1 = rng.standard_normal((d, hidden))
    W2 = rng.standard_normal((hidden, 2))
    losses = []
    for _ in range(steps):
        def fn(blk, W1=W1, W2=W2):
            X, y = blk["X"], blk["y"]
            Y = np.stack([1 - y, y], axis=1)
            Hh = np.maximum(X @ W1, 0)
            P = Hh @ W2
            E = P - Y
            gP = 2 * E
            gW2 = Hh.T @ gP
            gH = (gP @ W2.T) * (Hh > 0)
            gW1 = X.T @ gH
            return np.concatenate([[float((E * E).sum())], gW1.ravel(), gW2.ravel()])

        res = B.tree_sum(blocks, fn)
        losses.append(float(res[0]))
        W1 = W1 - rate * res[1:1 + d * hidden].reshape(d, hidden)
        W2 = W2 - rate * res[1 + d * hidden:].reshape(hidden, 2)
    return losses


def best_epoch_training(blocks, d: int, epochs: int = 8, batches: int = 4, rate: float = 0.05, step_every: int = 3,
                        decay: float = 0.5, seed: int = 3, hidden: int = 10):
    """Mini-batch epochs over hash-assigned batches with a step learning-rate schedule.

    Rows with fold 0 are the validation part. After each epoch one pass measures
    row-weighted loss and accuracy on both parts; the first epoch with the best
    validation accuracy is kept. Returns (history rows, best epoch, weights).
    """
    cfg = NetConfig(layers=(hidden,), activation="relu", alpha=0.0, solver="sgd", seed=seed)
    w = init_weights(cfg, d)
    size = len(w)
    mom = np.zeros(size)
    history, best = [], (-1.0, -1, w)
    lr = rate
    for ep in range(epochs):
        if ep and ep % step_every == 0:
            lr *= decay
        for b in range(batches):
            def fn(blk, w=w, b=b):
                u = B.uniform(blk["key"], seed, ep)
                rows = (blk["fold"] != 0) & (np.floor(u * batches).astype(int) == b)
                out = np.zeros(size + 2)
                if rows.any():
                    loss, grad = loss_grad(cfg, d, w, blk["X"][rows], blk["y"][rows])
                    out[0], out[1], out[2:] = loss, rows.sum(), grad
                return out

            res = B.tree_sum(blocks, fn)
            if res[1] > 0:
                mom = 0.9 * mom + res[2:] / res[1]
                w = w - lr * mom

        def ev(blk, w=w):
            out = np.zeros(6)
            p = forward(cfg, unpack(cfg, d, w), blk["X"])[-1][:, 0]
            y = blk["y"]
            pc = np.clip(p, 1e-15, 1 - 1e-15)
            ll = -(y * np.log(pc) + (1 - y) * np.log(1 - pc))
            hit = ((p > 0.5).astype(float) == y)
            for k, part in enumerate([blk["fold"] != 0, blk["fold"] == 0]):
                out[3 * k:3 * k + 3] = [ll[part].sum(), hit[part].sum(), part.sum()]
            return out

        r = B.tree_sum(blocks, ev)
        for k, phase in enumerate(["train", "validation"]):
            n = max(r[3 * k + 2], 1.0)
            history.append((ep, phase, float(r[3 * k] / n), float(r[3 * k + 1] / n)))
        val_acc = r[4] / max(r[5], 1.0)
        if val_acc > best[0]:
            best = (val_acc, ep, w.copy())
    return history, best[1], NetModel(cfg, d, best[2], [])
