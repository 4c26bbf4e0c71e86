"""Binary classifiers over a labelled frame (id, label, x array, features vector).

Every classifier is an unfitted spec (family + parameters) whose ``fit`` trains on
a distributed DataFrame and returns a fitted model whose ``predict`` gives
(id, probability, prediction) with prediction = probability > 0.5. Gaussian naive Bayes
is closed-form aggregation; the others train in passes over cached blocks.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.operators import blocks as B
from tabsmith.operators import forest as FO
from tabsmith.operators import linear as LI
from tabsmith.session import ship_package

MAX_TREE_DEPTH = 30


def _out(df: DataFrame, id_col: str, prob: Column) -> DataFrame:
    p = prob.cast("double")
    return df.select(F.col(id_col), p.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


@dataclass
class Fitted:
    family: str
    params: dict
    model: object
    id_col: str = "id"
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        return PREDICTORS[self.family](self, df)

    def describe(self) -> str:
        return json.dumps({"family": self.family, "params": self.params}, sort_keys=True)


# ------------------------------------------------------------------ logistic regression


def fit_logistic(train: DataFrame, id_col: str, C: float = 1.0) -> Fitted:
    """Class-balanced L2 logistic regression; see ``linear.train_linear``."""
    blocks = B.make_blocks(train, None, dense=True)
    d = len(train.select("x").first()[0])
    beta = B.train(blocks, lambda held, configs: LI.train_linear(held, configs, d), [LI.LinearConfig("logistic", C)])[0]
    blocks.unpersist()
    return Fitted("logistic_regression", {"C": C}, {"weights": beta[:-1].tolist(), "intercept": float(beta[-1])}, id_col)


def _predict_logistic(m: Fitted, df: DataFrame) -> DataFrame:
    weights = F.array(*[F.lit(w) for w in m.model["weights"]])
    z = F.aggregate(F.zip_with("x", weights, lambda a, b: a * b), F.lit(m.model["intercept"]), lambda acc, t: acc + t)
    return _out(df, m.id_col, 1 / (1 + F.exp(-z)))


# ------------------------------------------------------------------ random forest


def forest_params(trees: int = 100, max_features: int = 10, min_samples_split: int = 10, depth: int = 10,
                  n_features: int = 200) -> dict:
    return {
        "trees": int(trees), "max_features": int(min(max_features, n_features)),
        "min_samples_split": int(min_samples_split), "depth": int(min(depth, MAX_TREE_DEPTH)),
        "depth_requested": int(depth),
    }


def fit_forest(train: DataFrame, id_col: str, seed: int = 1, **kw) -> Fitted:
    """Class-balanced forest; depth above 30 is clamped (reported as depth)."""
    d = len(train.select("x").first()[0])
    p = forest_params(n_features=d, **kw)
    cuts = B.quantile_cuts(train, d)
    blocks = B.make_blocks(train, cuts)
    config = FO.ForestConfig(p["trees"], p["max_features"], p["min_samples_split"], p["depth"], seed)
    model = B.train(blocks, lambda held, configs: FO.train_forests(held, cuts, configs, d), [config])[0]
    blocks.unpersist()
    return Fitted("random_forest", p, model, id_col)


def matrix_column(fn):
    """Column function: ``fn`` of the matrix of rows in an array column, one number for each row."""

    @F.pandas_udf(T.DoubleType())
    def apply(xs: pd.Series) -> pd.Series:
        return pd.Series(fn(np.stack(xs.to_numpy()).astype(np.float64)) if len(xs) else [], dtype=float)

    return apply


def _predict_forest(m: Fitted, df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    return _out(df, m.id_col, matrix_column(m.model.proba)("x"))


# ------------------------------------------------------------------ Gaussian naive Bayes


def fit_gaussian_nb(train: DataFrame, id_col: str) -> Fitted:
    """Class priors and per-class means and population variances, plus
    1e-9 times the largest feature variance, from one grouped aggregation."""
    d = len(train.select("x").first()[0])
    long = train.select("label", F.posexplode("x").alias("j", "v"))
    per_class = long.groupBy("label", "j").agg(F.count("v").alias("n"), F.avg("v").alias("mu"), F.var_pop("v").alias("var")).collect()
    overall = long.groupBy("j").agg(F.var_pop("v").alias("var")).collect()
    eps = 1e-9 * max((r["var"] or 0.0) for r in overall)
    counts, mu, var = {}, {}, {}
    for r in per_class:
        y = int(r["label"])
        counts[y] = r["n"]
        mu.setdefault(y, np.zeros(d))[r["j"]] = r["mu"]
        var.setdefault(y, np.zeros(d))[r["j"]] = r["var"] + eps
    total = sum(counts.values())
    model = {
        "classes": sorted(counts), "prior": {y: counts[y] / total for y in counts},
        "mu": {y: mu[y].tolist() for y in mu}, "var": {y: var[y].tolist() for y in var}, "eps": eps,
    }
    return Fitted("gaussian_nb", {}, model, id_col)


def _nb_loglik(model: dict, y: int) -> Column:
    """log prior + sum_j log N(x_j; mu_j, var_j), as one array fold (a flat expression)."""
    mu = F.array(*[F.lit(float(m)) for m in model["mu"][y]])
    inv = F.array(*[F.lit(1.0 / (2 * v)) for v in model["var"][y]])
    const = math.log(model["prior"][y]) - 0.5 * sum(math.log(2 * math.pi * v) for v in model["var"][y])
    terms = F.zip_with(F.zip_with("x", mu, lambda a, b: a - b), inv, lambda dlt, c: dlt * dlt * c)
    return F.lit(const) - F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def _predict_nb(m: Fitted, df: DataFrame) -> DataFrame:
    model = m.model
    if len(model["classes"]) == 1:
        only = model["classes"][0]
        return _out(df, m.id_col, F.lit(float(only)))
    scored = df.select(m.id_col, _nb_loglik(model, 0).alias("_l0"), _nb_loglik(model, 1).alias("_l1"))
    top = F.greatest("_l0", "_l1")
    prob = F.exp(F.col("_l1") - top) / (F.exp(F.col("_l0") - top) + F.exp(F.col("_l1") - top))
    return _out(scored, m.id_col, prob)


# ------------------------------------------------------------------ kernel SVM (random features)


@dataclass
class FourierMap:
    """Random features whose products approximate the kernel exp(-gamma ||x - y||^2)."""

    d: int
    dim: int = 300
    gamma: float = 0.001
    seed: int = 7

    def __call__(self, X: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        W, b = rng.normal(0.0, math.sqrt(2 * self.gamma), size=(self.d, self.dim)), rng.uniform(0, 2 * math.pi, size=self.dim)
        return math.sqrt(2.0 / self.dim) * np.cos(X @ W + b)


def svm_margins(model: dict, X: np.ndarray) -> np.ndarray:
    return FourierMap(**model["map"])(X) @ np.asarray(model["weights"]) + model["intercept"]


def fit_svm_rbf(train: DataFrame, id_col: str, C: float = 1.0, gamma: float = 0.001, dim: int = 300, seed: int = 7) -> Fitted:
    """RBF-kernel SVM approximated by a random Fourier feature map of dimension ``dim``
    (W ~ N(0, 2 gamma), b ~ U(0, 2 pi)) and a class-balanced linear SVM (squared hinge) on it."""
    mapping = FourierMap(len(train.select("x").first()[0]), dim, gamma, seed)
    blocks = B.make_blocks(train, None, dense=True)
    beta = B.train(blocks, lambda held, configs: LI.train_linear(held, configs, dim, mapping), [LI.LinearConfig("squared_hinge", C)])[0]
    blocks.unpersist()
    model = {"map": mapping.__dict__, "weights": beta[:-1].tolist(), "intercept": float(beta[-1])}
    return Fitted("svm_rbf", {"C": C, "gamma": gamma, "kernel": "rbf"}, model, id_col)


def _predict_svm(m: Fitted, df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    model = m.model
    out = df.select(m.id_col, matrix_column(lambda X: svm_margins(model, X))("x").alias("margin"))
    # A probability-like score for ranking metrics: the logistic of the margin.
    return out.withColumn("prediction", (F.col("margin") > 0).cast("int")).withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))


# ------------------------------------------------------------------ soft voting


def fit_soft_voting(train: DataFrame, id_col: str, C: float = 1.0, seed: int = 1, **forest_kw) -> Fitted:
    members = [fit_logistic(train, id_col, C), fit_forest(train, id_col, seed=seed, **forest_kw), fit_gaussian_nb(train, id_col)]
    params = {"C": C, **members[1].params}
    return Fitted("soft_voting", params, members, id_col)


def _predict_voting(m: Fitted, df: DataFrame) -> DataFrame:
    preds = [mem.predict(df).select(m.id_col, F.col("probability").alias(f"_p{i}")) for i, mem in enumerate(m.model)]
    joined = preds[0].join(preds[1], m.id_col).join(preds[2], m.id_col)
    return _out(joined, m.id_col, (F.col("_p0") + F.col("_p1") + F.col("_p2")) / 3)


PREDICTORS = {
    "logistic_regression": _predict_logistic,
    "random_forest": _predict_forest,
    "gaussian_nb": _predict_nb,
    "svm_rbf": _predict_svm,
    "soft_voting": _predict_voting,
}
