"""Classifier families: how to fit each from a parameter dict, and their search spaces.

A family is fitted on a labelled frame (id, label, x, features) and yields a
``Fitted`` model with ``predict(df) -> (id, probability, prediction)``. Families
whose training is iterative over cached blocks (histogram boosters, networks) can
also train many parameter sets and folds in lockstep; see :mod:`tabsmith.plans.search`.
"""

from __future__ import annotations

import json
import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.operators import blocks as B
from tabsmith.operators import boosting as BO
from tabsmith.operators import classifiers as CL
from tabsmith.operators import forest as FO
from tabsmith.operators import linear as LI
from tabsmith.operators import nets as NN
from tabsmith.sources import files


def irange(lo: int, hi: int) -> list[int]:
    """Integer range with the upper end excluded."""
    return list(range(lo, hi))


# Search spaces of the families: lists are choices, irange(a, b) is [a, b).
SPACES = {
    "random_forest": {"trees": irange(5, 300), "max_features": irange(3, 20), "min_samples_split": irange(3, 100),
                      "depth": irange(4, 30)},
    "gradient_boosting": {"trees": irange(5, 300), "min_samples_leaf": irange(5, 30), "depth": irange(5, 10),
                          "rate": [0.05, 0.001]},
    "svm_rbf": {"C": [1.0], "gamma": [0.001], "kernel": ["rbf"]},
    "soft_voting": {"C": irange(1, 300), "trees": irange(5, 300), "max_features": irange(3, 20),
                    "min_samples_split": irange(3, 100), "depth": irange(3, 100)},
    "adaboost": {"algorithm": ["SAMME", "SAMME.R"], "rounds": irange(5, 300)},
    "mlp": {"activation": ["identity", "logistic", "tanh", "relu"],
            "layers": [(5, 2), (10, 5), (10, 20, 5), (5, 10, 10, 5)],
            "alpha": [1e-5, 1e-4, 1e-3], "solver": ["lbfgs", "sgd", "adam"]},
    "boost_depthwise": {"rate": [0.01, 0.02, 0.3, 0.5], "min_child_weight": [1, 5, 10],
                        "gamma": [0.5, 1, 1.5, 2, 5], "subsample": [0.6, 0.8, 1.0],
                        "colsample_bytree": [0.6, 0.8, 1.0], "depth": [3, 4, 5, 10]},
    "boost_depthwise_wide": {"rate": [0.01, 0.02, 0.3, 0.5], "min_child_weight": [1, 5, 10, 100],
                             "gamma": [0.5, 1, 1.5, 2, 5, 10], "subsample": [0.1, 0.6, 0.8, 1.0],
                             "colsample_bytree": [0.3, 0.6, 0.8, 1.0], "depth": [3, 4, 5, 10, 100]},
    "boost_depthwise_auc": {"rate": [0.02, 0.1], "min_child_weight": [1, 10], "gamma": [0.5], "subsample": [0.6],
                            "colsample_bytree": [0.6, 0.8], "depth": [3]},
    "boost_leafwise": {"depth": irange(3, 10), "rate": [0.02, 0.05, 0.1, 0.3], "colsample_bytree": [0.05, 0.3],
                       "num_leaves": irange(2, 16)},
    "boost_oblivious": {"depth": irange(2, 10), "bagging_temperature": [0.01, 0.1, 1, 10, 100],
                        "random_strength": irange(0, 100), "rate": [0.02, 0.05], "colsample_bylevel": [0.05, 0.3]},
}

BOOSTERS = ("boost_depthwise", "boost_oblivious", "boost_leafwise")
HISTOGRAM_FAMILIES = (*BOOSTERS, "gradient_boosting")  # trained together in shared passes
DENSE_FAMILIES = ("svm_rbf", "logistic_regression", "gaussian_nb", "soft_voting", "mlp")  # trained on values, not bins alone
FAMILY_ORDER = ("random_forest", "gradient_boosting", "svm_rbf", "soft_voting", "mlp", "adaboost")


def params_json(params: dict) -> str:
    return json.dumps({k: (list(v) if isinstance(v, tuple) else v) for k, v in params.items()}, sort_keys=True)


def grid(space: dict) -> list[dict]:
    keys = sorted(space)
    out = [{}]
    for k in keys:
        out = [{**p, k: v} for p in out for v in space[k]]
    return out


def grid_size(space: dict) -> int:
    n = 1
    for v in space.values():
        n *= len(v)
    return n


def draw(space: dict, n_iter: int, seed: int) -> list[dict]:
    """n_iter distinct candidates drawn without replacement (at most the grid size)."""
    rng = random.Random(seed)
    keys = sorted(space)
    total = grid_size(space)
    n = min(n_iter, total)
    picks = rng.sample(range(total), n)
    out = []
    for idx in picks:
        p = {}
        for k in reversed(keys):
            vals = space[k]
            p[k] = vals[idx % len(vals)]
            idx //= len(vals)
        out.append({k: p[k] for k in keys})
    return out


def boost_config(family: str, params: dict, rounds: int, seed: int = 0, fold: int | None = None) -> BO.BoostConfig:
    if family == "boost_depthwise":
        return BO.BoostConfig(policy="depthwise", rounds=rounds, rate=params.get("rate", 0.3), depth=params.get("depth", 6),
                              lam=1.0, gamma=params.get("gamma", 0.0), min_child_weight=params.get("min_child_weight", 1),
                              subsample=params.get("subsample", 1.0), colsample=params.get("colsample_bytree", 1.0),
                              seed=seed, fold=fold)
    if family == "boost_leafwise":
        return BO.BoostConfig(policy="leafwise", rounds=rounds, rate=params.get("rate", 0.1), depth=params.get("depth", 9),
                              lam=0.0, min_child_weight=1e-3, min_data_in_leaf=20, num_leaves=params.get("num_leaves", 31),
                              colsample=params.get("colsample_bytree", 1.0), seed=seed, fold=fold)
    if family == "gradient_boosting":
        return BO.BoostConfig(policy="depthwise", rounds=params.get("trees", 50), rate=params.get("rate", 0.05), depth=params.get("depth", 5),
                              lam=0.0, min_child_weight=1e-9, min_data_in_leaf=params.get("min_samples_leaf", 5),
                              from_odds=True, seed=seed, fold=fold)
    return BO.BoostConfig(policy="oblivious", rounds=params.get("iterations", rounds), rate=params.get("rate", 0.03),
                          depth=params.get("depth", 6), lam=3.0, colsample=params.get("colsample_bylevel", 1.0),
                          random_strength=params.get("random_strength", 1.0),
                          bagging_temperature=params.get("bagging_temperature", 1.0), od_wait=params.get("od_wait", 0),
                          early_stopping=bool(params.get("od_wait", 0)) and fold is not None, seed=seed, fold=fold)


def net_config(params: dict, fold: int | None = None) -> NN.NetConfig:
    return NN.NetConfig(layers=tuple(params.get("layers", (10, 5))), activation=params.get("activation", "relu"),
                        alpha=params.get("alpha", 1e-4), solver=params.get("solver", "adam"), fold=fold)


def _fitted_boost(family: str, model: BO.BoostModel, id_col: str, params: dict) -> CL.Fitted:
    used = dict(params)
    if "depth" in params:
        used["depth"] = model.cfg.used_depth()
    return CL.Fitted(family, used, model, id_col)


def fit(family: str, params: dict, train: DataFrame, id_col: str, rounds: int = 20, seed: int = 0) -> CL.Fitted:
    """Fit one family with one parameter set on all rows of ``train``."""
    p = dict(params)
    if family == "logistic_regression":
        return CL.fit_logistic(train, id_col, float(p.get("C", 1.0)))
    if family == "gaussian_nb":
        return CL.fit_gaussian_nb(train, id_col)
    if family == "random_forest":
        return CL.fit_forest(train, id_col, seed=seed + 1, trees=p.get("trees", 100), max_features=p.get("max_features", 10),
                             min_samples_split=p.get("min_samples_split", 10), depth=p.get("depth", 10))
    if family == "svm_rbf":
        return CL.fit_svm_rbf(train, id_col, C=float(p.get("C", 1.0)), gamma=float(p.get("gamma", 0.001)))
    if family == "soft_voting":
        return CL.fit_soft_voting(train, id_col, C=float(p.get("C", 1.0)), seed=seed + 1, trees=p.get("trees", 100),
                                  max_features=p.get("max_features", 10), min_samples_split=p.get("min_samples_split", 10),
                                  depth=p.get("depth", 10))
    d = len(train.select("x").first()[0])
    if family in ("adaboost", "adaboost_samme", "adaboost_samme_r"):
        algo = p.get("algorithm", "SAMME.R" if family == "adaboost_samme_r" else "SAMME")
        cuts = B.quantile_cuts(train, d)
        blocks = B.make_blocks(train, cuts)
        stumps = B.train(blocks, lambda held, rounds: [BO.train_adaboost(held, cuts, d, n, algo) for n in rounds], [int(p.get("rounds", 50))])[0]
        blocks.unpersist()
        return CL.Fitted("adaboost", {**p, "algorithm": algo}, {"stumps": stumps, "cuts": cuts, "algorithm": algo}, id_col)
    if family == "mlp":
        blocks = B.make_blocks(train, None, dense=True)
        model = B.train(blocks, lambda held, configs: NN.train_nets(held, configs, d), [net_config(p)])[0]
        blocks.unpersist()
        return CL.Fitted("mlp", p, model, id_col)
    if family in HISTOGRAM_FAMILIES:
        cuts = B.quantile_cuts(train, d)
        blocks = B.make_blocks(train, cuts)
        config = boost_config(family, p, p.get("rounds", rounds), seed)
        model = B.train(blocks, lambda held, configs: BO.train_many(held, cuts, configs, d), [config])[0]
        blocks.unpersist()
        return _fitted_boost(family, model, id_col, p)
    raise ValueError(f"unknown family {family!r}")


def fold_trainer(family: str, cuts: list, d: int, n_rows: int, rounds: int, seed: int):
    """Trainer of one model for each (params, fold), on the rows outside the fold. Each model is a
    function from a matrix of rows to their scores and hard labels."""

    def linear(blocks, wanted, loss, mapping=None, width=d):
        return LI.train_linear(blocks, [LI.LinearConfig(loss, float(p.get("C", 1.0)), fold) for p, fold in wanted], width, mapping)

    def forests(blocks, wanted):
        names = ("trees", "max_features", "min_samples_split", "depth")
        used = [CL.forest_params(n_features=d, **{k: p[k] for k in names if k in p}) for p, _ in wanted]
        return FO.train_forests(blocks, cuts, [FO.ForestConfig(**{k: u[k] for k in names}, seed=seed + 1, fold=fold)
                                               for u, (_, fold) in zip(used, wanted)], d)

    def run(blocks, wanted):
        if family == "svm_rbf":
            gammas = {p.get("gamma", 0.001) for p, _ in wanted}
            found = {}
            for gamma in gammas:
                mapping = CL.FourierMap(d, gamma=gamma)
                mine = [i for i, (p, _) in enumerate(wanted) if p.get("gamma", 0.001) == gamma]
                found |= {i: (mapping, beta) for i, beta in zip(mine, linear(blocks, [wanted[i] for i in mine], "squared_hinge", mapping, mapping.dim))}
            return [Scorer("margin", found[i]) for i in range(len(wanted))]
        if family == "logistic_regression":
            return [Scorer("logistic", beta) for beta in linear(blocks, wanted, "logistic")]
        if family == "gaussian_nb":
            return [Scorer("bayes", m) for m in LI.train_bayes(blocks, [fold for _, fold in wanted])]
        if family == "random_forest":
            return [Scorer("proba", m) for m in forests(blocks, wanted)]
        if family == "soft_voting":
            members = (linear(blocks, wanted, "logistic"), forests(blocks, wanted), LI.train_bayes(blocks, [fold for _, fold in wanted]))
            return [Scorer("vote", [Scorer("logistic", a), Scorer("proba", b), Scorer("bayes", c)]) for a, b, c in zip(*members)]
        if family == "adaboost":
            algorithms = [p.get("algorithm", "SAMME") for p, _ in wanted]
            return [Scorer("stumps", (BO.train_adaboost(blocks, cuts, d, int(p.get("rounds", 50)), a, fold), cuts, a))
                    for a, (p, fold) in zip(algorithms, wanted)]
        if family == "mlp":
            return [Scorer("proba", m) for m in NN.train_nets(blocks, [net_config(p, fold) for p, fold in wanted], d)]
        configs = [boost_config(family, p, p.get("rounds", rounds), seed, fold) for p, fold in wanted]
        return [Scorer("boost", m) for part in BO.histogram_chunks(configs, n_rows, d) for m in BO.train_many(blocks, cuts, part, d)]

    return run


@dataclass
class Scorer:
    """A fitted model as a function from a matrix of rows to their scores and hard labels."""

    kind: str
    model: object

    def __call__(self, X: np.ndarray | None, bins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``bins`` are those of ``X``, if known. Models that are made of trees need nothing else."""
        m = self.model
        if self.kind == "stumps":
            return BO.adaboost_proba(m[0], B.bin_matrix(X, m[1]) if bins is None else bins, m[2])
        if self.kind == "vote":
            score = sum(member(X, bins)[0] for member in m) / len(m)
        elif self.kind in ("margin", "logistic"):
            if self.kind == "margin":
                mapping, m = m
                X = mapping(X)
            score = 1 / (1 + np.exp(-np.clip(X @ m[:-1] + m[-1], -500, 500)))
        elif self.kind == "bayes":
            score = LI.bayes_proba(m, X)
        else:
            score = BO.probabilities(m, X, bins) if self.kind == "boost" else m.proba(X, bins) if isinstance(m, FO.ForestModel) else m.proba(X)
        return score, score > 0.5


def _predict_adaboost(m: CL.Fitted, df: DataFrame) -> DataFrame:
    return BO.predict_adaboost(m.model["stumps"], m.model["cuts"], m.model["algorithm"], df, m.id_col)


def _predict_boost(m: CL.Fitted, df: DataFrame) -> DataFrame:
    return BO.predict_boost(m.model, df, m.id_col)


def _predict_mlp(m: CL.Fitted, df: DataFrame) -> DataFrame:
    return NN.predict_net(m.model, df, m.id_col)


CL.PREDICTORS.update({"adaboost": _predict_adaboost, "mlp": _predict_mlp,
                      **{f: _predict_boost for f in HISTOGRAM_FAMILIES}})


def save(spark, fitted: CL.Fitted, path: str) -> None:
    """Save the unfitted spec (family + parameters), a description and the fitted model.

    All models are stored as JSON text.
    Rerunning overwrites the earlier save.
    """
    spec = params_json({"family": fitted.family, "params": fitted.params})
    files.write_text(spark, f"{path}/spec.json", spec)
    files.write_text(spark, f"{path}/description.txt", f"family: {fitted.family}\nparameters: {params_json(fitted.params)}\n")
    m = fitted.model
    if isinstance(m, (BO.BoostModel, NN.NetModel, FO.ForestModel)):
        files.write_text(spark, f"{path}/model.json", m.to_json())
    elif fitted.family in ("gaussian_nb", "logistic_regression", "svm_rbf"):
        files.write_text(spark, f"{path}/model.json", json.dumps(m))
    elif fitted.family == "adaboost":
        files.write_text(spark, f"{path}/model.json", json.dumps({
            "algorithm": m["algorithm"], "cuts": [c.tolist() for c in m["cuts"]],
            "stumps": [s.__dict__ for s in m["stumps"]]}))
    elif fitted.family == "soft_voting":
        for i, mem in enumerate(m):
            save(spark, mem, f"{path}/member{i}")


def load_spec(spark, path: str) -> tuple[str, dict]:
    """The saved unfitted model: family and parameters. Fails clearly when absent."""
    if not files.exists(spark, f"{path}/spec.json"):
        raise FileNotFoundError(f"no saved model at {path}")
    o = json.loads(files.read_text(spark, f"{path}/spec.json"))
    return o["family"], o["params"]


def load_fitted(spark, path: str, id_col: str) -> CL.Fitted:
    """Reload a saved fitted model for scoring."""
    family, params = load_spec(spark, path)
    text = files.read_text(spark, f"{path}/model.json") if files.exists(spark, f"{path}/model.json") else None
    if family in ("logistic_regression", "svm_rbf"):
        return CL.Fitted(family, params, json.loads(text), id_col)
    if family == "random_forest":
        return CL.Fitted(family, params, FO.ForestModel.from_json(text), id_col)
    if family in HISTOGRAM_FAMILIES:
        return CL.Fitted(family, params, BO.BoostModel.from_json(text), id_col)
    if family == "mlp":
        return CL.Fitted(family, params, NN.NetModel.from_json(text), id_col)
    if family == "gaussian_nb":
        o = json.loads(text)
        o["prior"] = {int(k): v for k, v in o["prior"].items()}
        o["mu"] = {int(k): v for k, v in o["mu"].items()}
        o["var"] = {int(k): v for k, v in o["var"].items()}
        return CL.Fitted(family, params, o, id_col)
    if family == "adaboost":
        o = json.loads(text)
        return CL.Fitted(family, params, {"algorithm": o["algorithm"], "cuts": [np.asarray(c) for c in o["cuts"]],
                                          "stumps": [BO.Stump(**s) for s in o["stumps"]]}, id_col)
    if family == "soft_voting":
        return CL.Fitted(family, params, [load_fitted(spark, f"{path}/member{i}", id_col) for i in range(3)], id_col)
    raise ValueError(f"cannot load family {family!r}")


def holdout_predictions(fitted: CL.Fitted, df: DataFrame) -> DataFrame:
    """Predictions joined to the true label: id, label, score, predicted."""
    pred = fitted.predict(df).select(fitted.id_col, F.col("probability").alias("score"), F.col("prediction").alias("predicted"))
    return pred.join(df.select(fitted.id_col, "label"), fitted.id_col)
