"""Learners on small frames built here, checked against brute-force numpy or by their laws."""

import math

import numpy as np
import pytest

from tabsmith.operators import blocks as B
from tabsmith.operators import boosting as BO
from tabsmith.operators import classifiers as CL
from tabsmith.operators import frames
from tabsmith.plans import families as FA


@pytest.fixture(scope="module")
def toy(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(120, 4))
    y = (X[:, 0] + 0.5 * X[:, 1] + rng.normal(scale=0.3, size=120) > 0).astype(int)
    rows = [(f"r{i:03d}", int(y[i]), *map(float, X[i])) for i in range(120)]
    df = spark.createDataFrame(rows, "id string, target int, a double, b double, c double, d double")
    return frames.labelled(df, "id", "target", ["a", "b", "c", "d"]), X, y


def test_gaussian_nb_matches_closed_form(toy):
    df, X, y = toy
    fitted = CL.fit_gaussian_nb(df, "id")
    got = {r.id: r.probability for r in fitted.predict(df).collect()}
    eps = 1e-9 * X.var(axis=0).max()
    ll = []
    for c in (0, 1):
        mu, var = X[y == c].mean(axis=0), X[y == c].var(axis=0) + eps
        ll.append(math.log((y == c).mean()) - 0.5 * np.log(2 * np.pi * var).sum() - ((X - mu) ** 2 / (2 * var)).sum(axis=1))
    want = 1 / (1 + np.exp(ll[0] - ll[1]))
    for i in range(len(y)):
        assert abs(got[f"r{i:03d}"] - want[i]) < 1e-9


@pytest.mark.parametrize("policy", ["depthwise", "leafwise", "oblivious"])
def test_booster_loss_falls_and_beats_chance(toy, policy):
    df, _, y = toy
    cuts = B.quantile_cuts(df, 4)
    blocks = B.make_blocks(df, cuts)
    cfg = BO.BoostConfig(policy=policy, rounds=8, depth=3, rate=0.3, num_leaves=6, lam=1.0, min_child_weight=0.1)
    model = BO.train_many(blocks, cuts, [cfg], 4)[0]
    assert len(model.trees) == 8 and len(model.train_loss) == 9
    assert model.train_loss[-1] < model.train_loss[0]
    acc = np.mean([(r.prediction == r.label) for r in BO.predict_boost(model, df, "id").join(df.select("id", "label"), "id").collect()])
    assert acc > 0.8


def test_lockstep_equals_single(toy):
    df, _, _ = toy
    cuts = B.quantile_cuts(df, 4)
    blocks = B.make_blocks(df, cuts)
    a = BO.BoostConfig(rounds=4, depth=2, rate=0.5)
    b = BO.BoostConfig(rounds=3, depth=3, rate=0.2, policy="oblivious")
    both = BO.train_many(blocks, cuts, [a, b], 4)
    alone = BO.train_many(blocks, cuts, [a], 4)[0]
    assert np.allclose(both[0].train_loss, alone.train_loss)


def test_save_and_reload_keep_predictions(spark, toy, tmp_path):
    df, _, _ = toy
    fitted = FA.fit("logistic_regression", {"C": 1.0}, df, "id")
    FA.save(spark, fitted, str(tmp_path / "m"))
    again = FA.load_fitted(spark, str(tmp_path / "m"), "id")
    a = {r.id: r.probability for r in fitted.predict(df).collect()}
    b = {r.id: r.probability for r in again.predict(df).collect()}
    assert a == b


def test_draws_are_distinct_and_in_space():
    space = FA.SPACES["boost_depthwise"]
    cands = FA.draw(space, 10, 1001)
    assert len({FA.params_json(c) for c in cands}) == 10
    assert all(c[k] in space[k] for c in cands for k in space)
    assert len(FA.draw({"x": [1, 2]}, 10, 1)) == 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gaussian_nb_job_matches_sql(spark, request, which):
    from conftest import assert_same
    from tabsmith.jobs import models as MJ

    data = request.getfixturevalue(which)
    assert_same(MJ.gaussian_nb(spark, data), data, MJ.GAUSSIAN_NB_SQL)
