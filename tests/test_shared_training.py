"""Classifiers that train in shared passes: the same models however the rows are split, and
results worked out by plain numpy."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from tabsmith.operators import blocks as B
from tabsmith.operators import boosting as BO
from tabsmith.operators import forest as FO
from tabsmith.operators import frames
from tabsmith.operators import linear as LI
from tabsmith.operators import nets as NN
from tabsmith.plans import families as FA
from tabsmith.plans import search as SE


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(150, 5)).round(3)
    y = (X[:, 0] - X[:, 2] + rng.normal(scale=0.5, size=150) > 0.4).astype(int)
    rows = [(f"r{i:03d}", int(y[i]), *map(float, X[i])) for i in range(150)]
    df = frames.labelled(spark.createDataFrame(rows, "id string, target int, a double, b double, c double, d double, e double"), "id", "target", list("abcde"))
    return df.selectExpr("*", "int(substring(id, 2)) % 3 fold").cache(), X, y


@pytest.mark.parametrize("family, params", [
    ("random_forest", {"trees": 4, "max_features": 3, "min_samples_split": 7, "depth": 5}), ("svm_rbf", {"gamma": 0.05}),
    ("soft_voting", {"C": 2, "trees": 3, "max_features": 2, "min_samples_split": 5, "depth": 4}), ("mlp", {"layers": (4, 2), "solver": "lbfgs"}),
    ("adaboost", {"rounds": 5, "algorithm": "SAMME.R"}), ("boost_leafwise", {"num_leaves": 5, "depth": 4}),
    ("boost_depthwise", {"depth": 3, "subsample": 0.8}), ("boost_oblivious", {"depth": 3}), ("gaussian_nb", {}), ("logistic_regression", {"C": 3}),
])
def test_models_do_not_depend_on_the_number_of_blocks(table, monkeypatch, family, params):
    df, X, y = table
    cuts, scores = B.quantile_cuts(df, 5), []
    for cells in (B.MIN_BLOCK_CELLS, 200):
        monkeypatch.setattr(B, "MIN_BLOCK_CELLS", cells)
        blocks = B.make_blocks(df, cuts, fold_col="fold", dense=True)
        models = B.train(blocks, FA.fold_trainer(family, cuts, 5, 150, 6, 0), [(params, 0), (params, 1)])
        scores.append([m(X)[0] for m in models])
        assert (blocks.getNumPartitions() > 1) == (cells == 200)
    assert np.allclose(*scores, atol=1e-3 if family == "mlp" else 1e-6)
    assert np.mean((scores[0][0] > 0.5) == y) > 0.7 and not np.allclose(scores[0][0], scores[0][1])


def test_forest_splits_no_node_with_fewer_rows(table):
    df, X, y = table
    cuts = B.quantile_cuts(df, 5)
    blocks = B.HeldBlocks(B.make_blocks(df, cuts).collect())
    key = np.concatenate([b["key"] for b in blocks])
    bins = np.concatenate([b["bins"] for b in blocks])
    for least in (3, 40):
        model = FO.train_forests(blocks, cuts, [FO.ForestConfig(6, 3, least, 8, seed=4)], 5)[0]
        sizes = []
        for number, tree in enumerate(model.trees):
            drawn = np.searchsorted(FO._POISSON, B.uniform(key, 4, number)) > 0
            reached = {0: np.flatnonzero(drawn)}
            for node in range(len(tree.feat)):
                if tree.feat[node] >= 0:
                    rows = reached[node]
                    left = bins[rows, tree.feat[node]] <= tree.thr[node]
                    reached[tree.left[node]], reached[tree.right[node]] = rows[left], rows[~left]
                    sizes.append(len(rows))
        assert least <= min(sizes) < least + 25


def test_forest_tries_further_features_when_the_first_cannot_split():
    y = np.array([0.0, 1.0] * 30)
    bins = np.zeros((60, 8), np.uint8)
    bins[:, 5] = y
    block = {"y": y, "bins": bins, "key": np.arange(60) * 7919, "fold": np.full(60, -1)}
    model = FO.train_forests(B.HeldBlocks([block]), [np.array([0.5])] * 8, [FO.ForestConfig(5, 1, 2, 3)], 8)[0]
    assert all(t.feat[0] == 5 for t in model.trees)
    assert np.allclose(model.proba(np.eye(8)[[5, 0]]), [1, 0])


def test_linear_models_reach_the_smallest_loss(table):
    _, X, y = table
    block = {"y": y.astype(float), "X": X, "fold": np.arange(150) % 3}
    Z, keep = np.column_stack([X, np.ones(150)]), block["fold"] != 1
    weight = np.where(y == 1, keep.sum() / (2 * y[keep].sum()), keep.sum() / (2 * (1 - y[keep]).sum()))
    for loss in ("logistic", "squared_hinge"):
        beta = LI.train_linear(B.HeldBlocks([block]), [LI.LinearConfig(loss, 0.7, 1)], 5)[0]

        def cost(b):
            z, sign = Z @ b, 2 * y - 1
            each = np.logaddexp(0, -sign * z) if loss == "logistic" else np.maximum(0, 1 - sign * z)**2
            return 0.7 * (weight * each)[keep].sum() + b @ b / 2

        rng = np.random.default_rng(1)
        assert all(cost(beta) <= cost(beta + rng.normal(scale=s, size=6)) for s in (1e-4, 1e-2, 1) for _ in range(50))


def test_booster_grows_the_split_with_the_largest_gain():
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 4, (40, 3)).astype(np.uint8), rng.integers(0, 2, 40).astype(float)
    block = {"y": y, "bins": bins, "key": np.arange(40), "fold": np.full(40, -1)}
    cuts = [np.array([0.5, 1.5, 2.5])] * 3
    tree = BO.train_many(B.HeldBlocks([block]), cuts, [BO.BoostConfig(rounds=1, depth=1, min_child_weight=0)], 3)[0].trees[0]
    g = 0.5 - y

    def gain(f, t):
        left = bins[:, f] <= t
        return sum(g[s].sum()**2 / (len(g[s]) / 4 + 1) for s in (left, ~left)) / 2 - g.sum()**2 / 22

    best = max((gain(f, t), f, t) for f in range(3) for t in range(3))
    assert best[1:] == (tree.feat[0], tree.thr[0]) and tree.gain[0] == pytest.approx(best[0])
    left = bins[:, tree.feat[0]] <= tree.thr[0]
    assert tree.value[1:] == pytest.approx([-0.3 * g[s].sum() / (s.sum() / 4 + 1) for s in (left, ~left)])


def test_search_scores_match_each_fold_by_hand(table):
    df, X, y = table
    report, best = SE.cv_report("logistic_regression", [{"C": 0.01}, {"C": 5.0}], df, "id", 3, "accuracy")
    fold = np.arange(150) % 3
    for row in report.collect():
        C = {0: 0.01, 1: 5.0}[row.cand]
        want = []
        for f in range(3):
            block = {"y": y.astype(float), "X": X, "fold": fold}
            beta = LI.train_linear(B.HeldBlocks([block]), [LI.LinearConfig("logistic", C, f)], 5)[0]
            want.append(np.mean((X[fold == f] @ beta[:-1] + beta[-1] > 0) == y[fold == f]))
        assert row.fold_scores == pytest.approx(want) and row.mean_score == pytest.approx(np.mean(want))


def test_rows_are_dealt_out_only_for_few_models(table, monkeypatch):
    df, _, _ = table
    monkeypatch.setattr(B, "MIN_BLOCK_CELLS", 200)
    cuts, cores = B.quantile_cuts(df, 5), df.sparkSession.sparkContext.defaultParallelism
    assert B.make_blocks(df, cuts).getNumPartitions() == min(cores, 3)
    assert B.make_blocks(df, cuts, models=cores).getNumPartitions() == 1


@pytest.mark.parametrize("family, params", [("random_forest", {"trees": 40, "max_features": 3}), ("boost_depthwise", {"depth": 3}), ("boost_oblivious", {"depth": 3})])
def test_histograms_do_not_reach_the_driver(table, monkeypatch, family, params):
    df, _, _ = table
    cuts, sizes, collect = B.quantile_cuts(df, 5), [], RDD.collect
    monkeypatch.setattr(B, "MIN_BLOCK_CELLS", 200)
    blocks = B.make_blocks(df, cuts, fold_col="fold")

    def measured(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    FA.fold_trainer(family, cuts, 5, 150, 2, 0)(blocks, [(params, f) for f in range(3)] * 3)
    assert len(sizes) > 3 and max(sizes) < (300_000 if family == "random_forest" else 30_000)


def test_models_of_a_search_stay_off_the_driver(table, monkeypatch):
    df, _, _ = table
    collected, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        collected.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    candidates = [{"trees": n, "max_features": 3, "min_samples_split": 5, "depth": 6} for n in (20, 30)]

    def predictions():
        rows = SE.fold_predictions("random_forest", candidates, df, "id", 3).collect()
        return sorted((r.cand, r.fold, r.label, round(r.score, 6), r.predicted) for r in rows)

    alone = predictions()
    assert len(alone) == 300 and sum(collected) < 10_000
    monkeypatch.setattr(B, "TARGET_BLOCK_BYTES", 300)  # several blocks, whose models share the passes
    assert predictions() == alone


def test_networks_of_one_fold_share_its_rows():
    class Features(np.ndarray):
        taken = 0

        def __getitem__(self, rows):
            Features.taken += 1
            return np.asarray(self)[rows]

    rng = np.random.default_rng(3)
    block = {"X": rng.normal(size=(60, 4)).view(Features), "y": rng.integers(0, 2, 60).astype(float), "fold": np.arange(60) % 2}
    configs = [NN.NetConfig(layers=(3,), seed=s, fold=f, iterations=1) for s in range(5) for f in range(2)]
    NN.train_nets(B.HeldBlocks([block]), configs, 4)
    assert Features.taken == 2


def test_many_models_on_a_table_of_several_blocks_use_all_cores(spark, monkeypatch):
    monkeypatch.setattr(B, "TARGET_BLOCK_BYTES", 3000)
    monkeypatch.setattr(B, "MIN_BLOCK_CELLS", 10)
    rows = spark.range(1000).selectExpr("id", "id % 2 AS label", "array(double(id), 1d, 2d, 3d, 4d) AS x")
    cuts = B.quantile_cuts(rows, 5)
    blocks = B.make_blocks(rows, cuts, models=1000)
    assert blocks.getNumPartitions() >= spark.sparkContext.defaultParallelism
    blocks.unpersist()


@pytest.mark.parametrize("policy", ["depthwise", "leafwise", "oblivious"])
def test_of_two_children_only_the_smaller_is_summed(monkeypatch, policy):
    rng, n = np.random.default_rng(3), 12000
    X = rng.normal(size=(n, 5))
    y = (X[:, 0] * X[:, 1] + X[:, 2] + rng.normal(size=n) > 0.5).astype(float)
    cuts = [np.quantile(x, np.arange(1, 32) / 32) for x in X.T]
    parts = [slice(0, 7000), slice(7000, n)]
    blocks = B.HeldBlocks({"y": y[p], "key": np.arange(n)[p], "fold": np.zeros(n, int)[p], "bins": B.bin_matrix(X[p], cuts)} for p in parts)
    summed, whole = [], B.histograms
    monkeypatch.setattr(B, "histograms", lambda bins, rows, *rest: summed.append(len(rows)) or whole(bins, rows, *rest))
    config = BO.BoostConfig(policy=policy, rounds=1, depth=4, num_leaves=6)
    tree = BO.train_many(blocks, cuts, [config], 5)[0].trees[0]
    assert summed[0] == n and len(summed) > 3
    assert sum(summed[1:]) <= n * (len(summed) - 1) / 2
    monkeypatch.setattr(BO, "MIN_REUSE_ROWS", n + 1)
    every = BO.train_many(blocks, cuts, [config], 5)[0].trees[0]
    assert (tree.feat, tree.thr) == (every.feat, every.thr) and np.allclose(tree.value, every.value)


def test_columns_counted_in_pairs_have_the_same_histograms():
    rng = np.random.default_rng(4)
    bins, rows, w = rng.integers(0, 32, (9000, 3)).astype(np.uint8), np.arange(1, 9000, 2), rng.random(4500)
    slot = rng.integers(0, 2, 4500)
    got = B.histograms(bins, rows, slot, np.array([2, 0, 1]), 2, (w, None))
    for s in range(2):
        for j, column in enumerate((2, 0, 1)):
            mine = slot == s
            assert np.allclose(got[0, s, j], np.bincount(bins[rows[mine], column], w[mine], 32))
            assert np.array_equal(got[1, s, j], np.bincount(bins[rows[mine], column], minlength=32))
