"""Jobs checked on small hand-worked tables."""

import datetime

import numpy as np
import pytest
from conftest import assert_same
from pyspark.ml.functions import array_to_vector

from tabsmith.jobs import entries, wide
from tabsmith.jobs.drift import compare_columns, drift_report
from tabsmith.operators import classifiers as CL
from tabsmith.plans import families as FA

AT = datetime.datetime(2026, 1, 6)


def entry_table(spark, folder, rows):
    schema = "entry_id long, model_family string, row_key string, label int, score double, predicted int, submitted_at timestamp"
    spark.createDataFrame([(e, "m", k, y, s, 1, AT) for e, k, y, s in rows], schema).write.parquet(f"{folder}/entry_predictions.parquet")
    return str(folder)


def test_best_threshold(spark, tmp_path):
    rows = [(1, "a", 1, 0.9), (1, "b", 1, 0.4), (1, "c", 0, 0.3), (1, "d", 0, 0.1), (1, "d", 0, 0.1), (2, "a", 0, 0.2), (2, "b", 0, 0.7), (3, "a", 1, None)]
    got = {r.entry_id: tuple(r)[1:] for r in entries.tune_threshold(spark, entry_table(spark, tmp_path, rows)).collect()}
    assert got == {1: (0.4, 1.0, 1.0, 1.0, pytest.approx(2 / 3)), 2: (0.7, 0.0, 0.0, 0.0, 0.0)}


def test_blend_of_rank_shares(spark, tmp_path):
    rows = [(1, "x", 0, 0.2), (1, "y", 1, 0.9), (1, "z", 1, 0.9), (2, "x", 0, 0.6), (2, "y", 1, 0.1), (3, "z", 1, None)]
    got = {r.row_key: (r.entries, r.blend) for r in entries.blend_entries(spark, entry_table(spark, tmp_path, rows)).collect()}
    assert got == {"x": (2, pytest.approx(11 / 24)), "y": (2, pytest.approx(11 / 24)), "z": (1, pytest.approx(2 / 3))}


def test_drift_of_numbers_and_texts(spark):
    nan = float("nan")
    train = spark.createDataFrame([(1, 1.0, "1", None), (2, 3.0, "3", None)], "id long, x double, t string, gone string")
    score = spark.createDataFrame([(5, 2.0, "2", "a"), (6, 2.0, "2", "b"), (7, nan, None, "b")], "id long, x double, t string, gone string")
    got = {r.column_name: tuple(r)[2:] for r in compare_columns(train, score, "d", "id").collect()}
    third = pytest.approx(1 / 3)
    assert got == {"x": (0.0, third, 1.0, 0.5), "t": (0.0, third, 1.0, 1.0), "gone": (1.0, 0.0, 1.0, None)}


def test_drift_report_covers_shared_columns(spark, sf001):
    rows = drift_report(spark, sf001).collect()
    assert {r.dataset for r in rows} == {"wide", "passenger"} and len(rows) == 200 + 10
    assert all(0 <= v <= 1 for r in rows for v in tuple(r)[2:] if v is not None)


def test_value_counts_match_sql(spark, sf001):
    assert_same(wide.value_count_features(spark, sf001), sf001, wide.VALUE_COUNT_SQL)


def test_profile_writes_its_reports(spark, sf001):
    assert wide.profile_wide_table(spark, sf001).count() == 201
    names = ["shape", "means", "deviations", "histogram", "class_balance", "correlations", "top_correlations", "describe"]
    counts = [spark.table(f"wide_profile_{n}").count() for n in names]
    assert counts == [1, 200, 200, 20, 2, 201 * 201, 30, 201]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=(300, 3)), np.full(300, 7.5)])  # the last is constant
    y = (x[:, 0] + rng.normal(size=300) > 0.8).astype(int)
    rows = [(i, int(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, label int, x array<double>").withColumn("features", array_to_vector("x")).cache(), x, y


def test_logistic_regression_is_exact(labelled):
    df, x, y = labelled
    got = {r.id: r.probability for r in CL.fit_logistic(df, "id", C=0.5).predict(df).collect()}
    X, w = np.column_stack([x, np.ones(len(x))]), 0.5 * len(y) / (2 * np.bincount(y))[y]
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        beta -= 0.5 * np.linalg.solve((X * (w * p * (1 - p))[:, None]).T @ X + np.eye(len(beta)), X.T @ (w * (p - y)) + beta)
    assert [got[i] for i in range(len(y))] == pytest.approx(list(1 / (1 + np.exp(-X @ beta))), abs=1e-6)


def test_gradient_boosting_starts_from_the_log_odds(spark):
    # Ten rows with x = 0, two of them positive; thirty with x = 1, eighteen positive.
    rows = [(i, int(i < 2 or 10 <= i < 28), [float(i >= 10)]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, label int, x array<double>")
    got = {r.id: r.probability for r in FA.fit("gradient_boosting", {"trees": 1, "depth": 1, "rate": 0.1}, df, "id").predict(df).collect()}
    # Half of all rows are positive, so the log-odds are 0 and each row's curvature is 1/4.
    margins = {0: 0.1 * (2 - 5) / (10 / 4), 10: 0.1 * (18 - 15) / (30 / 4)}
    assert {i: got[i] for i in margins} == pytest.approx({i: 1 / (1 + np.exp(-m)) for i, m in margins.items()})

    few = df.where("id < 10")  # too few rows to split: the share of positives remains
    alone = FA.fit("gradient_boosting", {"trees": 1, "depth": 1, "min_samples_leaf": 6}, few, "id").predict(few)
    assert [r.probability for r in alone.collect()] == pytest.approx([0.2] * 10)


@pytest.mark.parametrize("family, params", [
    ("random_forest", {"trees": 3, "depth": 2}), ("gradient_boosting", {"trees": 2, "depth": 2}), ("svm_rbf", {"gamma": 0.1}),
    ("soft_voting", {"trees": 3, "depth": 2, "C": 2.0}), ("mlp", {"layers": (3,)}), ("adaboost", {"rounds": 3}), ("logistic_regression", {})])
def test_saved_models_reload_and_refit_alike(spark, labelled, tmp_path, family, params):
    df = labelled[0]
    fitted = FA.fit(family, params, df, "id")
    FA.save(spark, fitted, str(tmp_path))
    again = FA.load_fitted(spark, str(tmp_path), "id")
    score = lambda m: [r.probability for r in m.predict(df).orderBy("id").collect()]
    want = score(fitted)
    assert score(again) == pytest.approx(want)
    refit = FA.fit(*FA.load_spec(spark, str(tmp_path)), df, "id")
    assert refit.params == again.params and score(refit) == pytest.approx(want)

