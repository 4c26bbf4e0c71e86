"""Classifier jobs on the wide tables: fit on distinct training rows, score the scoring table.

Features are var_0 .. var_199 with nulls as 0 and the label is ``target``; one row
per distinct ``ID_code``. Training never collects rows: every fit is a distributed
Spark ML job or a pass over cached blocks returning model-sized sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.jobs.wide import FEATURES
from tabsmith.operators import blocks as B
from tabsmith.operators import boosting as BO
from tabsmith.operators import frames
from tabsmith.operators import metrics as M
from tabsmith.operators import nets as NN
from tabsmith.operators import splits as S
from tabsmith.plans import families as FA
from tabsmith.session import workspace
from tabsmith.sources.tables import read_distinct

ID = "ID_code"

# Parameter choices of the single-fit jobs, inside each family's search space.
DEFAULTS = {
    "random_forest": {"trees": 50, "max_features": 14, "min_samples_split": 10, "depth": 10},
    "gradient_boosting": {"trees": 30, "min_samples_leaf": 5, "depth": 5, "rate": 0.05},
    "svm_rbf": {"C": 1.0, "gamma": 0.001, "kernel": "rbf"},
    "logistic_regression": {"C": 1.0},
    "gaussian_nb": {},
    "soft_voting": {"C": 1.0, "trees": 50, "max_features": 14, "min_samples_split": 10, "depth": 10},
    "adaboost_samme": {"algorithm": "SAMME", "rounds": 50},
    "adaboost_samme_r": {"algorithm": "SAMME.R", "rounds": 50},
    "mlp": {"activation": "relu", "layers": (10, 5), "alpha": 1e-4, "solver": "adam"},
    "boost_depthwise": {"rate": 0.3, "min_child_weight": 1, "gamma": 0.5, "subsample": 0.8, "colsample_bytree": 0.8,
                        "depth": 4, "rounds": 30},
    "boost_leafwise": {"depth": 6, "rate": 0.1, "colsample_bytree": 0.3, "num_leaves": 15, "rounds": 30},
}
# Tuned values of the symmetric booster.
OBLIVIOUS_TUNED = {"iterations": 1000, "depth": 7, "rate": 0.1087, "random_strength": 31,
                   "bagging_temperature": 0.7211, "od_type": "Iter", "od_wait": 48}


def train_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.labelled(read_distinct(spark, data_dir, "wide_train"), ID, "target", FEATURES)


def score_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.labelled(read_distinct(spark, data_dir, "wide_score"), ID, None, FEATURES)


def fit_and_score(spark: SparkSession, data_dir: str, family: str, params: dict | None = None) -> DataFrame:
    params = DEFAULTS.get(family, {}) if params is None else params
    fitted = FA.fit(family, params, train_frame(spark, data_dir), ID)
    return fitted.predict(score_frame(spark, data_dir))


def _prob_pred(df: DataFrame) -> DataFrame:
    return df.select(ID, F.col("probability").cast("double"), F.col("prediction").cast("int"))


def random_forest(spark, data_dir):
    """Class-balanced random forest."""
    return _prob_pred(fit_and_score(spark, data_dir, "random_forest"))


def gradient_boosting(spark, data_dir):
    """Gradient-boosted trees on log loss."""
    return _prob_pred(fit_and_score(spark, data_dir, "gradient_boosting"))


def svm_rbf(spark, data_dir):
    """RBF-kernel SVM through a 300-dimensional random Fourier feature map."""
    return fit_and_score(spark, data_dir, "svm_rbf").select(ID, "margin", F.col("prediction").cast("int"))


def logistic_regression(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "logistic_regression"))


def gaussian_nb(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "gaussian_nb"))


def soft_voting(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "soft_voting"))


def adaboost_samme(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "adaboost", DEFAULTS["adaboost_samme"]))


def adaboost_samme_r(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "adaboost", DEFAULTS["adaboost_samme_r"]))


def mlp(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "mlp"))


def boost_depthwise(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "boost_depthwise"))


def boost_leafwise(spark, data_dir):
    return _prob_pred(fit_and_score(spark, data_dir, "boost_leafwise"))


def boost_oblivious(spark, data_dir):
    """Symmetric trees with the tuned defaults; fold 0 of five stratified folds is the
    validation part of the overfitting detector."""
    train = S.stratified_folds(train_frame(spark, data_dir), ID, "label", 5, 1001)
    d = len(FEATURES)
    cuts = B.quantile_cuts(train, d)
    blocks = B.make_blocks(train, cuts, fold_col="fold")
    cfg = FA.boost_config("boost_oblivious", OBLIVIOUS_TUNED, OBLIVIOUS_TUNED["iterations"], fold=0)
    model = B.train(blocks, lambda held, configs: BO.train_many(held, cuts, configs, d), [cfg])[0]
    blocks.unpersist()
    return _prob_pred(BO.predict_boost(model, score_frame(spark, data_dir), ID))


def feature_importance(spark, data_dir):
    """Mean split gain per feature of the level-wise booster (first preset values, 100 rounds)."""
    params = {"rate": 0.01, "min_child_weight": 1, "gamma": 0.5, "subsample": 0.6, "colsample_bytree": 0.6, "depth": 3,
              "rounds": 100}
    fitted = FA.fit("boost_depthwise", params, train_frame(spark, data_dir), ID)
    return gain_table(spark, fitted.model)


def gain_table(spark, model: BO.BoostModel) -> DataFrame:
    rows = [(FEATURES[f], float(g)) for f, g in model.split_gains()]
    df = spark.createDataFrame(rows, "feature string, gain double").groupBy("feature").agg(F.avg("gain").alias("gain"))
    from pyspark.sql import Window

    return df.select("feature", "gain", F.row_number().over(Window.orderBy(F.col("gain").desc(), "feature")).cast("int").alias("rank"))


def logloss_curve(spark, data_dir):
    """Training log loss after each round of the symmetric booster (tuned defaults, no early stopping)."""
    train = train_frame(spark, data_dir)
    d = len(FEATURES)
    cuts = B.quantile_cuts(train, d)
    blocks = B.make_blocks(train, cuts)
    params = {k: v for k, v in OBLIVIOUS_TUNED.items() if k != "od_wait"}
    config = FA.boost_config("boost_oblivious", params, params["iterations"])
    model = B.train(blocks, lambda held, configs: BO.train_many(held, cuts, configs, d), [config])[0]
    blocks.unpersist()
    rows = [(i, float(v)) for i, v in enumerate(model.train_loss[1:])]
    return spark.createDataFrame(rows, "iter int, logloss double")


def predict_label(spark, data_dir):
    """Hard labels of a class-balanced logistic regression for every scoring row."""
    return fit_and_score(spark, data_dir, "logistic_regression").select(ID, F.col("prediction").cast("int"))


def predict_proba(spark, data_dir, target_name: str = "target"):
    """Class-1 probability of a class-balanced logistic regression, named by the target."""
    return fit_and_score(spark, data_dir, "logistic_regression").select(ID, F.col("probability").alias(target_name))


def model_roundtrip(spark, data_dir):
    """Fit, save with a description, reload in a separate step and score with both."""
    fitted = FA.fit("logistic_regression", {"C": 1.0}, train_frame(spark, data_dir), ID)
    path = workspace(spark, "model_roundtrip") + "/model"
    FA.save(spark, fitted, path)
    FA.save(spark, fitted, path)
    reloaded = FA.load_fitted(spark, path, ID)
    score = score_frame(spark, data_dir)
    a = fitted.predict(score)
    b = reloaded.predict(score).select(ID, F.col("probability").alias("reloaded_probability"),
                                       F.col("prediction").cast("int").alias("reloaded_prediction"))
    return a.select(ID, "probability", F.col("prediction").cast("int")).join(b, ID)


def _holdout_fit(spark, data_dir, family="gaussian_nb", params=None):
    split = S.holdout_split(train_frame(spark, data_dir), ID, 0.5, 0)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    fitted = FA.fit(family, params or {}, train, ID)
    return train, test, FA.holdout_predictions(fitted, test)


def holdout_score(spark, data_dir):
    """Gaussian naive Bayes fitted on one half, accuracy on the other."""
    train, test, pred = _holdout_fit(spark, data_dir)
    acc = pred.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
    n_train = train.count()
    return acc.select(F.lit(n_train).cast("long").alias("train_rows"), F.lit(test.count()).cast("long").alias("test_rows"), "accuracy")


def holdout_report_of(pred: DataFrame) -> DataFrame:
    counts = M.confusion_counts(pred.withColumn("_g", F.lit(1)), ["_g"], "label", "predicted")
    return counts.select("tn", "fp", "fn", "tp", M.accuracy_expr().alias("accuracy"), M.precision_expr().alias("precision"),
                         M.recall_expr().alias("recall"), M.f1_expr().alias("f1"))


def holdout_report(spark, data_dir, family: str = "gaussian_nb", params: dict | None = None):
    """Confusion counts and headline metrics of a classifier refitted on half the rows."""
    _, _, pred = _holdout_fit(spark, data_dir, family, params)
    return holdout_report_of(pred)


def cross_val_accuracy(spark, data_dir, k: int = 10):
    """Ten-fold stratified accuracy of Gaussian naive Bayes: per-fold values, mean, 2 std."""
    from tabsmith.plans.search import fold_predictions

    train = S.stratified_folds(train_frame(spark, data_dir), ID, "label", k, 1001)
    preds = fold_predictions("gaussian_nb", [{}], train, ID, k)
    acc = M.count_metric(preds, ["fold"], "accuracy", "label", "predicted")
    return acc.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "value"))), lambda s: s["value"]).alias("fold_accuracy"),
        F.avg("value").alias("mean_accuracy"), (2 * F.stddev_pop("value")).alias("two_std"),
    )


def relu_net_train(spark, data_dir, steps: int = 500):
    """Loss before each full-batch step of relu(X W1) W2 on one-hot targets (seed 0)."""
    train = train_frame(spark, data_dir)
    blocks = B.make_blocks(train, None, dense=True)
    losses = B.train(blocks, lambda held, runs: [NN.relu_net_curve(held, len(FEATURES), steps=n) for n in runs], [steps])[0]
    blocks.unpersist()
    return spark.createDataFrame([(i, v) for i, v in enumerate(losses)], "step int, loss double")


def train_best_epoch(spark, data_dir):
    """Mini-batch epochs with a step schedule; fold 0 of five is the validation part.
    One row per epoch and phase with loss and accuracy; is_best marks the kept epoch."""
    train = S.stratified_folds(train_frame(spark, data_dir), ID, "label", 5, 1001)
    blocks = B.make_blocks(train, None, fold_col="fold", dense=True)
    history, best, _ = B.train(blocks, lambda held, seeds: [NN.best_epoch_training(held, len(FEATURES), seed=s) for s in seeds], [3])[0]
    blocks.unpersist()
    rows = [(e, ph, lo, ac, e == best) for e, ph, lo, ac in history]
    return spark.createDataFrame(rows, "epoch int, phase string, loss double, accuracy double, is_best boolean")


_COALESCED = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in FEATURES)
_FEATURE_LIST = ", ".join(FEATURES)
GAUSSIAN_NB_SQL = (
    f"WITH t AS (SELECT ID_code, target, {_COALESCED} FROM (SELECT DISTINCT * FROM wide_train)), "
    f"s AS (SELECT ID_code, {_COALESCED} FROM (SELECT DISTINCT * FROM wide_score)), "
    f"lt AS (SELECT target, c, x FROM t UNPIVOT (x FOR c IN ({_FEATURE_LIST}))), "
    f"ls AS (SELECT ID_code, c, x FROM s UNPIVOT (x FOR c IN ({_FEATURE_LIST}))), "
    "eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT c, var_pop(x) v FROM lt GROUP BY c)), "
    "st AS (SELECT target, c, avg(x) mu, var_pop(x) + (SELECT e FROM eps) AS v FROM lt GROUP BY target, c), "
    "pr AS (SELECT target, count(*) / (SELECT count(*) FROM t) AS prior FROM t GROUP BY target), "
    "ll AS (SELECT ls.ID_code, st.target, ln(any_value(pr.prior)) + sum(-0.5 * ln(2 * pi() * st.v) - (ls.x - st.mu) ^ 2 / (2 * st.v)) AS l "
    "FROM ls JOIN st ON ls.c = st.c JOIN pr ON pr.target = st.target GROUP BY ls.ID_code, st.target), "
    "w AS (SELECT ID_code, max(CASE WHEN target = 0 THEN l END) l0, max(CASE WHEN target = 1 THEN l END) l1 FROM ll GROUP BY ID_code), "
    "p AS (SELECT ID_code, exp(l1 - greatest(l0, l1)) / (exp(l0 - greatest(l0, l1)) + exp(l1 - greatest(l0, l1))) AS probability FROM w) "
    "SELECT ID_code, probability, (probability > 0.5)::INTEGER AS prediction FROM p"
)
