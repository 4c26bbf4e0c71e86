"""Search, tournament and submission jobs.

Searches score candidates by stratified cross-validation (hash folds, seed 1001)
and refit the best on all rows. Tournaments tune several families, compare them
on a holdout or on shared folds, and save the winner: its unfitted spec, a text
description and the fitted model, under a model folder beside the session's
checkpoint folder so a later job can reload it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.jobs import mixed as MX
from tabsmith.jobs import models as MJ
from tabsmith.jobs import wide as WJ
from tabsmith.operators import frames
from tabsmith.operators import metrics as M
from tabsmith.operators import splits as S
from tabsmith.plans import families as FA
from tabsmith.plans import search as SE
from tabsmith.session import checkpoint_root, workspace
from tabsmith.sources import sinks

ID = MJ.ID
SEARCH_SEED = 1001
BOOST_ROUNDS = 100
TOURNAMENT_DRAWS = 10
TOURNAMENT_FOLDS = 3
LEADERBOARD_SCHEMA = "family string, params string, cv_score double, holdout_score double, is_winner boolean"


def model_store(spark: SparkSession, name: str) -> str:
    """Folder for saved models shared by later jobs of any session."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base}/tabsmith-models/{name}"


def with_folds(train: DataFrame, k: int, id_col: str = ID) -> DataFrame:
    return S.stratified_folds(train, id_col, "label", k, SEARCH_SEED)


def _report(df: DataFrame) -> DataFrame:
    return df.select("params", "mean_score", "std_score", "rank")


def grid_search(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    """All 144 network candidates, three stratified folds; the best is refitted."""
    train = with_folds(MJ.train_frame(spark, data_dir), 3)
    report, _, _ = SE.search("mlp", FA.grid(FA.SPACES["mlp"]), train, ID, 3, metric)
    return _report(report)


def random_search(spark: SparkSession, data_dir: str, metric: str = "f1", n_iter: int = 10, k: int = 8) -> DataFrame:
    """Seeded draws from the level-wise booster presets, eight folds; the best is refitted."""
    train = with_folds(MJ.train_frame(spark, data_dir), k)
    cands = FA.draw(FA.SPACES["boost_depthwise"], n_iter, SEARCH_SEED)
    report, _, _ = SE.search("boost_depthwise", cands, train, ID, k, metric, BOOST_ROUNDS)
    return _report(report)


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-candidate fold scores, mean, deviation, rank and the best of a 5-draw search."""
    train = with_folds(MJ.train_frame(spark, data_dir), 8)
    cands = FA.draw(FA.SPACES["boost_depthwise"], 5, SEARCH_SEED)
    report, _ = SE.cv_report("boost_depthwise", cands, train, ID, 8, "f1", BOOST_ROUNDS)
    return report.select("params", "fold_scores", "mean_score", "std_score", "rank", "is_best")


def validate(metric: str, families: list[str], allowed: tuple[str, ...]) -> None:
    """Fail before any training on an unknown metric or family."""
    M.validate_metric(metric)
    unknown = [f for f in families if f not in allowed]
    if unknown:
        raise ValueError(f"unknown families {unknown}; expected some of {', '.join(allowed)}")


def tournament_holdout_rows(spark, train: DataFrame, id_col: str, metric: str = "f1", test_size: float = 0.8,
                            families: list[str] | None = None) -> tuple[DataFrame, dict, DataFrame]:
    """Tune each family on the training part, score its hard labels on the holdout, pick the winner.

    Returns (leaderboard, winner {family, params, cv_score}, training part).
    """
    families = list(families or FA.FAMILY_ORDER)
    validate(metric, families, FA.FAMILY_ORDER)
    split = S.holdout_split(train, id_col, test_size, 0).cache()
    part = with_folds(split.where(~F.col("is_test")).drop("is_test"), TOURNAMENT_FOLDS, id_col).cache()
    hold = split.where(F.col("is_test")).drop("is_test")
    hard_metric = "roc_auc_hard" if metric == "roc_auc" else metric
    rows = []
    for fam in families:
        cands = FA.draw(FA.SPACES[fam], TOURNAMENT_DRAWS, SEARCH_SEED)
        report, best, fitted = SE.search(fam, cands, part, id_col, TOURNAMENT_FOLDS, metric, BOOST_ROUNDS)
        cv = report.where("is_best").select("mean_score").collect()[0][0]
        pred = FA.holdout_predictions(fitted, hold).withColumn("_g", F.lit(1))
        score = M.count_metric(pred, ["_g"], hard_metric, "label", "predicted").collect()[0].value
        rows.append((fam, FA.params_json(best), float(cv), float(score or 0.0), best))
    order = {f: i for i, f in enumerate(FA.FAMILY_ORDER)}
    win = sorted(rows, key=lambda r: (-r[3], order[r[0]]))[0]
    board = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[0] == win[0]) for r in rows], LEADERBOARD_SCHEMA)
    return board, {"family": win[0], "params": win[4], "cv_score": win[2]}, part


def tournament_holdout(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    board, _, _ = tournament_holdout_rows(spark, MJ.train_frame(spark, data_dir), ID, metric)
    return board


def tournament_cv_rows(spark, train: DataFrame, id_col: str, metric: str = "f1", k: int = 5):
    """Tune the three boosters by 3-draw random search on shared folds; true maximum wins."""
    validate(metric, list(FA.BOOSTERS), FA.BOOSTERS)
    folded = with_folds(train, k, id_col).cache()
    rows = []
    for fam in FA.BOOSTERS:
        cands = FA.draw(FA.SPACES[fam], 3, SEARCH_SEED)
        report, best = SE.cv_report(fam, cands, folded, id_col, k, metric, BOOST_ROUNDS)
        cv = report.where("is_best").select("mean_score").collect()[0][0]
        rows.append((fam, FA.params_json(best), float(cv), best))
    win = sorted(rows, key=lambda r: (-r[2], FA.BOOSTERS.index(r[0])))[0]
    board = spark.createDataFrame([(r[0], r[1], r[2], None, r[0] == win[0]) for r in rows], LEADERBOARD_SCHEMA)
    return board, {"family": win[0], "params": win[3], "cv_score": win[2]}


def tournament_cv(spark: SparkSession, data_dir: str, metric: str = "f1", k: int = 5) -> DataFrame:
    board, _ = tournament_cv_rows(spark, MJ.train_frame(spark, data_dir), ID, metric, k)
    return board


def _save_winner(spark, winner: dict, train: DataFrame, id_col: str, path: str):
    fitted = FA.fit(winner["family"], winner["params"], train, id_col, BOOST_ROUNDS)
    FA.save(spark, fitted, path)
    return fitted


def search_and_save(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    """Holdout tournament; the winner (fitted on the training part) is saved for later scoring."""
    board, winner, part = tournament_holdout_rows(spark, MJ.train_frame(spark, data_dir), ID, metric)
    _save_winner(spark, winner, part.drop("fold"), ID, model_store(spark, "wide_tournament"))
    return board


def submission(spark, fitted, score: DataFrame, id_col: str, target: str, out_path: str, probability: bool = False) -> DataFrame:
    col = F.col("probability").cast("double") if probability else F.col("prediction").cast("int")
    rows = fitted.predict(score).select(F.col(id_col), col.alias(target))
    sinks.write_single_csv(spark, rows, [id_col], out_path)
    return rows


def search_and_submit(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    """Tournament, save, refit on all labelled rows, write the hard-label submission."""
    train = MJ.train_frame(spark, data_dir)
    _, winner, part = tournament_holdout_rows(spark, train, ID, metric)
    _save_winner(spark, winner, part.drop("fold"), ID, model_store(spark, "wide_tournament"))
    refit = FA.fit(winner["family"], winner["params"], train, ID, BOOST_ROUNDS)
    out = workspace(spark, "search_and_submit") + "/submission.csv"
    return submission(spark, refit, MJ.score_frame(spark, data_dir), ID, "target", out)


def refit_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved winner's spec, refit on all labelled rows, write the submission."""
    family, params = FA.load_spec(spark, model_store(spark, "wide_tournament"))
    refit = FA.fit(family, params, MJ.train_frame(spark, data_dir), ID, BOOST_ROUNDS)
    out = workspace(spark, "refit_saved") + "/submission.csv"
    return submission(spark, refit, MJ.score_frame(spark, data_dir), ID, "target", out)


def boost_tournament_submit(spark: SparkSession, data_dir: str, metric: str = "f1", k: int = 5,
                            target: str = "target") -> DataFrame:
    """Booster tournament on shared folds; save the winner, write class-1 probabilities."""
    train = MJ.train_frame(spark, data_dir)
    board, winner = tournament_cv_rows(spark, train, ID, metric, k)
    work = workspace(spark, "boost_tournament_submit")
    board.write.mode("overwrite").parquet(f"{work}/leaderboard")
    fitted = _save_winner(spark, winner, train, ID, model_store(spark, "wide_boosters"))
    if metric == "roc_auc":
        files_text = f"best_auc: {winner['cv_score']}\nnormalized_gini: {2 * winner['cv_score'] - 1}\n"
        from tabsmith.sources import files

        files.write_text(spark, f"{work}/report.txt", files_text)
    return submission(spark, fitted, MJ.score_frame(spark, data_dir), ID, target, f"{work}/submission.csv", probability=True)


def scaled_boost_tournament(spark: SparkSession, data_dir: str, metric: str = "f1", k: int = 5) -> DataFrame:
    """Pooled min-max and z-score copies of every feature (600 features), then the booster tournament."""
    pooled = WJ.pooled_scaled(WJ.pooled_frame(spark, data_dir), WJ.FEATURES)
    wide = pooled.select(ID, "is_train", "target", F.concat("features", "minmax", "zscore").alias("all"))
    train = frames.from_array(wide.where("is_train"), ID, "target", "all")
    board, winner = tournament_cv_rows(spark, train, ID, metric, k)
    _save_winner(spark, winner, train, ID, model_store(spark, "wide_scaled_boosters"))
    return board


def mixed_frames(spark, data_dir):
    prepared = MX.prepare_mixed_table(spark, data_dir)
    train = frames.from_array(prepared.where("is_train"), "PassengerId", "Survived", "features")
    score = frames.from_array(prepared.where(~F.col("is_train")), "PassengerId", None, "features")
    return train, score


def encode_boost_submit(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Encode the passenger tables, tune the level-wise booster (wide presets), submit hard labels."""
    train, score = mixed_frames(spark, data_dir)
    folded = with_folds(train, k, "PassengerId")
    cands = FA.draw(FA.SPACES["boost_depthwise_wide"], 5, SEARCH_SEED)
    _, best, fitted = SE.search("boost_depthwise", cands, folded, "PassengerId", k, "f1", BOOST_ROUNDS)
    FA.save(spark, fitted, model_store(spark, "passenger_booster"))
    out = workspace(spark, "encode_boost_submit") + "/submission.csv"
    return submission(spark, fitted, score, "PassengerId", "Survived", out)


def wide_boost_search_submit(spark: SparkSession, data_dir: str, date_stamp: str | None = None) -> DataFrame:
    """Eight folds, five draws, F1; save as <yyyyMMdd>.model and write submission_<yyyyMMdd>.csv."""
    stamp = date_stamp or datetime.date.today().strftime("%Y%m%d")
    train = with_folds(MJ.train_frame(spark, data_dir), 8)
    cands = FA.draw(FA.SPACES["boost_depthwise"], 5, SEARCH_SEED)
    _, _, fitted = SE.search("boost_depthwise", cands, train, ID, 8, "f1", BOOST_ROUNDS)
    work = workspace(spark, "wide_boost_search_submit")
    FA.save(spark, fitted, f"{work}/{stamp}.model")
    return submission(spark, fitted, MJ.score_frame(spark, data_dir), ID, "target", f"{work}/submission_{stamp}.csv")


def boost_gini_report(spark: SparkSession, data_dir: str, rounds: int = 600) -> DataFrame:
    """600-round booster tuned by AUC over five folds: best params, AUC and normalised Gini."""
    train = with_folds(MJ.train_frame(spark, data_dir), 5)
    cands = [{**c, "rounds": rounds} for c in FA.draw(FA.SPACES["boost_depthwise_auc"], 5, SEARCH_SEED)]
    report, best, fitted = SE.search("boost_depthwise", cands, train, ID, 5, "roc_auc", rounds)
    work = workspace(spark, "boost_gini_report")
    MJ.gain_table(spark, fitted.model).write.mode("overwrite").parquet(f"{work}/feature_importance")
    FA.save(spark, fitted, f"{work}/model")
    submission(spark, fitted, MJ.score_frame(spark, data_dir), ID, "target", f"{work}/submission.csv", probability=True)
    auc = report.where("is_best").select("mean_score").collect()[0][0]
    return spark.createDataFrame([(FA.params_json(best), float(auc), float(2 * auc - 1))],
                                 "params string, cv_auc double, normalized_gini double")


def mixed_tournament_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-family tournament on the encoded passenger tables by accuracy; holdout report; submission."""
    train, score = mixed_frames(spark, data_dir)
    board, winner, part = tournament_holdout_rows(spark, train, "PassengerId", "accuracy", test_size=0.5)
    work = workspace(spark, "mixed_tournament_report")
    board.write.mode("overwrite").parquet(f"{work}/leaderboard")
    split = S.holdout_split(train, "PassengerId", 0.5, 0)
    fitted = FA.fit(winner["family"], winner["params"], split.where(~F.col("is_test")), "PassengerId", BOOST_ROUNDS)
    MJ.holdout_report_of(FA.holdout_predictions(fitted, split.where("is_test"))).write.mode("overwrite").parquet(f"{work}/holdout_report")
    refit = FA.fit(winner["family"], winner["params"], train, "PassengerId", BOOST_ROUNDS)
    return submission(spark, refit, score, "PassengerId", "Survived", f"{work}/submission.csv")


def sequential_trials(n: int = 10, seed: int = 2024) -> list[dict]:
    """Seeded draws of the symmetric booster's sequential-search space (ends included)."""
    import math
    import random

    rng = random.Random(seed)
    out = []
    for _ in range(n):
        out.append({
            "iterations": rng.randint(50, 300), "depth": rng.randint(4, 10),
            "rate": math.exp(rng.uniform(math.log(0.01), math.log(0.3))), "random_strength": rng.randint(0, 100),
            "bagging_temperature": math.exp(rng.uniform(math.log(0.01), math.log(100))),
            "od_type": rng.choice(["IncToDec", "Iter"]), "od_wait": rng.randint(10, 50),
        })
    return out


def sequential_search_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten trials on one seeded half split; objective 1 - hard-label AUC of rounded predictions.

    The trials are independent draws, so they train in lockstep over one pass per level.
    """
    from tabsmith.operators import blocks as B
    from tabsmith.operators import boosting as BO

    split = S.holdout_split(MJ.train_frame(spark, data_dir), ID, 0.5, 0)
    train = split.withColumn("fold", F.col("is_test").cast("int"))
    d = len(WJ.FEATURES)
    cuts = B.quantile_cuts(train.where(~F.col("is_test")), d)
    trials = sequential_trials()
    blocks = B.make_blocks(train, cuts, fold_col="fold", models=len(trials))
    # The half that is scored must not decide when training stops.
    configs = [FA.boost_config("boost_oblivious", {**t, "od_wait": 0}, t["iterations"], seed=i, fold=1) for i, t in enumerate(trials)]
    models = B.train(blocks, lambda held, chosen: BO.train_many(held, cuts, chosen, d), configs, apart=True)
    blocks.unpersist()
    hold = split.where("is_test")
    rows = []
    for i, (t, m) in enumerate(zip(trials, models)):
        pred = BO.predict_boost(m, hold, ID).join(hold.select(ID, "label"), ID)
        pred = pred.withColumn("predicted", F.rint("probability").cast("int")).withColumn("_g", F.lit(1))
        auc = M.count_metric(pred, ["_g"], "roc_auc_hard", "label", "predicted").collect()[0].value
        rows.append((i, FA.params_json(t), 1.0 - float(auc if auc is not None else 0.5)))
    best = min(rows, key=lambda r: (r[2], r[0]))[0]
    return spark.createDataFrame([(r[0], r[1], r[2], r[0] == best) for r in rows],
                                 "trial int, params string, objective double, is_best boolean")
