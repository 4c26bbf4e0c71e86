"""Cross-validated parameter search shared by every family.

Folds come from a ``fold`` column (stratified, hash-based). Every (candidate, fold) pair of a
family trains in the same passes over one cached block set. Held-out predictions of all pairs
are scored by one grouped metric aggregation.
"""

from __future__ import annotations

import pickle
import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.operators import blocks as B
from tabsmith.operators import metrics as M
from tabsmith.plans import families as FA
from tabsmith.session import workspace


def fold_predictions(family: str, candidates: list[dict], train: DataFrame, id_col: str, k: int,
                     rounds: int = 20, seed: int = 0) -> DataFrame:
    """Held-out predictions (cand, fold, label, score, predicted) of every candidate and fold.

    Every candidate is trained k times, each time without one fold, and all of them share their
    passes. The rows of that fold are then scored where the model is."""
    d = len(train.select("x").first()[0])
    cuts = B.quantile_cuts(train, d)
    wanted = [(p, f) for p in candidates for f in range(k)]
    blocks = B.make_blocks(train, cuts, fold_col="fold", dense=family in FA.DENSE_FAMILIES, models=len(wanted))

    def score(i: int, model, blk: dict) -> tuple:
        cand, fold = divmod(i, k)
        rows = np.flatnonzero(blk["fold"] == fold)
        scores, labels = model(blk["X"][rows] if "X" in blk else None, blk["bins"][rows])
        held = {"label": blk["y"][rows], "score": np.asarray(scores, float), "predicted": np.asarray(labels, np.int32)}
        return cand, fold, bool(getattr(model.model, "converged", True)), pickle.dumps(held, protocol=5)

    spark, path = train.sparkSession, workspace(train.sparkSession, "fold-predictions")
    scored = B.train_and_apply(blocks, FA.fold_trainer(family, cuts, d, train.count(), rounds, seed), wanted, score,
                               apart=family in (*FA.HISTOGRAM_FAMILIES, "adaboost"))
    spark.createDataFrame(scored, "cand int, fold int, converged boolean, held binary").write.parquet(path)
    blocks.unpersist()
    models = spark.read.parquet(path)
    stopped = {FA.params_json(candidates[r.cand]) for r in models.where("not converged").select("cand").distinct().collect()}
    if stopped:
        warnings.warn(f"{family}: training met its limit of steps before the loss settled for {sorted(stopped)}")

    def unpack(batches):
        for batch in batches:
            for cand, fold, held in zip(*(batch.column(c).to_pylist() for c in ("cand", "fold", "held"))):
                held = pickle.loads(held)
                n = len(held["label"])
                yield pa.RecordBatch.from_pydict({"cand": np.full(n, cand, np.int32), "fold": np.full(n, fold, np.int32), **held})

    return models.mapInArrow(unpack, "cand int, fold int, label double, score double, predicted int")


def cv_report(family: str, candidates: list[dict], train: DataFrame, id_col: str, k: int, metric: str,
              rounds: int = 20, seed: int = 0) -> tuple[DataFrame, dict]:
    """Per candidate: params, fold_scores (folds 0..k-1), mean, population std, rank, is_best.

    Returns the report and the best candidate's parameters (first by rank).
    """
    M.validate_metric(metric)
    preds = fold_predictions(family, candidates, train, id_col, k, rounds, seed).cache()
    scores = M.score_models(preds, ["cand", "fold"], metric, "label", "predicted", "score")
    per = scores.groupBy("cand").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", F.coalesce("value", F.lit(0.0)).alias("v")))), lambda s: s["v"]).alias("fold_scores"),
        F.avg(F.coalesce("value", F.lit(0.0))).alias("mean_score"),
        F.stddev_pop(F.coalesce("value", F.lit(0.0))).alias("std_score"),
    )
    names = F.array(*[F.lit(FA.params_json(p)) for p in candidates])
    # One row per candidate: ranking runs over the small report.
    w = Window.orderBy(F.col("mean_score").desc())
    first = Window.orderBy(F.col("mean_score").desc(), F.col("cand"))
    report = per.select(
        "cand", F.element_at(names, F.col("cand") + 1).alias("params"), "fold_scores", "mean_score", "std_score",
        F.rank().over(w).cast("int").alias("rank"), (F.row_number().over(first) == 1).alias("is_best"),
    ).cache()
    best = report.where("is_best").select("cand").collect()[0].cand
    preds.unpersist()
    return report, candidates[best]


def search(family: str, candidates: list[dict], train: DataFrame, id_col: str, k: int, metric: str,
           rounds: int = 20, seed: int = 0, refit: bool = True):
    """Cross-validated search; refits the best candidate on all rows when ``refit``."""
    report, best = cv_report(family, candidates, train, id_col, k, metric, rounds, seed)
    fitted = FA.fit(family, best, train, id_col, rounds, seed) if refit else None
    return report, best, fitted
