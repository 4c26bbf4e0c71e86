"""Classification metrics computed as distributed aggregates.

The positive class is 1. All metrics take a DataFrame of scored rows and a list of
grouping columns (for example one group per model entry, or per candidate and fold),
so many models are evaluated in one pass with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.exprs import ratio_or_null, ratio_or_zero
from tabsmith.operators.ordering import exclusive_running_sum

METRICS = ("f1", "recall", "accuracy", "roc_auc")


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def confusion_counts(df: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """tp, fp, fn, tn and n per group."""
    y, p = F.col(label), F.col(predicted)
    return df.groupBy(*keys).agg(
        _count((y == 1) & (p == 1)).alias("tp"),
        _count((y == 0) & (p == 1)).alias("fp"),
        _count((y == 1) & (p == 0)).alias("fn"),
        _count((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def accuracy_expr() -> Column:
    return ratio_or_zero(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))


def precision_expr() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_expr() -> Column:
    return ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def hard_auc_expr() -> Column:
    """ROC area of 0/1 predictions: the mean of TPR and TNR; null with one class."""
    tpr = ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = ratio_or_null(F.col("tn"), F.col("tn") + F.col("fp"))
    return (tpr + tnr) / 2


COUNT_METRICS = {
    "accuracy": accuracy_expr,
    "precision": precision_expr,
    "recall": recall_expr,
    "f1": f1_expr,
    "roc_auc_hard": hard_auc_expr,
}


def count_metric(df: DataFrame, keys: list[str], metric: str, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row per group with ``value`` = the named confusion-count metric."""
    counts = confusion_counts(df, keys, label, predicted)
    return counts.select(*keys, COUNT_METRICS[metric]().alias("value"))


def confusion_cells(df: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Four rows per group: actual, predicted, count, empty cells as 0."""
    counts = confusion_counts(df, keys, label, predicted)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, count)")
    return counts.select(*keys, cells).select(
        *keys, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long")
    )


def roc_auc(df: DataFrame, keys: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC area of continuous scores per group, ties counting one half.

    Rows with a null score are ignored; the value is null when a group has only one
    class among its scored rows. Scores are first collapsed to one cell per distinct
    value, then each cell needs the negatives below it, a running sum computed by
    :func:`exclusive_running_sum` without a per-group single task.
    """
    scored = df.where(F.col(score).isNotNull())
    cells = scored.groupBy(*keys, score).agg(
        _count(F.col(label) == 1).alias("pos"), _count(F.col(label) == 0).alias("neg")
    )
    cells = exclusive_running_sum(cells, keys, score, "neg", "neg_below")
    contrib = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = cells.groupBy(*keys).agg(
        F.sum(contrib).alias("_num"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    )
    return agg.select(*keys, ratio_or_null(F.col("_num"), F.col("_p").cast("double") * F.col("_n")).alias("value"))


def score_models(df: DataFrame, keys: list[str], metric: str, label: str = "label",
                 predicted: str = "predicted", score: str = "score") -> DataFrame:
    """Score groups by one of the search metrics (f1, recall, accuracy, roc_auc)."""
    if metric == "roc_auc":
        return roc_auc(df, keys, label, score)
    return count_metric(df, keys, metric, label, predicted)


def validate_metric(metric: str, allowed: tuple[str, ...] = METRICS) -> str:
    if metric not in allowed:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(allowed)}")
    return metric
