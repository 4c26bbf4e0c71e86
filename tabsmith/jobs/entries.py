"""Scoring reports over submitted model entries (``entry_predictions``).

Each entry is a model's predictions on a shared holdout, joined to the true class.
Repeated rows (same entry and row key) are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.operators import metrics as M
from tabsmith.operators.ordering import exclusive_running_sum
from tabsmith.session import workspace
from tabsmith.sources import sinks
from tabsmith.sources.tables import read_distinct

KEYS = ["entry_id"]


def entry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_distinct(spark, data_dir, "entry_predictions")


def _metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return M.count_metric(entry_rows(spark, data_dir), KEYS, metric, "label", "predicted")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose hard label matches the truth, per entry."""
    return _metric(spark, data_dir, "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP / (TP + FP) per entry, 0 when an entry predicts no positive."""
    return _metric(spark, data_dir, "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP / (TP + FN) per entry, 0 when an entry has no positive label."""
    return _metric(spark, data_dir, "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of class 1 per entry."""
    return _metric(spark, data_dir, "f1")


def roc_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the 0/1 labels used as scores, per entry."""
    return _metric(spark, data_dir, "roc_auc_hard")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four (actual, predicted) cells per entry."""
    return M.confusion_cells(entry_rows(spark, data_dir), KEYS, "label", "predicted")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the continuous scores per entry with at least one score."""
    return M.roc_auc(entry_rows(spark, data_dir), KEYS, "label", "score")


def normalized_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 AUC - 1 per entry whose AUC is defined."""
    auc = roc_auc(spark, data_dir)
    return auc.where(F.col("value").isNotNull()).select("entry_id", (2 * F.col("value") - 1).alias("value"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entry with scores, the threshold of the best F1 (the highest of equals), its precision
    and recall, and the F1 of predicting 1 above one half."""
    scored = entry_rows(spark, data_dir).where(F.col("score").isNotNull())
    cells = scored.groupBy("entry_id", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    for side in ("pos", "neg"):
        cells = exclusive_running_sum(cells, KEYS, "score", side, f"{side}_below")
    totals = cells.groupBy("entry_id").agg(
        F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"),
        F.sum(F.when(F.col("score") > 0.5, F.col("pos")).otherwise(0)).alias("half_tp"),
        F.sum(F.when(F.col("score") > 0.5, F.col("neg")).otherwise(0)).alias("half_fp"))
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    f1 = lambda tp, fp: ratio(2 * tp, tp + fp + F.col("all_pos"))
    tp, fp = F.col("all_pos") - F.col("pos_below"), F.col("all_neg") - F.col("neg_below")
    cuts = cells.join(totals, "entry_id").select("entry_id", f1(F.col("half_tp"), F.col("half_fp")).alias("f1_at_half"), F.struct(
        f1(tp, fp).alias("f1"), F.col("score").alias("threshold"), ratio(tp, tp + fp).alias("precision"), ratio(tp, F.col("all_pos")).alias("recall")).alias("cut"))
    best = cuts.groupBy("entry_id").agg(F.max("cut").alias("cut"), F.first("f1_at_half").alias("f1_at_half"))
    return best.select("entry_id", "cut.threshold", "cut.precision", "cut.recall", "cut.f1", "f1_at_half")


def blend_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean rank share of each holdout row over the entries that score it. The blend's ROC
    area is written beside that of the best entry, as table ``comparison`` of the run's folder."""
    scored = entry_rows(spark, data_dir).where(F.col("score").isNotNull()).select("entry_id", "row_key", "label", "score")
    cells = exclusive_running_sum(scored.groupBy("entry_id", "score").agg(F.count("*").alias("same")), KEYS, "score", "same", "below")
    sizes = scored.groupBy("entry_id").agg(F.count("*").alias("n"))
    shares = cells.join(sizes, "entry_id").select("entry_id", "score", ((F.col("below") + F.col("same") / 2) / F.col("n")).alias("share"))
    blend = scored.join(shares, ["entry_id", "score"]).groupBy("row_key").agg(
        F.count("*").alias("entries"), F.avg("share").alias("blend"), F.max("label").alias("label"))
    best = M.roc_auc(scored, KEYS, "label", "score").agg(F.max("value").alias("roc_auc")).select(F.lit("best entry").alias("ranking"), "roc_auc")
    own = M.roc_auc(blend.withColumn("entry_id", F.lit(0)), KEYS, "label", "blend").select(F.lit("blend").alias("ranking"), F.col("value").alias("roc_auc"))
    own.union(best).write.parquet(workspace(spark, "blend_entries") + "/comparison")
    return blend.select("row_key", "entries", "blend")


def entry_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries ranked by AUC (nulls last), then accuracy, then id; F1 beside them."""
    rows = entry_rows(spark, data_dir)
    counts = M.confusion_counts(rows, KEYS, "label", "predicted")
    families = rows.groupBy("entry_id").agg(F.min("model_family").alias("model_family"))
    board = (
        counts.select("entry_id", F.col("n").alias("rows"), M.accuracy_expr().alias("accuracy"), M.f1_expr().alias("f1"))
        .join(M.roc_auc(rows, KEYS, "label", "score").withColumnRenamed("value", "roc_auc"), "entry_id", "left")
        .join(families, "entry_id", "inner")
    )
    # One row per entry: the ranking window runs over the small aggregated board.
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("accuracy").desc(), F.col("entry_id").asc())
    return board.select(
        "entry_id", "model_family", "rows", "accuracy", "f1", "roc_auc", F.row_number().over(w).cast("int").alias("position")
    )


def write_entry_submissions(spark: SparkSession, rows: DataFrame, out_dir: str, date_stamp: str | None = None) -> DataFrame:
    """Write ``<entry_id>[_<yyyyMMdd>].csv`` per entry with header id,target, sorted by id,
    and return the files read back as (entry_id, id, target)."""
    suffix = f"_{date_stamp}" if date_stamp else ""
    data = rows.select("entry_id", F.col("row_key").alias("id"), F.col("predicted").cast("int").alias("target"))
    sinks.write_files_per_group(spark, data, "entry_id", ["id"], out_dir, suffix)
    back = (
        spark.read.schema("id string, target int").options(**sinks.CSV_WRITE_OPTIONS).csv(f"{out_dir}/*.csv")
        .withColumn("_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    )
    entry = F.regexp_extract("_file", r"^(-?[0-9]+)", 1).cast("long")
    return back.select(entry.alias("entry_id"), "id", "target")


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """One submission CSV per entry holding its hard labels."""
    out = workspace(spark, "write_submission")
    return write_entry_submissions(spark, entry_rows(spark, data_dir), out)


_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM entry_predictions), "
_COUNTS = (
    _DISTINCT
    + "c AS (SELECT entry_id, "
    "sum(CASE WHEN label = 1 AND predicted = 1 THEN 1 ELSE 0 END)::BIGINT tp, "
    "sum(CASE WHEN label = 0 AND predicted = 1 THEN 1 ELSE 0 END)::BIGINT fp, "
    "sum(CASE WHEN label = 1 AND predicted = 0 THEN 1 ELSE 0 END)::BIGINT fn, "
    "sum(CASE WHEN label = 0 AND predicted = 0 THEN 1 ELSE 0 END)::BIGINT tn, count(*)::BIGINT n "
    "FROM d GROUP BY entry_id) "
)

ACCURACY_SQL = _COUNTS + "SELECT entry_id, (tp + tn)::DOUBLE / n AS value FROM c"
PRECISION_SQL = _COUNTS + "SELECT entry_id, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS value FROM c"
RECALL_SQL = _COUNTS + "SELECT entry_id, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS value FROM c"
F1_SQL = _COUNTS + (
    "SELECT entry_id, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS value FROM c"
)
HARD_AUC_SQL = _COUNTS + (
    "SELECT entry_id, CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL "
    "ELSE (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS value FROM c"
)
CONFUSION_SQL = _COUNTS + (
    "SELECT entry_id, a::INTEGER AS actual, p::INTEGER AS predicted, "
    "(CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END)::BIGINT AS count "
    "FROM c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p)"
)
_AUC = (
    _DISTINCT
    + "s AS (SELECT entry_id, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) pos, "
    "sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) neg FROM d WHERE score IS NOT NULL GROUP BY entry_id, score), "
    "r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY entry_id ORDER BY score "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) nb FROM s), "
    "auc AS (SELECT entry_id, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL "
    "ELSE sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS value FROM r GROUP BY entry_id) "
)
ROC_AUC_SQL = _AUC + "SELECT entry_id, value FROM auc"
GINI_SQL = _AUC + "SELECT entry_id, 2 * value - 1 AS value FROM auc WHERE value IS NOT NULL"
LEADERBOARD_SQL = (
    _COUNTS.replace("count(*)::BIGINT n ", "count(*)::BIGINT n, min(model_family) model_family ")
    + _AUC.replace(_DISTINCT, ", ")
    + "SELECT c.entry_id, model_family, n AS rows, (tp + tn)::DOUBLE / n AS accuracy, "
    "CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1, auc.value AS roc_auc, "
    "(row_number() OVER (ORDER BY auc.value DESC NULLS LAST, (tp + tn)::DOUBLE / n DESC, c.entry_id))::INTEGER AS position "
    "FROM c LEFT JOIN auc ON c.entry_id = auc.entry_id"
)
WRITE_SUBMISSION_SQL = "SELECT DISTINCT entry_id, row_key AS id, predicted::INTEGER AS target FROM entry_predictions"
