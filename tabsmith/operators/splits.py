"""Reproducible splits, folds and class weights keyed on a row id.

Assignments depend only on the seeded hash of the id (never on row order or
partitioning), so they are identical across runs, engines and cluster sizes.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.hashing import seeded_hash
from tabsmith.operators.ordering import hash_rank


def holdout_count(n: int, test_size: float) -> int:
    """ceil(n * test_size) in exact decimal arithmetic."""
    return int(math.ceil(Decimal(str(test_size)) * n))


def holdout_split(df: DataFrame, id_col: str, test_size: float = 0.8, seed: int = 0) -> DataFrame:
    """Add ``is_test``: the first ceil(n * test_size) ids by (h(seed, id), id) are holdout."""
    n = df.count()
    k = holdout_count(n, test_size)
    ranked = hash_rank(df.withColumn("_h", seeded_hash(seed, id_col)), [], "_h", id_col, "_rank")
    return ranked.withColumn("is_test", F.col("_rank") <= k).drop("_h", "_rank")


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = 1001) -> DataFrame:
    """Add ``fold``: within each class, rank by (h(seed, id), id) from 1; fold = (rank - 1) mod k."""
    ranked = hash_rank(df.withColumn("_h", seeded_hash(seed, id_col)), [label], "_h", id_col, "_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Weight n / (c * n_y) for each row of class y (c classes present)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_ny"))
    all_rows = Window.partitionBy()
    # One row per class: the totals are windows over the small grouped table.
    counts = counts.select(
        label, "_ny", F.sum("_ny").over(all_rows).alias("_n"), F.count(F.lit(1)).over(all_rows).alias("_c")
    )
    w = (F.col("_n") / (F.col("_c") * F.col("_ny"))).alias(out)
    return df.join(F.broadcast(counts.select(label, w)), label, "left")
