"""Labelled frames for training: one row per id, a dense feature vector, a label."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, id_col: str, label: str | None, columns: list[str], fill: float = 0.0) -> DataFrame:
    """(id, label as double, features array<double> with nulls as ``fill``, features vector)."""
    arr = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float(fill))) for c in columns])
    cols = [F.col(id_col)]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("label"))
    return df.select(*cols, arr.alias("x")).withColumn("features", array_to_vector("x"))


def from_array(df: DataFrame, id_col: str, label: str | None, array_col: str) -> DataFrame:
    """The same frame from an existing array<double> column."""
    cols = [F.col(id_col)]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("label"))
    arr = F.transform(array_col, lambda v: F.coalesce(v.cast("double"), F.lit(0.0)))
    return df.select(*cols, arr.alias("x")).withColumn("features", array_to_vector("x"))
