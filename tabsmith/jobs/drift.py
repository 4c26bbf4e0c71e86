"""Drift between training and scoring tables, before a model is trusted on new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.operators.ordering import exclusive_running_sum
from tabsmith.sources.tables import read_distinct

PAIRS = [("wide", "wide_train", "wide_score", "ID_code"), ("passenger", "passenger_train", "passenger_score", "PassengerId")]
KEYS = ["dataset", "column_name"]


def _values(df: DataFrame, dataset: str, columns: list[str], kind: str, train: bool) -> DataFrame:
    """One row per distinct value of each column, with its count on this side; NaN is missing."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns]))
    long = df.select(cells.alias("c")).select(F.lit(dataset).alias("dataset"), "c.*")
    if kind == "double":
        long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return long.groupBy(*KEYS, "value").agg(F.count("*").alias("n")).withColumn("train", F.lit(train))


def compare_columns(train: DataFrame, score: DataFrame, dataset: str, skip: str) -> DataFrame:
    """Missing shares, share of unseen values and distance of every column both tables have.

    The distance of numbers is the largest gap between the two cumulative shares; that of
    texts is half the summed gaps between the shares of each value."""
    shared = [f for f in train.schema.fields if f.name in score.columns and f.name != skip]
    text = [f.name for f in shared if isinstance(f.dataType, T.StringType)]
    out = None
    for kind, columns in (("string", text), ("double", [f.name for f in shared if f.name not in text])):
        if not columns:
            continue
        both = _values(train, dataset, columns, kind, True).unionByName(_values(score, dataset, columns, kind, False))
        cells = both.groupBy(*KEYS, "value").agg(F.sum(F.when(F.col("train"), F.col("n")).otherwise(0)).alias("t"),
                                                 F.sum(F.when(F.col("train"), 0).otherwise(F.col("n"))).alias("s"))
        known = F.col("value").isNotNull()
        part = lambda c, where: F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0))
        totals = cells.groupBy(*KEYS).agg(part("t", known).alias("nt"), part("s", known).alias("ns"), part("t", ~known).alias("mt"),
                                          part("s", ~known).alias("ms"), part("s", known & (F.col("t") == 0)).alias("new"))
        values = cells.where(known)
        if kind == "double":
            for side in ("t", "s"):
                values = exclusive_running_sum(values, KEYS, "value", side, f"{side}_below")
            gap = F.abs(F.try_divide(F.col("t_below") + F.col("t"), "nt") - F.try_divide(F.col("s_below") + F.col("s"), "ns"))
            distance = F.max(gap)
        else:
            distance = F.sum(F.abs(F.try_divide("t", "nt") - F.try_divide("s", "ns"))) / 2
        apart = values.join(totals.select(*KEYS, "nt", "ns"), KEYS).groupBy(*KEYS).agg(distance.alias("distance"))
        report = totals.join(apart, KEYS, "left").select(
            *KEYS, F.try_divide("mt", F.col("mt") + F.col("nt")).alias("train_missing"), F.try_divide("ms", F.col("ms") + F.col("ns")).alias("score_missing"),
            F.try_divide("new", "ns").alias("unseen"),
            F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))  # sums of shares may end a hair above 1
        out = report if out is None else out.unionByName(report)
    return out


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the wide and the passenger tables, column by column, over distinct rows."""
    reports = [compare_columns(read_distinct(spark, data_dir, train), read_distinct(spark, data_dir, score), name, key)
               for name, train, score, key in PAIRS]
    return reports[0].unionByName(reports[1])
