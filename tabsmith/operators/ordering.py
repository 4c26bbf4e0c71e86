"""Order-dependent computations (running sums, exact ranks) that stay parallel.

A window partitioned only by a coarse key (a class label, a model entry) sends every
row of that key to one task, and a key may hold a large share of all rows. These
helpers split each key into range buckets of the ordering value, compute the order
statistic inside each (key, bucket) task, and add per-bucket offsets taken from a
small table of bucket totals (at most ``buckets`` rows per key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.hashing import HASH_BITS


def _with_offsets(df: DataFrame, keys: list[str], bucket: Column, value: Column) -> DataFrame:
    df = df.withColumn("_bucket", bucket).withColumn("_value", value)
    totals = df.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_bucket_total"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0))).drop(
        "_bucket_total"
    )
    # Spark takes array columns for a few bytes, and would send the rows to all executors instead.
    return df.join(F.broadcast(offsets), [*keys, "_bucket"], "inner")


def exclusive_running_sum(
    df: DataFrame, keys: list[str], order_col: str, value_col: str, out: str, buckets: int = 1024
) -> DataFrame:
    """Per key, the sum of ``value_col`` over rows with a strictly smaller ``order_col``.

    ``order_col`` values must be unique within a key (aggregate ties first).
    """
    bounds = df.groupBy(*keys).agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    spread = F.col("_hi") - F.col("_lo")
    bucket = F.when(spread <= 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col(order_col) - F.col("_lo")) / spread * buckets), F.lit(buckets - 1))
    ).cast("int")
    joined = df.join(F.broadcast(bounds), keys, "inner")
    with_off = _with_offsets(joined, keys, bucket, F.col(value_col))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    res = with_off.withColumn(out, F.col("_offset") + F.coalesce(F.sum("_value").over(w), F.lit(0)))
    return res.drop("_bucket", "_value", "_offset", "_lo", "_hi")


def hash_rank(
    df: DataFrame, keys: list[str], hash_col: str, tie_col: str, out: str, bucket_bits: int = 10
) -> DataFrame:
    """1-based rank within ``keys`` by (hash_col, tie_col) ascending.

    ``hash_col`` is a non-negative 60-bit hash, so its leading bits give range
    buckets of near-equal size whatever the key distribution.
    """
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits).cast("int")
    with_off = _with_offsets(df, keys, bucket, F.lit(1))
    w = Window.partitionBy(*keys, "_bucket").orderBy(hash_col, tie_col)
    res = with_off.withColumn(out, (F.col("_offset") + F.row_number().over(w)).cast("long"))
    return res.drop("_bucket", "_value", "_offset")
