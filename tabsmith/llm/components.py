"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabsmith.session import workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has long columns ``u`` and ``v``; loops, repeated edges and both directions are
    allowed. Returns ``node`` and ``root`` for every node that isn't the smallest of its
    component; an empty graph gives no rows.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then every node does the same with its smaller neighbours. The
    number of passes grows with the logarithm of the longest chain. Each pass is written to
    the shared checkpoint folder, so a lost executor repeats one pass at most.
    """
    spark = edges.sparkSession
    base = workspace(spark, "components")

    def stored(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{base}/{step}"
        df.write.parquet(path)
        kept = spark.read.parquet(path)
        mark = kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return kept, tuple(mark)

    start = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now, mark = stored(start, 0)
    step = 0
    while mark[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        wide = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("low"))
        near = wide.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
        )).alias("e")).select("e.*").where("u <> v").distinct()
        step += 1
        after, new_mark = stored(near, step)
        if new_mark == mark:
            return after.select(F.col("u").alias("node"), F.col("v").alias("root"))
        now, mark = after, new_mark
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
