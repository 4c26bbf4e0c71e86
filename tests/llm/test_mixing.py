import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.llm.mixing import draw_mixture, plan_mixture, split_quotas, target_sizes


def test_targets_stop_at_their_limit_and_pass_on_the_rest():
    assert target_sizes([100, 100], [1, 1], 1, 2) == [100, 100]
    assert target_sizes([10, 500, 500], [3, 1, 2], 1, 2) == pytest.approx([20, 990 / 3, 990 * 2 / 3])
    assert target_sizes([0, 10], [5, 1], 1.5, 2) == pytest.approx([0, 15])
    assert target_sizes([], [], 1, 2) == [] and target_sizes([0], [1], 1, 2) == [0]


def test_splitting_keeps_quotas_and_evens_out_shards():
    quotas = np.array([700, 0, 55, 3])
    dealt = split_quotas(quotas, 9, 4)
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 3
    draws = np.array([split_quotas(quotas, 2, seed)[0] for seed in range(400)])
    assert draws.mean(axis=0) == pytest.approx(quotas / 2, rel=0.05, abs=0.2)
    n, k = quotas.sum(), quotas[2]
    assert draws[:, 2].var() == pytest.approx(n / 2 * (k / n) * (1 - k / n) * (n / 2) / (n - 1), rel=0.3)


def corpus(spark):
    big = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 37).cast("int")).alias("text"),
                                  F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    odd = spark.createDataFrame([(901, None, None), (902, "a b", None), (903, "", "zero"), (None, "c d e", "")], "doc_id long, text string, source string")
    return big.union(odd).withColumn("k", F.lit(1)).withColumn("size", F.lit("x"))


def test_sources_meet_their_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    planned = plan_mixture(docs, (3, 1, 2), share=1.5).select(
        "doc_id", "source", "mix.*", (F.col("mix.size") * F.size("mix.copies")).alias("taken"))
    rows = planned.toPandas()
    assert len(rows) == 904 and (rows.taken <= 2 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), told=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.told).all()
    assert ((by.taken - by.target).abs() <= 5).all()
    again = planned.repartition(3).toPandas()
    key = lambda d: d.sort_values(["size", "doc_id"])[["doc_id", "taken"]].reset_index(drop=True)
    assert key(rows).equals(key(again))


def test_drawn_corpus_repeats_documents_by_plan(spark):
    docs = corpus(spark)
    drawn = draw_mixture(docs, (1,), share=1.7, shards=5)
    assert set(drawn.columns) == {*docs.columns, "shard"}
    rows = drawn.toPandas()
    assert set(rows.shard) == set(range(5)) and rows.groupby("doc_id").size().max() == 2
    assert draw_mixture(docs.limit(0), (1,)).count() == 0
