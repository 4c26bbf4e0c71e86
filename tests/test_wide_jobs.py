import pytest

from tabsmith.jobs import wide as W
from tabsmith.operators import splits as S

from conftest import assert_same

CASES = [
    (W.describe, W.DESCRIBE_SQL),
    (W.column_means, W.COLUMN_MEANS_SQL),
    (W.column_stds, W.COLUMN_STDS_SQL),
    (W.stat_histogram, W.STAT_HISTOGRAM_SQL),
    (W.class_balance, W.CLASS_BALANCE_SQL),
    (W.correlation_matrix, W.CORRELATION_MATRIX_SQL),
    (W.top_correlations, W.TOP_CORRELATIONS_SQL),
    (W.row_stats, W.ROW_STATS_SQL),
    (W.fill_missing, W.FILL_MISSING_SQL),
    (W.minmax_scale, W.MINMAX_SQL),
    (W.standard_scale, W.ZSCORE_SQL),
    (W.pooled_scaled_features, W.POOLED_SQL),
    (W.union_train_test, W.UNION_SQL),
    (W.holdout_split, W.HOLDOUT_SQL),
    (W.stratified_folds, W.FOLDS_SQL),
    (W.balanced_weights, W.WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert_same(job(spark, data), data, sql, digits=6)


def test_split_laws(spark, sf001):
    from tabsmith.functions.hashing import seeded_hash
    from pyspark.sql import functions as F

    assert spark.range(1).select(seeded_hash(0, F.lit(1))).collect()[0][0] == 584510723610351349
    folds = W.stratified_folds(spark, sf001, 5)
    sizes = folds.groupBy("target", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r.target, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())
    again = W.stratified_folds(spark, sf001, 5)
    assert sorted(folds.collect()) == sorted(again.repartition(3).collect())


def test_ranking_by_hash_broadcasts_the_small_table_and_not_the_rows(spark):
    rows = spark.range(300).selectExpr("id", "array_repeat(double(id), 200) x")
    found = S.holdout_split(rows, "id", 0.5)
    assert found.where("is_test").count() == 150
    assert "rightHint=(strategy=broadcast)" in found._jdf.queryExecution().optimizedPlan().toString()
