"""Profiling, scaling and splitting jobs over the wide numeric tables.

``wide_train`` holds an id ``ID_code``, a 0/1 ``target`` and features ``var_0`` ..
``var_199``; ``wide_score`` is the same without ``target``. Rows sharing an
``ID_code`` are exact copies and count once unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.exprs import feature_names
from tabsmith.operators import features as FE
from tabsmith.operators import profile as P
from tabsmith.operators import splits as S
from tabsmith.sources.tables import read_distinct, read_table

FEATURES = feature_names()


def wide_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_distinct(spark, data_dir, "wide_train")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max of target and every feature."""
    return P.describe(wide_train(spark, data_dir), ["target", *FEATURES])


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_means(wide_train(spark, data_dir), FEATURES)


def column_stds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_stds(wide_train(spark, data_dir), FEATURES)


def stat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the 200 feature means and of the 200 feature deviations."""
    df = wide_train(spark, data_dir)
    means = P.column_means(df, FEATURES).select(F.lit("mean").alias("stat"), F.col("mean").alias("x"))
    stds = P.column_stds(df, FEATURES).select(F.lit("std").alias("stat"), F.col("std").alias("x"))
    return P.histogram(means.unionByName(stds), "stat", "x", 10)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_balance(wide_train(spark, data_dir), "target").select(
        F.col("target").cast("int"), "count", "share"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(wide_train(spark, data_dir), ["target", *FEATURES])


def top_correlations(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return P.top_correlations(correlation_matrix(spark, data_dir), k)


def profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile report of the training table as a catalog table and return the
    column statistics. The tables are named ``wide_profile_<report>`` and replaced on a rerun."""
    from tabsmith.jobs.shape import table_shape

    def keep(name: str, report: DataFrame) -> DataFrame:
        report.write.mode("overwrite").saveAsTable(f"wide_profile_{name}")
        return spark.table(f"wide_profile_{name}")

    keep("shape", table_shape(spark, data_dir, ["wide_train"]))
    keep("means", column_means(spark, data_dir))
    keep("deviations", column_stds(spark, data_dir))
    keep("histogram", stat_histogram(spark, data_dir))
    keep("class_balance", class_balance(spark, data_dir))
    pairs = keep("correlations", correlation_matrix(spark, data_dir))
    keep("top_correlations", P.top_correlations(pairs))
    return keep("describe", describe(spark, data_dir))


def value_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature value of each row, how many rows of both tables share it exactly."""
    pool = pooled_frame(spark, data_dir)
    values = pool.select("ID_code", "is_train", F.posexplode(FE.feature_array(FEATURES)).alias("j", "v")).withColumn(
        "v", F.when(~F.isnan("v"), F.col("v")))
    counts = values.where(F.col("v").isNotNull()).groupBy("j", "v").agg(F.count("*").alias("n"))
    rows = values.join(counts, ["j", "v"], "left").groupBy("ID_code", "is_train").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "n"))), lambda x: x["n"]).alias("counts"))
    return pool.select("ID_code", "is_train", F.col("target").cast("int")).join(rows, ["ID_code", "is_train"])


def row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.row_stats(wide_train(spark, data_dir), "ID_code", FEATURES)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row (copies kept), features with nulls replaced by 0."""
    df = read_table(spark, data_dir, "wide_train")
    return FE.fill_missing(df, ["ID_code", "target"], FEATURES, 0.0)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = wide_train(spark, data_dir)
    fit = FE.fit_minmax(df, FEATURES)
    return df.select("ID_code", "target", FE.minmax_array(FEATURES, fit).alias("scaled"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = wide_train(spark, data_dir)
    fit = FE.fit_zscore(df, FEATURES)
    return df.select("ID_code", "target", FE.zscore_array(FEATURES, fit).alias("standardized"))


def pooled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    train = wide_train(spark, data_dir)
    score = read_distinct(spark, data_dir, "wide_score")
    return FE.stack_train_test(train, score)


def pooled_scaled(df: DataFrame, columns: list[str], fit_on_train_only: bool = False) -> DataFrame:
    """Append min-max and z-score copies of every feature, fitted on the pooled rows."""
    fit_rows = df.where("is_train") if fit_on_train_only else df
    mm = FE.fit_minmax(fit_rows, columns)
    zs = FE.fit_zscore(fit_rows, columns)
    return df.select(
        "ID_code", "is_train", F.col("target").cast("int"), FE.feature_array(columns).alias("features"),
        FE.minmax_array(columns, mm).alias("minmax"), FE.zscore_array(columns, zs).alias("zscore"),
    )


def pooled_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_scaled(pooled_frame(spark, data_dir), FEATURES)


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored rows of both tables, tagged, features matched by column name."""
    train = read_table(spark, data_dir, "wide_train")
    score = read_table(spark, data_dir, "wide_score")
    return FE.stack_train_test(train, score).select(
        "ID_code", "is_train", F.col("target").cast("int"), FE.feature_array(FEATURES).alias("features")
    )


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.8, seed: int = 0) -> DataFrame:
    df = wide_train(spark, data_dir).select("ID_code", "target")
    return S.holdout_split(df, "ID_code", test_size, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    df = wide_train(spark, data_dir).select("ID_code", "target")
    return S.stratified_folds(df, "ID_code", "target", k, 1001).select("ID_code", "target", "fold")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    df = wide_train(spark, data_dir).select("ID_code", "target")
    return S.balanced_weights(df, "target").select("ID_code", "target", "weight")


# ------------------------------------------------------------------ reference SQL

VALUE_COUNT_SQL = """
WITH pool AS (SELECT ID_code, TRUE AS is_train, target, """ + ", ".join(FEATURES) + """ FROM (SELECT DISTINCT * FROM wide_train)
  UNION ALL SELECT ID_code, FALSE, NULL, """ + ", ".join(FEATURES) + """ FROM (SELECT DISTINCT * FROM wide_score))
SELECT ID_code, is_train, CAST(target AS INTEGER) AS target, [""" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN count(*) OVER (PARTITION BY {c}) END" for c in FEATURES) + """] AS counts FROM pool"""

_D = "WITH d AS (SELECT DISTINCT * FROM wide_train) "


def _cols_sql(fmt: str, cols: list[str]) -> str:
    return " UNION ALL ".join(fmt.format(c=c) for c in cols)


DESCRIBE_SQL = _D + "SELECT * FROM (" + _cols_sql(
    "SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    "stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, "
    "quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM d",
    ["target", *FEATURES],
) + ")"
COLUMN_MEANS_SQL = _D + "SELECT * FROM (" + _cols_sql("SELECT '{c}' AS column_name, avg({c}) AS mean FROM d", FEATURES) + ")"
COLUMN_STDS_SQL = _D + "SELECT * FROM (" + _cols_sql("SELECT '{c}' AS column_name, stddev_samp({c}) AS std FROM d", FEATURES) + ")"
STAT_HISTOGRAM_SQL = (
    _D + ", v AS (" + _cols_sql("SELECT 'mean' AS stat, avg({c}) AS x FROM d", FEATURES) + " UNION ALL "
    + _cols_sql("SELECT 'std' AS stat, stddev_samp({c}) AS x FROM d", FEATURES) + "), "
    "b AS (SELECT stat, min(x) lo, max(x) hi FROM v WHERE x IS NOT NULL GROUP BY stat), "
    "binned AS (SELECT v.stat, CASE WHEN hi = lo THEN 1 ELSE least(10, floor((x - lo) / ((hi - lo) / 10)) + 1) END AS bin "
    "FROM v JOIN b USING (stat) WHERE x IS NOT NULL), "
    "c AS (SELECT stat, bin, count(*) n FROM binned GROUP BY stat, bin) "
    "SELECT b.stat, s.bin::INTEGER AS bin, lo + (s.bin - 1) * ((hi - lo) / 10) AS bin_lo, lo + s.bin * ((hi - lo) / 10) AS bin_hi, "
    "coalesce(c.n, 0)::BIGINT AS count FROM b CROSS JOIN range(1, 11) s(bin) LEFT JOIN c ON c.stat = b.stat AND c.bin = s.bin"
)
CLASS_BALANCE_SQL = _D + (
    "SELECT target::INTEGER AS target, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share "
    "FROM d WHERE target IS NOT NULL GROUP BY target"
)
_CORR_COLS = ["target", *FEATURES]
CORRELATION_MATRIX_SQL = (
    _D + ", l AS (SELECT ID_code, c, x FROM (SELECT ID_code, " + ", ".join(f"{c}::DOUBLE AS {c}" for c in _CORR_COLS)
    + " FROM d) UNPIVOT (x FOR c IN (" + ", ".join(_CORR_COLS) + "))), "
    "names AS (SELECT unnest([" + ", ".join(f"'{c}'" for c in _CORR_COLS) + "]) AS c), "
    "p1 AS (SELECT a.c AS col_a, b.c AS col_b, count(*) n, min(a.x) amin, max(a.x) amax, min(b.x) bmin, max(b.x) bmax, "
    "corr(a.x, b.x) r FROM l a JOIN l b ON a.ID_code = b.ID_code AND a.c <= b.c GROUP BY a.c, b.c), "
    "p AS (SELECT * FROM p1 UNION ALL SELECT col_b, col_a, n, bmin, bmax, amin, amax, r FROM p1 WHERE col_a < col_b) "
    "SELECT x.c AS col_a, y.c AS col_b, CASE WHEN p.n IS NULL OR p.n < 2 OR amin = amax OR bmin = bmax THEN NULL "
    "ELSE greatest(-1.0, least(1.0, r)) END AS corr "
    "FROM names x CROSS JOIN names y LEFT JOIN p ON p.col_a = x.c AND p.col_b = y.c"
)
TOP_CORRELATIONS_SQL = (
    "WITH m AS (" + CORRELATION_MATRIX_SQL + ") "
    "SELECT (row_number() OVER (ORDER BY abs(corr) DESC, col_a, col_b))::INTEGER AS rank, col_a, col_b, corr "
    "FROM m WHERE col_a <> col_b AND corr IS NOT NULL ORDER BY rank LIMIT 30"
)
ROW_STATS_SQL = (
    _D + ", l AS (SELECT ID_code, x FROM (SELECT ID_code, " + ", ".join(FEATURES) + " FROM d) "
    "UNPIVOT (x FOR c IN (" + ", ".join(FEATURES) + "))), "
    "m AS (SELECT ID_code, count(x) n, sum(x) s, min(x) mn, max(x) mx, avg(x) mean, median(x) med FROM l GROUP BY ID_code), "
    "c AS (SELECT l.ID_code, avg(power(x - mean, 2)) m2, avg(power(x - mean, 3)) m3, avg(power(x - mean, 4)) m4 "
    "FROM l JOIN m USING (ID_code) GROUP BY l.ID_code) "
    "SELECT ID_code, s AS sum, mn AS min, mx AS max, mean, CASE WHEN n >= 2 THEN sqrt(m2 * n / (n - 1)) END AS std, "
    "CASE WHEN n >= 3 THEN CASE WHEN mx = mn THEN 0.0 ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END END AS skew, "
    "CASE WHEN n >= 4 THEN CASE WHEN mx = mn THEN 0.0 ELSE ((n + 1) * (m4 / power(m2, 2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END END AS kurt, "
    "med FROM m JOIN c USING (ID_code)"
)
FILL_MISSING_SQL = (
    "SELECT ID_code, target, [" + ", ".join(f"coalesce({c}, 0.0)::DOUBLE" for c in FEATURES) + "] AS features FROM wide_train"
)
MINMAX_SQL = _D + ", s AS (SELECT " + ", ".join(f"min({c}) lo{j}, max({c}) hi{j}" for j, c in enumerate(FEATURES)) + " FROM d) " + (
    "SELECT ID_code, target, [" + ", ".join(
        f"CASE WHEN hi{j} = lo{j} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - lo{j}) / (hi{j} - lo{j}) END"
        for j, c in enumerate(FEATURES)) + "] AS scaled FROM d, s"
)
ZSCORE_SQL = _D + ", s AS (SELECT " + ", ".join(f"avg({c}) m{j}, stddev_pop({c}) s{j}" for j, c in enumerate(FEATURES)) + " FROM d) " + (
    "SELECT ID_code, target, [" + ", ".join(
        f"CASE WHEN s{j} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - m{j}) / s{j} END"
        for j, c in enumerate(FEATURES)) + "] AS standardized FROM d, s"
)
POOLED_SQL = (
    "WITH d AS (SELECT DISTINCT ID_code, true AS is_train, target, " + ", ".join(FEATURES) + " FROM wide_train "
    "UNION ALL SELECT DISTINCT ID_code, false AS is_train, NULL::INTEGER AS target, " + ", ".join(FEATURES) + " FROM wide_score), "
    "s AS (SELECT " + ", ".join(f"min({c}) lo{j}, max({c}) hi{j}, avg({c}) m{j}, stddev_pop({c}) s{j}" for j, c in enumerate(FEATURES))
    + " FROM d) SELECT ID_code, is_train, target, [" + ", ".join(f"{c}::DOUBLE" for c in FEATURES) + "] AS features, ["
    + ", ".join(f"CASE WHEN hi{j} = lo{j} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - lo{j}) / (hi{j} - lo{j}) END"
                for j, c in enumerate(FEATURES)) + "] AS minmax, ["
    + ", ".join(f"CASE WHEN s{j} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - m{j}) / s{j} END"
                for j, c in enumerate(FEATURES)) + "] AS zscore FROM d, s"
)
UNION_SQL = (
    "SELECT ID_code, true AS is_train, target, [" + ", ".join(f"{c}::DOUBLE" for c in FEATURES) + "] AS features FROM wide_train "
    "UNION ALL SELECT ID_code, false, NULL::INTEGER, [" + ", ".join(f"{c}::DOUBLE" for c in FEATURES) + "] FROM wide_score"
)
_H = "('0x' || substr(md5('{seed}:' || ID_code), 1, 15))::BIGINT"
HOLDOUT_SQL = (
    "WITH d AS (SELECT DISTINCT ID_code, target FROM wide_train), "
    "r AS (SELECT *, row_number() OVER (ORDER BY " + _H.format(seed=0) + ", ID_code) rk, count(*) OVER () n FROM d) "
    "SELECT ID_code, target, rk <= ceil(n * 0.8::DECIMAL(18, 6)) AS is_test FROM r"
)
FOLDS_SQL = (
    "WITH d AS (SELECT DISTINCT ID_code, target FROM wide_train) "
    "SELECT ID_code, target, ((row_number() OVER (PARTITION BY target ORDER BY " + _H.format(seed=1001)
    + ", ID_code) - 1) % 5)::INTEGER AS fold FROM d"
)
WEIGHTS_SQL = (
    "WITH d AS (SELECT DISTINCT ID_code, target FROM wide_train), c AS (SELECT target, count(*) ny FROM d GROUP BY target) "
    "SELECT ID_code, d.target, (SELECT count(*) FROM d) / ((SELECT count(*) FROM c) * ny)::DOUBLE AS weight "
    "FROM d JOIN c USING (target)"
)
