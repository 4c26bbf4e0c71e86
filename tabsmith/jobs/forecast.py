"""Forecast of the time left until the next failure, from the acoustic signal."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.jobs.signal import in_segments, signal
from tabsmith.operators.ordering import exclusive_running_sum
from tabsmith.session import workspace

FOLDS = 5
PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
FEATURES = ["mean", "deviation", "lowest", "highest", "loudness", "roughness", *[f"p{round(100 * q)}" for q in PERCENTILES]]


def segment_features(readings: DataFrame, rows_per_segment: int = 150_000) -> DataFrame:
    """One row per complete segment: ``actual``, the time to failure at its last reading, and
    features of its amplitudes. Null amplitudes are ignored; a segment without any has zeros."""
    a = F.col("acoustic_data").cast("double")
    stats = in_segments(readings, rows_per_segment).groupBy("series_id", "segment").agg(
        F.max_by("time_to_failure", "position").alias("actual"),
        F.avg(a).alias("mean"), F.stddev_pop(a).alias("deviation"), F.min(a).alias("lowest"), F.max(a).alias("highest"),
        F.avg(F.abs(a)).alias("loudness"), F.avg(F.sqrt(F.abs(a))).alias("roughness"),
        F.percentile_approx(a, PERCENTILES, 10_000).alias("_p"),
    )
    points = {f"p{round(100 * q)}": F.col("_p")[i] for i, q in enumerate(PERCENTILES)}
    return stats.withColumns(points).drop("_p").fillna(0.0, FEATURES)


def deal_recordings(segments: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each recording's ``fold``: recordings take folds in turn, in order of their ids, so none
    stays empty while recordings last."""
    recordings = segments.select("series_id").distinct().select("series_id", F.lit(0).alias("_all"), F.lit(1).alias("_one"))
    numbered = exclusive_running_sum(recordings, ["_all"], "series_id", "_one", "_before")
    return numbered.select("series_id", (F.col("_before") % folds).cast("int").alias("fold"))


def forecast(spark: SparkSession, readings: DataFrame, work: str, rows_per_segment: int = 150_000, folds: int = FOLDS) -> DataFrame:
    """Predict each segment's time to failure by a random forest fitted on the other folds.

    Writes the features to ``work``/features, and to ``work``/errors the mean absolute error
    beside that of always predicting the training mean. ``predicted`` is null where no other
    fold has a segment with a known time."""
    segment_features(readings, rows_per_segment).write.parquet(f"{work}/segments")
    found = spark.read.parquet(f"{work}/segments")
    found.join(deal_recordings(found, folds), "series_id").write.parquet(f"{work}/features")
    rows = spark.read.parquet(f"{work}/features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(rows)
    known = vectors.where("actual is not null")
    sums = {r[0]: (r[1], r[2]) for r in known.groupBy("fold").agg(F.count("*"), F.sum("actual")).collect()}
    scored = vectors.select("series_id", "segment", "fold", "actual", F.lit(None).cast("double").alias("predicted"),
                            F.lit(None).cast("double").alias("mean_of_others")).limit(0)
    for fold in range(folds):
        part = vectors.where(F.col("fold") == fold)
        others = [v for f, v in sums.items() if f != fold]
        if others:
            forest = RandomForestRegressor(featuresCol="x", labelCol="actual", predictionCol="predicted", numTrees=50, maxDepth=6, seed=1)
            part = forest.fit(known.where(F.col("fold") != fold)).transform(part)
            mean = sum(s for _, s in others) / sum(n for n, _ in others)
        else:
            part, mean = part.withColumn("predicted", F.lit(None).cast("double")), None
        scored = scored.unionByName(part.select("series_id", "segment", "fold", "actual", "predicted", F.lit(mean).cast("double").alias("mean_of_others")))
    scored.write.parquet(f"{work}/forecast")
    scored = spark.read.parquet(f"{work}/forecast")
    scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mean_absolute_error"),
               F.avg(F.abs(F.col("actual") - F.col("mean_of_others"))).alias("error_of_mean")).write.parquet(f"{work}/errors")
    return scored.drop("mean_of_others")


def failure_forecast(spark: SparkSession, data_dir: str, rows_per_segment: int = 150_000) -> DataFrame:
    """Time to failure of every complete segment, predicted from other recordings only."""
    return forecast(spark, signal(spark, data_dir), workspace(spark, "failure_forecast"), rows_per_segment)
