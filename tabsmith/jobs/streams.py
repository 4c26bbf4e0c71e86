"""Streaming jobs: entry scores and warehouse tables kept current while rows and files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.session import workspace
from tabsmith.sources.tables import read_table
from tabsmith.streaming import entry_scores, folder_ingest


def land_in_arrival_order(df: DataFrame, folder: str, files: int, start: int, stop: int, time_col: str = "submitted_at") -> None:
    """Write the rows of arrival slices [start, stop) as separate Parquet files."""
    # Arrival slices by time: equal-width ranges of the time, computed per row.
    bounds = df.agg(F.min(time_col).cast("double").alias("lo"), F.max(time_col).cast("double").alias("hi")).collect()[0]
    width = max((bounds.hi - bounds.lo) / files, 1e-6)
    slice_no = F.least(F.floor((F.col(time_col).cast("double") - F.lit(bounds.lo)) / F.lit(width)), F.lit(files - 1))
    sliced = df.withColumn("_slice", slice_no.cast("int") + 1)
    for i in range(start, stop):
        sliced.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def entry_scores_stream(spark: SparkSession, data_dir: str, files: int = 6) -> DataFrame:
    """Stream the prediction rows in arrival order, stopping halfway and resuming from the
    checkpoint; the final table holds rows, correct and accuracy per entry."""
    work = workspace(spark, "entry_scores_stream")
    source, ckpt, result = f"{work}/landing", f"{work}/checkpoint", f"{work}/result"
    rows = read_table(spark, data_dir, "entry_predictions")
    land_in_arrival_order(rows, source, files, 0, files // 2)
    entry_scores.run(spark, source, ckpt, result)
    land_in_arrival_order(rows, source, files, files // 2, files)
    entry_scores.run(spark, source, ckpt, result)
    return spark.read.parquet(result).select("entry_id", "rows", "correct", "accuracy")


def ingest_folder_stream(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Stream the uploaded files by their time of change, so that some land late; stop halfway
    and resume. The tables and the report equal those of a load of the whole folder."""
    work = workspace(spark, "ingest_folder_stream")
    source, state = f"{work}/landing", f"{work}/state"
    uploads = read_table(spark, data_dir, "landing_files")
    land_in_arrival_order(uploads, source, files, 0, files // 2, "modified_at")
    folder_ingest.run(spark, source, state)
    land_in_arrival_order(uploads, source, files, files // 2, files, "modified_at")
    folder_ingest.run(spark, source, state)
    return folder_ingest.table_report(spark, state)


ENTRY_SCORES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM entry_predictions) SELECT entry_id, count(*)::BIGINT AS rows, "
    "sum(CASE WHEN predicted = label THEN 1 ELSE 0 END)::BIGINT AS correct, "
    "sum(CASE WHEN predicted = label THEN 1 ELSE 0 END)::DOUBLE / count(*) AS accuracy FROM d GROUP BY entry_id"
)
