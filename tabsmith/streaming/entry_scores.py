"""Running per-entry hit counts and accuracy over prediction rows as they arrive.

Rows may arrive days late and repeated rows may be re-sent much later, so the
stream keeps exact state: a de-duplication on (entry_id, row_key) with no
watermark (nothing is ever dropped as late), followed by a per-entry aggregate.
Progress and state live in the checkpoint folder, so a stopped job resumes where it
left off with no row lost or counted twice. Each micro-batch rewrites the result
table with the complete current aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = ("entry_id bigint, model_family string, row_key string, label int, score double, predicted int, "
                "submitted_at timestamp")


def running_scores(stream: DataFrame) -> DataFrame:
    distinct = stream.dropDuplicates(["entry_id", "row_key"])
    return distinct.groupBy("entry_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum((F.col("predicted") == F.col("label")).cast("long")).cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def run(spark: SparkSession, source: str, checkpoint: str, result_path: str, max_files: int = 1) -> None:
    """Process every file now in ``source`` (a folder of Parquet files), then stop.

    Calling it again after more files landed continues from ``checkpoint``.
    """
    stream = spark.readStream.schema(ENTRY_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    q = (running_scores(stream).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
