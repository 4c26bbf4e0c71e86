"""Warehouse tables kept current while upload folders receive files.

Each event says that the file at ``path`` now holds ``body``. Events may arrive in any
order. Every micro-batch adds its events to a log and rebuilds the tables that they touch
from the latest version of each file, so the order of arrival never changes the result.
A batch that is run again after a stop writes the same part of the log once more, in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.sources import landing, warehouse

EVENT_SCHEMA = "file_id bigint, path string, modified_at timestamp, landed_at timestamp, size_bytes bigint, body string"
TARGET = ["dataset", "table_name"]


def training_files(events: DataFrame) -> DataFrame:
    """The events' listed training files with the table that each goes to."""
    return landing.routing(landing.listed(events)).where(F.col("file_name").contains("train"))


def apply_batch(batch: DataFrame, epoch: int, state: str) -> None:
    """Log one batch of events and rebuild the tables they belong to."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{state}/events/epoch={epoch}")
    touched = training_files(spark.read.schema(EVENT_SCHEMA).parquet(f"{state}/events/epoch={epoch}")).select(*TARGET).distinct()
    log = training_files(spark.read.schema(EVENT_SCHEMA).parquet(f"{state}/events/epoch=*"))
    current = landing.snapshot(log.join(touched, TARGET, "left_semi"))
    work = f"{state}/parsed/epoch={epoch}"
    # A batch that is run again gets a folder of its own for the files.
    root = landing.write_files(spark, current, f"{work}/landing-{uuid.uuid4().hex[:12]}")
    tables = warehouse.load_routed(spark, current, root, work, f"{state}/warehouse")
    tables.write.mode("overwrite").parquet(f"{state}/tables/epoch={epoch}")


def table_report(spark: SparkSession, state: str) -> DataFrame:
    """The latest count of each table: dataset, table_name, files, row_count, rejected."""
    reports = spark.read.parquet(f"{state}/tables")
    latest = Window.partitionBy(*TARGET).orderBy(F.col("epoch").desc())
    return reports.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "epoch")


def run(spark: SparkSession, source: str, state: str, max_files: int = 1) -> None:
    """Apply every event file now in ``source`` (a folder of Parquet files), then stop.

    Calling it again with the same ``state`` folder continues where the last run ended."""
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
    query = (events.writeStream.foreachBatch(lambda batch, epoch: apply_batch(batch, epoch, state))
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    # The batches ran in a session of their own; this one may still know the replaced tables' files.
    for table in table_report(spark, state).select(*TARGET).collect():
        name = warehouse.table_ident(*table)
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
