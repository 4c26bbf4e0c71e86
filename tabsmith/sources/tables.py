"""Readers for the toolkit's tables, stored as one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column sets whose equality marks two rows of a table as copies of each other.
COPY_KEYS = {
    "quake_signal": ["series_id", "position"],
    "passenger_train": ["PassengerId"],
    "passenger_score": ["PassengerId"],
    "wide_train": ["ID_code"],
    "wide_score": ["ID_code"],
    "entry_predictions": ["entry_id", "row_key"],
    "landing_files": ["file_id"],
}

TABLES = list(COPY_KEYS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated copies of rows. Rows sharing the copy key are exact copies, so
    deduplicating on the key alone is equivalent to a full ``distinct`` while hashing
    fewer bytes in the shuffle."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.distinct()


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, name), name)
