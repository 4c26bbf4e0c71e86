"""Shape of each toolkit table: stored rows, distinct rows and columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.sources.tables import COPY_KEYS, TABLES, read_table


def table_shape_of(df: DataFrame, name: str) -> DataFrame:
    """One row: stored rows, distinct rows (copies once), column count and names.

    Copies share the table's copy key, so one grouped pass by that key yields both
    counts: the sum of group sizes and the number of groups.
    """
    keys = COPY_KEYS.get(name) or df.columns
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    names = F.array(*[F.lit(c) for c in df.columns])
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    ).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        F.lit(len(df.columns)).cast("int").alias("columns"), names.alias("column_names"),
    )


def table_shape(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    parts = [table_shape_of(read_table(spark, data_dir, t), t) for t in (tables or TABLES)]
    return reduce(DataFrame.unionByName, parts)
