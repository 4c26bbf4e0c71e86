"""Small column-expression helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def feature_names(prefix: str = "var_", n: int = 200) -> list[str]:
    return [f"{prefix}{j}" for j in range(n)]
