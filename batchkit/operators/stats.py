"""Whole-table statistics and seeded random columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchkit.functions.draws import exponential


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: ``n`` non-null values, their ``mean`` and ``total`` in double precision."""
    value = F.col(col).cast("double")
    return df.agg(F.count(value).cast("bigint").alias("n"), F.avg(value).alias("mean"), F.sum(value).alias("total"))


def add_exponential_column(df: DataFrame, key_col: str, mean: float = 1.0, seed: int = 2,
                           out_col: str = "sample") -> DataFrame:
    """Add an exponential draw with ``mean`` that depends only on ``seed`` and the key."""
    return df.withColumn(out_col, exponential(seed, "exponential", mean, F.col(key_col)))
