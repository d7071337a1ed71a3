"""Approximate summaries with stated error bounds, computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per key (relative standard deviation ``rsd``).

    The sketch is merged across map partitions, so a hot key costs one
    fixed-size register array per partition, not its rows.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(f"approx_{value}"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per key; rank error at most n / ``accuracy``."""
    q = F.percentile_approx(value, probs, accuracy)
    return df.groupBy(*keys).agg(q.alias("_q"))


def frequent_items(df: DataFrame, keys: list[str], item: list[str], support: float) -> DataFrame:
    """Items whose count is at least ``support`` of their key's rows.

    Counting distinct items is one partially-aggregated pass: each map
    partition sends one running count per item it saw, so the exchange is
    bounded by the number of distinct items, and the counts are exact.
    """
    counts = df.groupBy(*keys, *item).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumn("_n", total).where(F.col("count") >= F.col("_n") * support).drop("_n")
