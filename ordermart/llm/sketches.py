"""Quantile sketches stored as bucket counts, based on DDSketch (Masson et al., VLDB 2019).

Bucket boundaries are powers of a fixed ratio, which bounds the relative error of every quantile.
Sketches are merged by summing counts. The result does not depend on row order, the number of tasks
or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.005
# Smaller values are treated as zero, which limits a sketch to a few thousand buckets.
_MIN_VALUE = 1e-6
_BUCKET_RATIO = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def build_quantile_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sketch the non-negative ``value`` column per key as rows of keys, ``value`` and ``count``."""
    upper_bound = F.pow(_BUCKET_RATIO, F.ceil(F.log(_BUCKET_RATIO, "value")))
    bucket_value = F.when(
        F.col("value") >= _MIN_VALUE, 2 * upper_bound / (1 + _BUCKET_RATIO)
    ).otherwise(0.0)
    return df.dropna(subset="value").groupBy(*keys, bucket_value.alias("value")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "value").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate each named quantile per key as the smallest value whose CDF reaches it."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("value")) / F.sum("count").over(
        key_window
    )
    quantile_cols = [
        F.min(F.when(F.col("reached") >= probability, F.col("value"))).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        merge(sketches_df, keys)
        .withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(*quantile_cols)
    )
