"""Exact descriptive statistics, without a global sort or collecting a column in one task.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module uses
radix selection instead: a histogram of the leading digit determines the first digit of the value at
a given rank, a histogram of the values with that prefix determines the second, and so on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    WHOLE_NUMBER_TYPE,
    centred_cross_product_sum,
    ratio,
)
from ordermart.sources.scratch import Scratch, materialize

# Values are split into three 16-bit digits, so each histogram has at most 65,536 rows.
_RADIX_BITS = 16
_RADIX_DIGITS = 3


def compute_exact_statistics(
    df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics per column. Values must be integers of at most 48 bits.

    Returns one row for each column with non-null values: ``name``, ``value_count``, ``min_value``,
    ``max_value``, ``mean_value``, the sample ``std_dev``, and the named quantiles, linearly
    interpolated between adjacent values.
    """
    values = df.unpivot([], df.columns, "name", "value").dropna()
    with Scratch(df.sparkSession) as scratch:
        counts = scratch.keep(values.groupBy("name", "value").count())
        return materialize(
            _compute_moments(counts).join(_compute_quantiles(counts, quantiles), "name")
        )


def _compute_moments(counts: DataFrame) -> DataFrame:
    weighted = F.col("value").cast(WHOLE_NUMBER_TYPE) * F.col("count")
    sums = counts.groupBy("name").agg(
        F.sum("count").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(weighted).alias("sum"),
        F.sum(weighted * F.col("value")).alias("squares"),
    )
    n = F.col("value_count")
    sum_sq_dev = centred_cross_product_sum("value_count", "sum", "sum", "squares")
    return sums.withColumns(
        {
            "mean_value": ratio(F.col("sum"), n),
            "std_dev": F.sqrt(ratio(sum_sq_dev, n - 1)),
        }
    ).drop("sum", "squares")


def _compute_quantiles(counts: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    sizes = counts.groupBy("name").agg(F.sum("count").alias("size"))
    positions = sizes.select(
        "*", F.explode(F.lit(list(quantiles.values()))).alias("share")
    )
    positions = positions.selectExpr("name", "share", "share * (size - 1) AS place")
    target_ranks = positions.selectExpr(
        "*", "explode(sequence(floor(place), ceil(place))) AS rank"
    )
    neighbours = _values_at_ranks(counts, target_ranks).groupBy(
        "name", "share", "place"
    )
    interpolated = F.expr(
        "min(value) + (max(value) - min(value)) * (place - floor(place)) AS value"
    )
    quantile_cols = (
        F.max(F.when(F.col("share") == probability, F.col("value"))).alias(name)
        for name, probability in quantiles.items()
    )
    return neighbours.agg(interpolated).groupBy("name").agg(*quantile_cols)


def _values_at_ranks(counts: DataFrame, target_ranks: DataFrame) -> DataFrame:
    """Add the ``value`` for each ``name`` and zero-based ``rank`` in ``target_ranks``."""
    target_cols = target_ranks.columns
    running_total = F.sum("count").over(
        Window.partitionBy(*target_cols).orderBy("digits")
    )
    # ``digits`` is the prefix resolved so far; ``skip`` is the rank among values with that prefix.
    prefixes = target_ranks.withColumn("skip", F.col("rank"))
    for digit in reversed(range(_RADIX_DIGITS)):
        with_prefix = counts.withColumn(
            "digits", F.shiftright("value", _RADIX_BITS * (digit + 1))
        )
        # Safe to broadcast: there are at most two target ranks per column and quantile.
        join_keys = ["name", "digits"] if "digits" in prefixes.columns else ["name"]
        candidates = with_prefix.join(F.broadcast(prefixes), join_keys)
        next_prefix = F.shiftright("value", _RADIX_BITS * digit).alias("digits")
        histogram = candidates.groupBy(*target_cols, "skip", next_prefix).agg(
            F.sum("count").alias("count")
        )
        prefixes = (
            histogram.withColumn("skip", F.col("skip") - running_total + F.col("count"))
            .filter("skip >= 0 AND skip < count")
            .drop("count")
        )
    return prefixes.select(*target_cols, F.col("digits").alias("value"))
