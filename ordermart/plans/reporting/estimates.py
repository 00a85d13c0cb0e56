"""Sketch-based approximate metrics, for queries where an exact result needs a full fact shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import line_count
from ordermart.model import MEASURES, QUARTILES
from ordermart.operators.reshape import unpivot_entries
from ordermart.plans.star import Star
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Warehouse

MONTHLY_SKETCHES = "monthly_sketches"

# 2 ** 15 registers give distinct counts a standard error of 0.6%, at 16 kB per month and category.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quartile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
# A type wide enough for all four measures.
_COMMON_MEASURE_TYPE = "decimal(14,4)"


def approx_distinct_rollup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers per category, by month, by year and overall.

    Exact distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch per
    month and category is written to ``monthly_sketches``, and all estimates derive from that table.
    """
    lines_df = Star(spark, source).lines("order_date", "category")
    month = F.trunc("order_date", "month").alias("month")
    sketches_df = lines_df.groupBy(month, "category").agg(
        line_count(),
        F.hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        F.hll_sketch_agg("customer_key", _HLL_LG_CONFIG_K).alias("customers"),
    )
    return roll_up_sketches(
        Warehouse(spark, target).replace(MONTHLY_SKETCHES, sketches_df)
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches from any number of loads into monthly, yearly and overall counts."""
    year, month = F.year("month"), F.month("month")
    periods = (
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        sketches_df.withColumn("period_label", F.explode(F.array(*periods)))
        .groupBy("period_label", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_measure_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate quartiles and the exact count, min and max per category and measure."""
    probs = list(QUARTILES.values())
    aggs_by_measure = {
        name: [
            F.count(name).alias("value_count"),
            F.min(name).cast(_COMMON_MEASURE_TYPE).alias("min_value"),
            F.percentile_approx(
                F.col(name).cast("double"), probs, _RANK_ACCURACY
            ).alias("found"),
            F.max(name).cast(_COMMON_MEASURE_TYPE).alias("max_value"),
        ]
        for name in MEASURES
    }
    by_category = Star(spark, source).lines("category").groupBy("category")
    quartile_cols = (
        F.col("found")[i].cast(_COMMON_MEASURE_TYPE).alias(name)
        for i, name in enumerate(QUARTILES)
    )
    return by_category.agg(unpivot_entries("measure_name", aggs_by_measure)).select(
        "category",
        "measure_name",
        "value_count",
        "min_value",
        *quartile_cols,
        "max_value",
    )
