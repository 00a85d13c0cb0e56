"""Warehouse-wide KPIs over all order lines, including those with unknown dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions import measures
from ordermart.plans.star import Star
from ordermart.sources.tables import Source


def total_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return total sales across all order lines."""
    return Star(spark, source).fact.agg(measures.total_sales())


def total_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return total profit across all order lines, net of losses."""
    return Star(spark, source).fact.agg(measures.total_profit())


def total_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total number of units sold."""
    return Star(spark, source).fact.agg(measures.total_quantity())


def average_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean discount per order line, not weighted by sales."""
    return Star(spark, source).fact.agg(
        measures.mean_discount().alias("average_discount")
    )


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders, sales, profit, units, average discount and margin as one row, in one scan."""
    kpis = Star(spark, source).fact.agg(
        measures.order_count("total_orders"),
        measures.total_sales(),
        measures.total_profit(),
        measures.total_quantity(),
        measures.mean_discount().alias("average_discount"),
    )
    return kpis.select("*", measures.profit_margin())
