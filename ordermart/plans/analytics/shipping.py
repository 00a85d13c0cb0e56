"""Sales and time-to-ship analyses by ship mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import order_count, total_profit, total_sales
from ordermart.plans.star import Star
from ordermart.sources.tables import Source


def sales_by_ship_mode(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, sales and profit per ship mode. An order counts in each mode it uses."""
    lines = Star(spark, source).lines("ship_mode")
    mode_totals = lines.groupBy("ship_mode").agg(
        order_count(), total_sales(), total_profit()
    )
    return mode_totals.orderBy(F.desc("total_sales"), "ship_mode")


def shipping_days_by_mode(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average days from order to shipment per line, by ship mode, fastest first."""
    lines = Star(spark, source).lines("ship_mode", "order_date", "ship_date")
    avg_days = F.avg(F.datediff("ship_date", "order_date")).alias("avg_shipping_days")
    return (
        lines.groupBy("ship_mode")
        .agg(avg_days)
        .orderBy("avg_shipping_days", "ship_mode")
    )
