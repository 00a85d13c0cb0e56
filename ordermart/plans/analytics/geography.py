"""Sales reports by state and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import total_profit, total_sales
from ordermart.plans.analytics.comparisons import TOP_N, share_of_sales, get_top_n
from ordermart.plans.star import Star
from ordermart.sources.tables import Source


def sales_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, profit, share of sales and a net loss flag per state."""
    states = Star(spark, source).totals(["state"], total_sales(), total_profit())
    net_loss = (F.col("total_profit") < 0).alias("is_net_loss")
    return states.select("*", share_of_sales(), net_loss).orderBy(
        F.desc("total_sales"), "state"
    )


def top_cities_by_sales(
    spark: SparkSession, source: Source, top_n: int = TOP_N
) -> DataFrame:
    """Return the top cities by sales. Same-named cities in different states rank separately."""
    cities = Star(spark, source).totals(["city", "state"], total_sales())
    return get_top_n(cities, top_n, F.desc("total_sales"), "city", "state")
