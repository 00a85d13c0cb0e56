"""Customer sales and revenue concentration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    TOTAL_TYPE,
    order_count,
    percent,
    ratio,
    total_profit,
    total_sales,
)
from ordermart.model import CUSTOMER
from ordermart.plans.analytics.comparisons import (
    TOP_N,
    Average,
    share_of_sales,
    get_top_n,
)
from ordermart.plans.star import Star
from ordermart.sources.tables import Source

# Grouping columns for customer reports. Customers with the same name and segment are combined.
CUSTOMER_ATTRIBUTES = ("customer_name", "segment")


def top_customers_by_sales(
    spark: SparkSession, source: Source, top_n: int = TOP_N
) -> DataFrame:
    """Return the top customers by total sales."""
    customers = Star(spark, source).totals(CUSTOMER_ATTRIBUTES, total_sales())
    return get_top_n(customers, top_n, F.desc("total_sales"), *CUSTOMER_ATTRIBUTES)


def top_customers_by_profit(
    spark: SparkSession, source: Source, top_n: int = TOP_N
) -> DataFrame:
    """Return the top customers by total profit."""
    customers = Star(spark, source).totals(CUSTOMER_ATTRIBUTES, total_profit())
    return get_top_n(customers, top_n, F.desc("total_profit"), *CUSTOMER_ATTRIBUTES)


def sales_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, sales, profit and share of sales per customer segment."""
    lines = Star(spark, source).lines("segment")
    segments = lines.groupBy("segment").agg(
        order_count(), total_sales(), total_profit()
    )
    return segments.select("*", share_of_sales()).orderBy(
        F.desc("total_sales"), "segment"
    )


def high_value_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with above-average sales, along with that average.

    The average covers only accounts that have purchases.
    """
    star = Star(spark, source)
    totals = star.totals_per_key(CUSTOMER.link, total_sales(), total_profit())
    accounts = star.describe(totals, *CUSTOMER_ATTRIBUTES)
    # total_profit is never null. Referencing it in both the subquery and the main query lets them
    # share one scan of the fact table.
    average = Average(accounts.filter("total_profit IS NOT NULL"), "total_sales")
    above_average = accounts.filter(average.is_below("total_sales")).select(
        "customer_key",
        *CUSTOMER_ATTRIBUTES,
        "total_sales",
        "total_profit",
        ratio(average.sum, average.count).alias("avg_customer_sales"),
    )
    return above_average.orderBy(F.desc("total_sales"), "customer_key")


def customers_above_avg_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers, grouped by name and segment, with above-average sales.

    The average is computed per customer key in the fact table.
    """
    star = Star(spark, source)
    sales_by_key = star.totals_per_key(CUSTOMER.link, total_sales())
    customers = star.roll_up(sales_by_key, CUSTOMER_ATTRIBUTES)
    above_average = customers.filter(
        Average(sales_by_key, "total_sales").is_below("total_sales")
    )
    return above_average.orderBy(F.desc("total_sales"), *CUSTOMER_ATTRIBUTES)


def top_customer_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue concentration as the top ten customers' share of total sales."""
    customers = Star(spark, source).totals(CUSTOMER_ATTRIBUTES, total_sales())
    sales = F.sum("total_sales").cast(TOTAL_TYPE)
    top_sales = customers.orderBy(F.desc("total_sales")).limit(10).agg(sales).scalar()
    return (
        customers.agg(F.count("*").alias("customer_count"), sales.alias("total_sales"))
        .withColumn("top10_sales", top_sales)
        .withColumn(
            "top10_share_pct", percent(F.col("top10_sales"), F.col("total_sales"))
        )
    )
