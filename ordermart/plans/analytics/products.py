"""Sales and profitability analyses by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    TOTAL_TYPE,
    line_count,
    percent,
    profit_margin,
    total_profit,
    total_sales,
)
from ordermart.model import PRODUCT
from ordermart.plans.analytics.comparisons import TOP_N, Average, get_top_n
from ordermart.plans.star import Star
from ordermart.sources.tables import Source

# Product grouping columns. Dimension members that differ only by ID are aggregated together.
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")

# Inclusive high-profit thresholds for a product's total and for a single order line.
HIGH_PRODUCT_PROFIT = 50
HIGH_LINE_PROFIT = 20


def top_products_by_sales(
    spark: SparkSession, source: Source, top_n: int = TOP_N
) -> DataFrame:
    """Return the top ``top_n`` products by total sales."""
    product_totals = Star(spark, source).totals(PRODUCT_ATTRIBUTES, total_sales())
    return get_top_n(product_totals, top_n, F.desc("total_sales"), *PRODUCT_ATTRIBUTES)


def top_products_by_profit(
    spark: SparkSession, source: Source, top_n: int = TOP_N
) -> DataFrame:
    """Return the top ``top_n`` products by total profit."""
    product_totals = Star(spark, source).totals(PRODUCT_ATTRIBUTES, total_profit())
    return get_top_n(product_totals, top_n, F.desc("total_profit"), *PRODUCT_ATTRIBUTES)


def loss_making_products(
    spark: SparkSession, source: Source, top_n: int = TOP_N
) -> DataFrame:
    """Return up to ``top_n`` products with negative total profit, largest loss first."""
    product_totals = Star(spark, source).totals(
        PRODUCT_ATTRIBUTES, total_sales(), total_profit()
    )
    return get_top_n(
        product_totals.filter("total_profit < 0"),
        top_n,
        "total_profit",
        *PRODUCT_ATTRIBUTES,
    )


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, profit and margin per category, highest sales first."""
    category_totals = Star(spark, source).totals(
        ["category"], total_sales(), total_profit()
    )
    return category_totals.select("*", profit_margin()).orderBy(
        F.desc("total_sales"), "category"
    )


def profit_by_sub_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and profit per sub-category, lowest profit first."""
    group_cols = ["category", "sub_category"]
    totals = Star(spark, source).totals(group_cols, total_sales(), total_profit())
    return totals.orderBy("total_profit", *group_cols)


def product_profit_rank(
    spark: SparkSession, source: Source, ranks: int = 3
) -> DataFrame:
    """Return the most profitable product keys in each category, with rank and profit class.

    Ties share a rank, so a category can have more rows than ``ranks``. Spark applies the rank limit
    within each task before the shuffle, so a large category is never shuffled in full to one task.
    """
    star = Star(spark, source)
    totals = star.totals_per_key(PRODUCT.link, total_sales(), total_profit())
    profit = F.col("total_profit")
    profit_class = (
        F.when(profit < 0, "Loss")
        .when(profit < HIGH_PRODUCT_PROFIT, "Low Profit")
        .otherwise("High Profit")
    )
    ranked = star.describe(totals, *PRODUCT_ATTRIBUTES).select(
        "product_key",
        "category",
        "sub_category",
        "product_name",
        "total_sales",
        "total_profit",
        profit_class.alias("profit_class"),
        F.rank()
        .over(Window.partitionBy("category").orderBy(profit.desc()))
        .alias("profit_rank"),
    )
    top_ranked = ranked.filter(F.col("profit_rank") <= ranks)
    return top_ranked.orderBy("category", "profit_rank", "product_key")


def products_above_avg_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return (product name, category) pairs with sales above the average per product key."""
    star = Star(spark, source)
    key_totals = star.totals_per_key(PRODUCT.link, total_sales())
    product_totals = star.roll_up(key_totals, ["product_name", "category"])
    above_avg = product_totals.filter(
        Average(key_totals, "total_sales").is_below("total_sales")
    )
    return above_avg.orderBy(F.desc("total_sales"), "product_name", "category")


def products_below_avg_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return discontinuation candidates: products with total profit below the per-line average."""
    star = Star(spark, source)
    key_totals = star.totals_per_key(PRODUCT.link, total_profit(), line_count())
    # The filter is always true, but using line_count in both branches lets them share a fact scan.
    product_totals = star.roll_up(
        key_totals.filter("line_count > 0").drop("line_count"), PRODUCT_ATTRIBUTES
    )
    line_avg = Average(key_totals, "total_profit", per="line_count")
    return product_totals.filter(line_avg.is_above("total_profit")).orderBy(
        "total_profit", *PRODUCT_ATTRIBUTES
    )


def loss_product_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, share and total loss of product keys with a net loss, per category."""
    star = Star(spark, source)
    product_totals = star.describe(
        star.totals_per_key(PRODUCT.link, total_profit()), "category"
    )
    category_totals = product_totals.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.count_if(F.col("total_profit") < 0).alias("loss_products"),
        F.sum(F.least("total_profit", F.lit(0))).cast(TOTAL_TYPE).alias("total_loss"),
    )
    loss_share = percent(F.col("loss_products"), F.col("product_count"))
    return category_totals.withColumn("loss_share_pct", loss_share)


def profit_mix_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines per category and profit band, exposing losses that an average hides."""
    profit = F.col("profit")
    band_counts = Star(spark, source).totals(
        ["category"],
        F.count_if(profit < 0).alias("loss_making_lines"),
        F.count_if((profit >= 0) & (profit < HIGH_LINE_PROFIT)).alias(
            "low_profit_lines"
        ),
        F.count_if(profit >= HIGH_LINE_PROFIT).alias("high_profit_lines"),
        line_count("total_lines"),
    )
    return band_counts.orderBy(F.desc("loss_making_lines"), "category")
