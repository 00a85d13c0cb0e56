"""Sales trends by order date. Periods without orders are omitted.

Window functions here run over yearly or monthly totals, so the calendar bounds their input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    TOTAL_TYPE,
    growth_percent,
    order_count,
    rounded_ratio,
    total_profit,
    total_quantity,
    total_sales,
)
from ordermart.plans.star import Star
from ordermart.sources.tables import Source


def sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, profit and quantity per year."""
    agg_exprs = total_sales(), total_profit(), total_quantity()
    return (
        Star(spark, source).totals(["year_number"], *agg_exprs).orderBy("year_number")
    )


def sales_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and profit per year and quarter."""
    group_cols = ["year_number", "quarter_number"]
    return (
        Star(spark, source)
        .totals(group_cols, total_sales(), total_profit())
        .orderBy(*group_cols)
    )


def sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and profit per year and month."""
    group_cols = ["year_number", "month_number", "month_name"]
    return (
        Star(spark, source)
        .totals(group_cols, total_sales(), total_profit())
        .orderBy(*group_cols)
    )


def sales_by_category_and_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and profit per product category and year."""
    star = Star(spark, source)
    by_product_year = star.lines("year_number").groupBy("product_key", "year_number")
    totals = by_product_year.agg(total_sales(), total_profit())
    return star.roll_up(totals, ["category", "year_number"]).orderBy(
        "year_number", "category"
    )


def yoy_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly sales and growth relative to the most recent prior year with orders."""
    growth = growth_percent("total_sales", "prior_year_sales").alias("yoy_growth_pct")
    return _yearly_sales(spark, source).select("*", growth).orderBy("year_number")


def period_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales growth from the first to the last year, and the year with the largest increase.

    Ties resolve to the earliest year. The result is empty if there are no sales.
    """
    yoy_delta = (F.col("total_sales") - F.col("prior_year_sales")).cast(TOTAL_TYPE)
    sort_key = F.when(yoy_delta.isNotNull(), F.struct(yoy_delta, -F.col("year_number")))
    period_summary = _yearly_sales(spark, source).agg(
        F.min("year_number").alias("first_year"),
        F.max("year_number").alias("last_year"),
        F.min_by("total_sales", "year_number").alias("first_year_sales"),
        F.max_by("total_sales", "year_number").alias("last_year_sales"),
        F.max_by("year_number", sort_key).alias("largest_jump_year"),
        F.max(yoy_delta).alias("largest_jump"),
    )
    return period_summary.filter("first_year IS NOT NULL").select(
        "first_year",
        "last_year",
        "first_year_sales",
        "last_year_sales",
        growth_percent("last_year_sales", "first_year_sales").alias("growth_pct"),
        "largest_jump_year",
        "largest_jump",
    )


def avg_order_value_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order value per year. An order spanning two years counts in both."""
    lines = Star(spark, source).lines("year_number")
    yearly_totals = lines.groupBy("year_number").agg(total_sales(), order_count())
    avg_value = rounded_ratio(F.col("total_sales"), F.col("order_count")).alias(
        "avg_order_value"
    )
    return yearly_totals.select("year_number", avg_value).orderBy("year_number")


def month_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Rank months by sales within each year, flagging peak, trough and loss-making months."""
    group_cols = ["year_number", "month_number"]
    monthly_totals = Star(spark, source).totals(
        group_cols, total_sales(), total_profit()
    )
    year_window = Window.partitionBy("year_number")
    sales = F.col("total_sales")
    return monthly_totals.withColumns(
        {
            "sales_rank": F.rank().over(year_window.orderBy(sales.desc())),
            "is_peak": sales == F.max(sales).over(year_window),
            "is_trough": sales == F.min(sales).over(year_window),
            "is_loss_month": (sales > 0) & (F.col("total_profit") < 0),
        }
    ).orderBy(*group_cols)


def _yearly_sales(spark: SparkSession, source: Source) -> DataFrame:
    yearly_totals = Star(spark, source).totals(["year_number"], total_sales())
    prior_sales = F.lag("total_sales").over(Window.orderBy("year_number"))
    return yearly_totals.withColumn("prior_year_sales", prior_sales)
