"""The monthly sales performance view for BI tools, and the standard queries against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    order_count,
    profit_margin,
    total_profit,
    total_quantity,
    total_sales,
    weighted_discount,
)
from ordermart.plans.analytics.comparisons import get_top_n
from ordermart.plans.star import Star
from ordermart.sources.catalog import register_tables
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Warehouse

SALES_PERFORMANCE = "sales_performance"
RECENT_ROWS = 20

# Maps calendar attributes of the order date to their column names in the view.
_PERIOD_COLUMNS = {
    "year_number": "sales_year",
    "month_number": "sales_month",
    "month_name": "sales_month_name",
    "quarter_number": "sales_quarter",
}


def sales_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, units, sales, discount, profit and margin by month and sub-category.

    An order can contribute to several rows, so ``order_count`` is not additive across them.
    """
    grain = [*_PERIOD_COLUMNS, "category", "sub_category"]
    grouped = Star(spark, source).lines(*grain).groupBy(*grain)
    metrics_df = grouped.agg(
        order_count(),
        total_quantity(),
        total_sales(),
        weighted_discount().alias("weighted_avg_discount"),
        total_profit(),
    )
    return metrics_df.withColumnsRenamed(_PERIOD_COLUMNS).select("*", profit_margin())


def publish_sales_performance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Materialize the performance view and register it in the catalog as ``sales_performance``.

    Dashboards then read a few rows per month instead of scanning the fact table. Republishing
    points the catalog table at the new data.
    """
    with Warehouse(spark, target).update() as release:
        release.write(SALES_PERFORMANCE, sales_performance(spark, source))
    register_tables(release, database, [SALES_PERFORMANCE])
    return release[SALES_PERFORMANCE]


def performance_recent_top20(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 rows of the performance view, by latest month and then highest sales."""
    sort_cols = (F.desc(name) for name in ("sales_year", "sales_month", "total_sales"))
    tiebreakers = "category", "sub_category", "sales_month_name", "sales_quarter"
    return get_top_n(
        sales_performance(spark, source), RECENT_ROWS, *sort_cols, *tiebreakers
    )


def performance_category_for_year(
    spark: SparkSession, source: Source, year: int = 2016
) -> DataFrame:
    """Return sales and profit per category for one year, ordered by sales descending.

    Both measures are additive, so they are summed from that year's lines without building the view.
    """
    star = Star(spark, source)
    by_product = star.fact_of_years([year]).groupBy("product_key")
    category_totals_df = star.roll_up(
        by_product.agg(total_sales(), total_profit()), ["category"]
    )
    return category_totals_df.orderBy(F.desc("total_sales"), "category")
