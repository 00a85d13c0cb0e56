"""Parameterized reports that validate their arguments against the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import ReportArgumentError
from ordermart.functions.measures import (
    order_count,
    profit_margin,
    total_profit,
    total_quantity,
    total_sales,
)
from ordermart.model import CALENDAR, CUSTOMER
from ordermart.plans.analytics.comparisons import TOP_N, get_top_n
from ordermart.plans.analytics.customers import CUSTOMER_ATTRIBUTES
from ordermart.plans.analytics.products import PRODUCT_ATTRIBUTES
from ordermart.plans.star import Star
from ordermart.sources.tables import Source

log = logging.getLogger(__name__)

# Default arguments for the standard report runs.
REVIEW_YEARS = (2016, 2017)
REVIEW_CATEGORY = "Technology"
WALK_IN_ACCOUNT = "WC-10000"


def year_summary(spark: SparkSession, source: Source, year: int) -> DataFrame:
    """Return sales, profit, units, orders and margin for a year, which must be in the calendar.

    The calendar extends to the last ship date, so it can include a year with no orders. Such a
    year returns null sums and 0 orders.
    """
    star = Star(spark, source)
    if not _years_in_calendar(star, [year]):
        raise ReportArgumentError(f"The warehouse's calendar has no year {year}.")
    return _summarize_years(star, [year])


def report_sales_by_year(
    spark: SparkSession, source: Source, years: Sequence[int] = REVIEW_YEARS
) -> DataFrame:
    """Summarize several years in one scan. Years not in the calendar are skipped with a warning."""
    star = Star(spark, source)
    valid_years = _years_in_calendar(star, years)
    for year in sorted(set(years) - set(valid_years)):
        log.warning("refused the report for %d: the calendar has no such year", year)
    return _summarize_years(star, valid_years)


def most_profitable_products(
    spark: SparkSession, source: Source, top_n: int = TOP_N, category: str | None = None
) -> DataFrame:
    """Return the ``top_n`` products by profit with their sales, optionally filtered by category."""
    products_df = Star(spark, source).totals(
        PRODUCT_ATTRIBUTES, total_sales(), total_profit()
    )
    if category is not None:
        products_df = products_df.filter(F.col("category") == category)
    return get_top_n(products_df, top_n, F.desc("total_profit"), *PRODUCT_ATTRIBUTES)


def report_top_products_by_profit(
    spark: SparkSession,
    source: Source,
    top_n: int = TOP_N,
    category: str | None = REVIEW_CATEGORY,
) -> DataFrame:
    """Return the most profitable products in a category, ``REVIEW_CATEGORY`` by default."""
    return most_profitable_products(spark, source, top_n, category)


def report_customer_summary(
    spark: SparkSession, source: Source, customer_id: str = WALK_IN_ACCOUNT
) -> DataFrame:
    """Return an existing customer's orders, units, sales and profit; empty if they have none."""
    star = Star(spark, source)
    customer_df = star.tables[CUSTOMER.table].filter(
        F.col("customer_id") == customer_id
    )
    customer_row = customer_df.orderBy(CUSTOMER.key).first()
    if customer_row is None:
        raise ReportArgumentError(
            f"The warehouse has no customer with the id {customer_id!r}."
        )
    # A literal key is pushed down to the scan and avoids a join, even for the largest account.
    lines_df = star.fact.filter(F.col(CUSTOMER.key) == customer_row[CUSTOMER.key])
    customer_cols = (
        F.lit(customer_row[column]).alias(column) for column in CUSTOMER_ATTRIBUTES
    )
    return lines_df.agg(*customer_cols, *_account_metrics()).filter("total_orders > 0")


def customer_account_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer summary for every account with at least one order."""
    star = Star(spark, source)
    totals_df = star.totals_per_key(CUSTOMER.link, *_account_metrics())
    metric_cols = totals_df.drop(CUSTOMER.key).columns
    return star.describe(totals_df, *CUSTOMER.attributes).select(
        *CUSTOMER.attributes, *metric_cols
    )


def _account_metrics() -> list[Column]:
    return [
        order_count("total_orders"),
        total_quantity(),
        total_sales(),
        total_profit(),
    ]


def _years_in_calendar(star: Star, years: Sequence[int]) -> list[int]:
    dates_df = star.tables[CALENDAR].filter(F.col("year_number").isin(list(years)))
    return sorted(dates_df.agg(F.collect_set("year_number")).first()[0])


def _summarize_years(star: Star, years: list[int]) -> DataFrame:
    lines_df = star.lines("year_number", of=star.fact_of_years(years))
    agg_df = lines_df.groupBy(F.col("year_number").alias("report_year")).agg(
        total_sales(), total_profit(), total_quantity(), order_count()
    )
    year_col = F.explode(F.lit(years).cast("array<int>")).alias("report_year")
    summary_df = (
        lines_df.sparkSession.range(1)
        .select(year_col)
        .join(agg_df, "report_year", "left")
    )
    return summary_df.fillna({"order_count": 0}).select("*", profit_margin())
