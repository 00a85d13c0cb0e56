"""Answer all standing questions in one run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.measures import (
    line_count,
    total_profit,
    total_quantity,
    total_sales,
)
from ordermart.model import (
    CUSTOMER,
    LOCATION,
    ORDER_DATE_FK,
    PRODUCT,
    STAR_TABLES,
    Link,
)
from ordermart.operators.reshape import unpivot_entries
from ordermart.plans.analytics import (
    customers,
    discounts,
    geography,
    kpis,
    products,
    shipping,
    trends,
)
from ordermart.plans.star import Star, summary_table_name
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

STANDARD_ANALYSES = (
    kpis.total_sales,
    kpis.total_profit,
    kpis.total_quantity,
    kpis.average_discount,
    kpis.headline_kpis,
    trends.sales_by_year,
    trends.sales_by_month,
    trends.sales_by_quarter,
    trends.yoy_sales_growth,
    trends.avg_order_value_by_year,
    products.top_products_by_sales,
    products.top_products_by_profit,
    products.loss_making_products,
    products.sales_by_category,
    products.profit_by_sub_category,
    customers.top_customers_by_sales,
    customers.top_customers_by_profit,
    customers.sales_by_segment,
    geography.sales_by_state,
    geography.top_cities_by_sales,
    shipping.sales_by_ship_mode,
    shipping.shipping_days_by_mode,
)
ADVANCED_ANALYSES = (
    customers.high_value_customers,
    products.product_profit_rank,
    products.products_above_avg_sales,
    customers.customers_above_avg_sales,
    products.products_below_avg_profit,
    discounts.discount_band_impact,
    products.profit_mix_by_category,
)


def run_analysis_suite(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run the 22 standard and 7 advanced analyses, writing each result to a table of its name.

    The star's files are listed once, so all results describe the same state, and they are published
    together. Eighteen of the analyses read sums per day, product, customer or place, which are
    taken once for all of them. Returns each analysis with its number of rows and their folder.
    """
    tables = open_tables(spark, source)
    snapshot = {name: tables[name] for name in STAR_TABLES}
    analyses = STANDARD_ANALYSES + ADVANCED_ANALYSES

    with Scratch(spark) as scratch, Warehouse(spark, target).update() as results:
        summarised = snapshot | _build_summaries(Star(spark, snapshot), scratch)

        def write(analysis: Callable[[SparkSession, Source], DataFrame]) -> None:
            results.write(analysis.__name__, analysis(spark, summarised))

        run_concurrently(spark, *(partial(write, analysis) for analysis in analyses))

    written = {
        name: [
            F.lit(results.rows_written[name]).cast("bigint").alias("row_count"),
            F.lit(results.folder_of(name)).alias("folder"),
        ]
        for name in (analysis.__name__ for analysis in analyses)
    }
    return spark.range(1).select(unpivot_entries("analysis", written))


def _build_summaries(star: Star, scratch: Scratch) -> dict[str, DataFrame]:
    def summarise(link: Link) -> tuple[str, DataFrame]:
        sums = total_sales(), total_profit(), total_quantity(), line_count()
        return summary_table_name(link), scratch.keep(star.totals_per_key(link, *sums))

    links = ORDER_DATE_FK, PRODUCT.link, CUSTOMER.link, LOCATION.link
    return dict(
        run_concurrently(
            star.fact.sparkSession, *(partial(summarise, link) for link in links)
        )
    )
