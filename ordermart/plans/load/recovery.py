"""Simulate an interrupted load and recover from it."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.errors import IntegrityError
from ordermart.functions.measures import line_count, total_profit, total_sales
from ordermart.model import CUSTOMER, EXPORT, FACT, STAR_TABLES
from ordermart.operators.reshape import sum_by
from ordermart.plans.load.fact import with_order_year, write_fact
from ordermart.plans.load.full_load import FullLoad
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Release, Warehouse


def reload_after_stop(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reload a copy of the star schema, interrupting after the dimensions and then resuming.

    Readers must still see the complete previous release during the interruption. The restart needs
    no cleanup and reuses the completed dimensions. Returns the monthly totals after the reload.
    """
    source_star = Star(spark, source)
    warehouse = Warehouse(spark, target)
    staged = source_star.tables[EXPORT]
    run_id = uuid4().hex
    previous_release = copy_star(source_star, warehouse)

    with Scratch(spark) as scratch:
        interrupted_load = FullLoad(warehouse, run_id)
        interrupted_load.load_dimensions(interrupted_load.parse(staged, scratch))
    if warehouse.current().tables != previous_release.tables:
        raise IntegrityError("The stopped load has changed what readers see.")
    return monthly_totals(Star(spark, FullLoad(warehouse, run_id).run(staged).release))


def monthly_totals(star: Star) -> DataFrame:
    """Return line count, customer count, sales and profit per order month after a full load.

    Lines are pre-aggregated by customer and month before the customer join. A full load creates one
    member per customer ID, so each aggregated row represents one distinct ID in its month.
    """
    month_columns = "year_number", "month_number"
    grouped = star.lines(*month_columns).groupBy(*month_columns, CUSTOMER.key)
    totals_by_key = grouped.agg(line_count(), total_sales(), total_profit())
    customer_totals = star.describe(totals_by_key, "customer_id")
    customer_count = F.lit(1).cast("bigint").alias("customer_count")
    measures_df = customer_totals.select(
        *month_columns, "line_count", customer_count, "total_sales", "total_profit"
    )
    return sum_by(measures_df, month_columns)


def copy_star(star: Star, warehouse: Warehouse) -> Release:
    """Publish a copy of the six star schema tables to a warehouse, preserving their keys."""
    draft = warehouse.draft()
    run_concurrently(
        warehouse.spark,
        lambda: write_fact(draft, with_order_year(star)),
        *(
            partial(draft.write, name, star.tables[name])
            for name in STAR_TABLES
            if name != FACT
        ),
    )
    return draft.publish()
