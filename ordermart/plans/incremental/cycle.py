"""Recurring job that applies each feed delivery, refreshes monthly totals and reconciles them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions import rules
from ordermart.functions.measures import (
    TOTAL_TYPE,
    line_count,
    total_profit,
    total_sales,
)
from ordermart.model import FACT, FEED, PRODUCT
from ordermart.plans.incremental.fact import apply_feed
from ordermart.plans.incremental.feed import LAST_MERGE
from ordermart.plans.incremental.performance import (
    MONTHLY_PERFORMANCE,
    refresh_monthly_totals,
)
from ordermart.plans.load.recovery import copy_star
from ordermart.plans.quality.warehouse_audits import ORPHAN_FLAGS, flag_orphans
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.upserts import compact_table
from ordermart.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

DELIVERIES = "feed_deliveries"
_SUM_COLUMNS = ("total_sales", "total_profit")


def run_feed_cycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[str] = ("2017-02-01", "2017-03-01"),
) -> DataFrame:
    """Apply the feed to the star schema and ``monthly_performance``, one delivery at a time.

    Each of the ``cutoffs`` is the inclusive ``changed_at`` lower bound of the next delivery. A
    target without a star schema is initialized from the source. Each delivery is published
    atomically with its metrics in ``feed_deliveries``, which is returned. A delivery with no
    changes keeps its previous metrics, so the job can be rerun after an interruption. Logs a
    warning if the monthly totals do not match the star schema.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    if FACT not in warehouse.current():
        copy_star(Star(spark, tables), warehouse)
    with Scratch(spark) as scratch, warehouse.update() as draft:
        refresh_monthly_totals(draft, Star(spark, draft), scratch)

    changed_at = F.col("changed_at")
    lower_bounds = [
        F.lit(True),
        *(changed_at >= F.lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs),
    ]
    for number, (lower_bound, next_bound) in enumerate(
        pairwise([*lower_bounds, F.lit(False)]), 1
    ):
        with Scratch(spark) as scratch, warehouse.update() as draft:
            apply_feed(
                draft,
                tables[FEED].filter(lower_bound & ~next_bound),
                scratch,
                adopt_days=True,
            )
            refresh_monthly_totals(draft, Star(spark, draft), scratch)
            run_concurrently(
                spark,
                partial(_reconcile_totals, draft, number),
                partial(_record_delivery, draft, number, scratch),
            )
    return draft[DELIVERIES].orderBy("delivery_no")


def compact_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Compact pending updates and appended files into the warehouse's base tables.

    Compaction also runs automatically; use this to trigger it on demand. Returns the number of
    pending changes compacted per table.
    """
    with Warehouse(spark, source).update() as draft:
        pending = [
            (name, table.changes)
            for name, table in draft.tables.items()
            if table.changes
        ]
        for name, _ in pending:
            compact_table(draft, name)
    return spark.createDataFrame(pending, "table_name string, folded_changes int")


def _monthly_sum_exprs() -> list[Column]:
    return [F.sum(name).cast(TOTAL_TYPE).alias(name) for name in _SUM_COLUMNS]


def _reconcile_totals(draft: Draft, number: int) -> None:
    star = Star(draft.warehouse.spark, draft)
    product_totals = (
        star.lines("year_number")
        .groupBy(PRODUCT.key)
        .agg(total_sales(), total_profit())
    )
    star_totals = (
        star.describe(product_totals, "category").agg(*_monthly_sum_exprs()).first()
    )
    monthly_totals = draft[MONTHLY_PERFORMANCE].agg(*_monthly_sum_exprs()).first()
    if monthly_totals != star_totals:
        log.warning(
            "delivery %d: the months sum to %s, the star to %s",
            number,
            monthly_totals,
            star_totals,
        )


def _record_delivery(draft: Draft, number: int, scratch: Scratch) -> None:
    def count_merged_rows(action: str) -> Column:
        return (
            draft[LAST_MERGE].agg(F.count_if(F.col("merge_action") == action)).scalar()
        )

    orphan_count_expr = rules.count_violations(rules.any_of(ORPHAN_FLAGS.values()))
    row_count, orphan_count = (
        flag_orphans(draft[FACT], draft, scratch)
        .agg(line_count(), orphan_count_expr)
        .first()
    )
    monthly_summary = draft[MONTHLY_PERFORMANCE].agg(
        line_count("monthly_rows"), *_monthly_sum_exprs()
    )
    metrics = monthly_summary.select(
        F.lit(number).alias("delivery_no"),
        count_merged_rows("inserted").alias("inserted_lines"),
        count_merged_rows("replaced").alias("replaced_lines"),
        F.lit(row_count).cast("bigint").alias("fact_rows"),
        F.lit(orphan_count).cast("bigint").alias("orphan_lines"),
        "*",
    )
    draft.declare(DELIVERIES, dict(metrics.dtypes))
    existing = draft[DELIVERIES]
    preferred, fallback = (
        (metrics, existing) if draft.rows_written[LAST_MERGE] else (existing, metrics)
    )
    draft.write(
        DELIVERIES,
        preferred.union(fallback.join(preferred, "delivery_no", "left_anti")),
    )
