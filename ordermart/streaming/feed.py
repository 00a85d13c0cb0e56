"""Update tables incrementally from the feed, handling out-of-order and duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.dates import start_of_hour
from ordermart.functions.measures import line_count, total_profit, total_sales
from ordermart.model import CUSTOMER, FACT, FEED, LINE_COLUMNS, VERSION_ORDER
from ordermart.operators.joins import exists_lookup, lookup
from ordermart.operators.reshape import sum_by, latest_per, union_all
from ordermart.plans.incremental.fact import apply_feed, fact_with_ids
from ordermart.plans.incremental.feed import IS_INCOMPLETE, upsert_latest_versions
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_stream, open_tables
from ordermart.sources.upserts import upsert
from ordermart.sources.warehouse import Draft, Warehouse
from ordermart.streaming import FILES_PER_BATCH
from ordermart.streaming.batches import deduplicate_messages, run_micro_batches

CURRENT_LINES = "current_order_lines"
DAILY_SALES = "daily_category_sales"
HOURLY_CHECKS = "hourly_rule_checks"

# Data quality rules monitored per hour. A null counts as incomplete and violates no other rule.
MONITORED_RULES = {
    "incomplete": IS_INCOMPLETE,
    "bad_sales": rules.NON_POSITIVE_SALES,
    "bad_quantity": rules.NON_POSITIVE_QUANTITY,
    "bad_discount": rules.DISCOUNT_OUT_OF_RANGE,
    "bad_dates": rules.SHIPPED_BEFORE_ORDERED,
}

_DAILY_GRAIN = ("order_date", "category")


def stream_latest_order_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``current_order_lines``: the latest message and version count for each line.

    The latest message is stored unchanged, including any nulls and rule violations.
    """
    feed_df = open_stream(spark, source, FEED, files_per_batch).filter(
        "row_id IS NOT NULL"
    )
    lines_df = run_micro_batches(
        feed_df, upsert_current_lines, Warehouse(spark, target), CURRENT_LINES, every
    )
    return lines_df.select("row_id", "feed_id", *LINE_COLUMNS[1:], "version_count")


def stream_daily_category_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``daily_category_sales``, aggregated over the latest version of each line.

    A correction retracts the previous version's contribution, even from another day or category.
    """
    feed_df = open_stream(spark, source, FEED, files_per_batch).filter(
        "row_id IS NOT NULL"
    )
    daily_df = run_micro_batches(
        feed_df, adjust_daily_sales, Warehouse(spark, target), DAILY_SALES, every
    )
    return daily_df.select(*_DAILY_GRAIN, "line_count", "total_sales", "total_profit")


def stream_hourly_rule_checks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``hourly_rule_checks``: rule violation counts per hour of ``changed_at``.

    Each batch is checked against the source's customer dimension as of processing time.
    """

    def check_batch(draft: Draft, batch: DataFrame, scratch: Scratch) -> None:
        customers_df = open_tables(batch.sparkSession, source)[CUSTOMER.table]
        add_hourly_counts(draft, batch, scratch, customers_df)

    feed_df = open_stream(spark, source, FEED, files_per_batch)
    return run_micro_batches(
        feed_df, check_batch, Warehouse(spark, target), HOURLY_CHECKS, every
    )


def stream_fact_from_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the star schema by applying each batch as ``upsert_fact_from_feed`` would.

    Returns all rows of the merged fact table.
    """

    def merge_batch(draft: Draft, batch: DataFrame, scratch: Scratch) -> None:
        apply_feed(draft, batch, scratch, open_tables(batch.sparkSession, source))

    warehouse = Warehouse(spark, target)
    run_micro_batches(
        open_stream(spark, source, FEED, files_per_batch),
        merge_batch,
        warehouse,
        FACT,
        every,
    )
    return fact_with_ids(Star(spark, warehouse.current()))


def upsert_current_lines(draft: Draft, batch: DataFrame, scratch: Scratch) -> None:
    """Upsert one micro-batch into ``current_order_lines``."""

    def merge_versions(df: DataFrame) -> DataFrame:
        return latest_per(
            df, ["row_id"], VERSION_ORDER, version_count=F.sum("version_count")
        )

    # A duplicate cannot change which version is the latest, so only the count needs deduplication.
    new_ids_df = deduplicate_messages(
        draft, CURRENT_LINES, batch.select("row_id", "feed_id"), scratch
    )
    increments_df = new_ids_df.selectExpr("row_id", "1L AS version_count")
    versions_df = batch.unionByName(increments_df, allowMissingColumns=True)
    upsert(draft, CURRENT_LINES, versions_df, "row_id", merge_versions, scratch)


def adjust_daily_sales(draft: Draft, batch: DataFrame, scratch: Scratch) -> None:
    """Update the daily totals with the delta between old and new versions of a batch's lines."""
    amounts_df = batch.select(
        "row_id", *VERSION_ORDER, *_DAILY_GRAIN, "sales_amount", "profit"
    )
    upsert_result = upsert_latest_versions(
        draft, f"{DAILY_SALES}_lines", amounts_df, scratch
    )
    after_df = _daily_totals(upsert_result.after)
    before_df = _daily_totals(upsert_result.before)
    retractions_df = before_df.withColumns(
        {name: -F.col(name) for name in before_df.drop(*_DAILY_GRAIN).columns}
    )

    draft.declare(DAILY_SALES, dict(after_df.dtypes))
    totals_df = sum_by(
        union_all([draft[DAILY_SALES], after_df, retractions_df]), _DAILY_GRAIN
    )
    # A total reverts to null, not zero, once its last non-null amount is retracted.
    nullable_totals = {
        "total_sales": F.when(F.col("sales_count") > 0, F.col("total_sales")),
        "total_profit": F.when(F.col("profit_count") > 0, F.col("total_profit")),
    }
    draft.write(
        DAILY_SALES, totals_df.filter("line_count > 0").withColumns(nullable_totals)
    )


def add_hourly_counts(
    draft: Draft, batch: DataFrame, scratch: Scratch, customers_df: DataFrame
) -> None:
    """Add one micro-batch's deduplicated message and violation counts to the hourly totals."""
    flagged_df = batch.select(
        "feed_id",
        "customer_id",
        start_of_hour("changed_at").alias("hour_start"),
        *(F.expr(rule).alias(name) for name, rule in MONITORED_RULES.items()),
    )
    customer_lookup = exists_lookup(
        customers_df.select("customer_id").distinct(), ["customer_id"], "is_known"
    )
    deduplicated_df = deduplicate_messages(draft, HOURLY_CHECKS, flagged_df, scratch)
    messages_df = lookup(deduplicated_df, customer_lookup, keys_from=batch)
    counts_df = messages_df.groupBy("hour_start").agg(
        line_count("message_count"),
        *(F.count_if(name).alias(name) for name in MONITORED_RULES),
        rules.count_violations("customer_id IS NOT NULL AND is_known IS NULL").alias(
            "unknown_customers"
        ),
    )
    draft.declare(HOURLY_CHECKS, dict(counts_df.dtypes))
    draft.write(
        HOURLY_CHECKS,
        sum_by(counts_df.unionByName(draft[HOURLY_CHECKS]), ["hour_start"]),
    )


def _daily_totals(lines_df: DataFrame) -> DataFrame:
    grouped = lines_df.dropna(subset=_DAILY_GRAIN).groupBy(*_DAILY_GRAIN)
    non_null_counts = F.count("sales_amount").alias("sales_count"), F.count(
        "profit"
    ).alias("profit_count")
    return grouped.agg(line_count(), total_sales(), total_profit(), *non_null_counts)
