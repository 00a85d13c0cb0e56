"""Upsert new and corrected order lines into the star schema."""

from __future__ import annotations

import logging
from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions import rules
from ordermart.model import (
    APPLIED_FEED,
    CALENDAR,
    DIMENSIONS,
    FACT,
    FEED,
    MEASURES,
    ORDER_DATE_FK,
    ORDER_YEAR,
    SCHEMAS,
    SHIP_DATE_FK,
    STAR_TABLES,
    Dimension,
)
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.sieve import flag_possible_matches
from ordermart.plans.incremental import feed
from ordermart.plans.incremental.dimensions import (
    find_missing_dates,
    get_new_members,
    get_latest_members,
    assign_date_keys,
)
from ordermart.plans.incremental.feed import LAST_MERGE, LAST_REPLACED
from ordermart.plans.load.fact import (
    member_keys,
    with_order_year,
    with_sales_keys,
    write_fact,
)
from ordermart.plans.quality.foreign_keys import MAX_KEYS, max_key_exprs, get_max_keys
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, Tables, open_tables
from ordermart.sources.upserts import apply_changes, upsert
from ordermart.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

UNUSABLE_FEED_LINES = "unusable_feed_lines"
_DATE_KEY_COLUMNS = (ORDER_DATE_FK.column, SHIP_DATE_FK.column)


def upsert_fact_from_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert order lines from the feed into the fact table.

    The latest valid version of each line is applied, and replaced rows keep their ``sales_key``.
    Missing dimension members and dates are inserted first, and invalid messages are quarantined in
    ``unusable_feed_lines``. A target without a star schema is initialized from the source; later
    runs write only the changes.

    Returns every merged fact row with this run's ``merge_action``: inserted, replaced or kept.
    """
    tables = open_tables(spark, source)
    with Scratch(spark) as scratch, Warehouse(spark, target).update() as draft:
        apply_feed(draft, tables[FEED], scratch, initial=tables)
    actions = draft[LAST_MERGE].select("sales_key", "merge_action")
    fact_with_actions = fact_with_ids(Star(spark, draft)).join(
        actions, "sales_key", "left"
    )
    return fact_with_actions.fillna({"merge_action": "kept"})


def apply_feed(
    draft: Draft,
    messages: DataFrame,
    scratch: Scratch,
    initial: Tables | None = None,
    adopt_days: bool = False,
) -> None:
    """Merge messages into the draft's star schema, reading missing tables from ``initial``.

    The fact table is scanned once, and only dimensions that gain rows are rewritten. An orphan row
    whose date key matches a new calendar date is linked to it only if ``adopt_days`` is set.
    """
    spark = messages.sparkSession
    star = Star(
        spark, {name: ChainMap(draft, initial or {})[name] for name in STAR_TABLES}
    )
    upsert_result, _ = run_concurrently(
        spark,
        lambda: feed.upsert_latest_versions(
            draft, APPLIED_FEED, feed.get_usable_messages(messages), scratch
        ),
        lambda: _quarantine_messages(
            draft, feed.get_unusable_messages(messages), scratch
        ),
    )
    lines = scratch.keep(feed.get_new_versions(upsert_result))
    fact = with_order_year(star)
    new_dates = scratch.keep(find_missing_dates(star.tables[CALENDAR], lines))
    max_keys = get_max_keys(draft, fact)
    candidates = _find_candidate_fact_rows(fact, lines, new_dates, scratch)

    reserved_keys = star.tables[CALENDAR].select("date_key")
    if not adopt_days:
        reserved_keys = reserved_keys.union(
            candidates.select(F.explode(F.array(*_DATE_KEY_COLUMNS)))
        )
    new_dates = assign_date_keys(
        new_dates, reserved_keys, floor=max(max_keys[key] for key in _DATE_KEY_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: draft.write(
            LAST_REPLACED, candidates.filter("is_replaced").drop("is_replaced")
        ),
        lambda: _extend_dimensions(draft, star, lines, new_dates, max_keys, scratch),
    )

    sales_keys = draft[LAST_REPLACED].select("source_row_id", "sales_key")
    incoming = scratch.keep(
        _to_fact_rows(lines, draft).join(sales_keys, "source_row_id", "left")
    )
    draft.write(LAST_MERGE, _with_merge_actions(incoming, max_keys["sales_key"]))
    _merge_fact(draft, fact)
    batch_max_keys = draft[LAST_MERGE].agg(*max_key_exprs()).first()
    updated_max_keys = {
        key: max(value, batch_max_keys[key]) for key, value in max_keys.items()
    }
    draft.amend(FACT, notes={MAX_KEYS: updated_max_keys})


def fact_with_ids(star: Star) -> DataFrame:
    """Return all fact rows with their order date, customer ID and product ID, null if unmatched."""
    lookup_cols = "order_date", "customer_id", "product_id"
    lines = star.lines(*lookup_cols, how="left")
    return lines.select(
        "sales_key", "source_row_id", "order_id", *lookup_cols, *MEASURES
    )


def _quarantine_messages(draft: Draft, rejected: DataFrame, scratch: Scratch) -> None:
    upsert_result = upsert(
        draft,
        UNUSABLE_FEED_LINES,
        rejected,
        "feed_id",
        lambda df: df.distinct(),
        scratch,
    )
    if upsert_result.key_count:
        log.warning(
            "%d messages could not be used; see %s",
            upsert_result.key_count,
            UNUSABLE_FEED_LINES,
        )


def _find_candidate_fact_rows(
    fact: DataFrame, lines: DataFrame, new_dates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return a small superset of the fact rows that use a new date key or are being replaced.

    Rows being replaced are flagged ``is_replaced``. Scans the fact table once without shuffling it.
    """
    row_ids = lines.selectExpr("row_id AS source_row_id")
    date_keys = new_dates.select("date_key")
    flagged = flag_possible_matches(fact, row_ids, "may_be_replaced")
    for key in _DATE_KEY_COLUMNS:
        # Safe to broadcast: years 1 to 9999 contain fewer than four million dates.
        date_lookup = F.broadcast(
            date_keys.toDF(key).withColumn(f"is_new_{key}", F.lit(True))
        )
        flagged = flagged.join(date_lookup, key, "left")
    is_candidate = rules.any_of(
        ["may_be_replaced", *(f"is_new_{key}" for key in _DATE_KEY_COLUMNS)]
    )
    candidates = scratch.keep(flagged.filter(is_candidate).select(*fact.columns))
    return candidates.join(
        row_ids.withColumn("is_replaced", F.lit(True)), "source_row_id", "left"
    )


def _extend_dimensions(
    draft: Draft,
    star: Star,
    lines: DataFrame,
    new_dates: DataFrame,
    max_keys: dict[str, int],
    scratch: Scratch,
) -> None:
    def add_rows(table: str, new_rows: DataFrame) -> None:
        if table not in draft or not (new_rows := scratch.keep(new_rows)).isEmpty():
            draft.write(table, star.tables[table].unionByName(new_rows))

    def add_members(dimension: Dimension) -> None:
        existing = star.tables[dimension.table]
        incoming = get_latest_members(lines, dimension)
        add_rows(
            dimension.table,
            get_new_members(
                existing, incoming, dimension, floor=max_keys[dimension.key]
            ),
        )

    run_concurrently(
        lines.sparkSession,
        partial(add_rows, CALENDAR, new_dates),
        *(partial(add_members, dimension) for dimension in DIMENSIONS),
    )


def _to_fact_rows(lines: DataFrame, draft: Draft) -> DataFrame:
    date_keys = draft[CALENDAR].groupBy("full_date").agg(F.min("date_key"))
    lines_with_keys = lookup(
        lines,
        *(member_keys(draft[dimension.table], dimension) for dimension in DIMENSIONS),
        *(
            Lookup(date_keys.toDF(role, f"{role}_key"), [role])
            for role in ("order_date", "ship_date")
        ),
    )
    columns = [name for name in SCHEMAS[FACT] if name != "sales_key"]
    renamed = lines_with_keys.withColumnRenamed("row_id", "source_row_id")
    return renamed.select(*columns, F.year("order_date").alias(ORDER_YEAR))


def _with_merge_actions(incoming: DataFrame, max_sales_key: int) -> DataFrame:
    replaced = incoming.filter("sales_key IS NOT NULL")
    inserted = with_sales_keys(
        incoming.filter("sales_key IS NULL").drop("sales_key"), max_sales_key
    )
    return replaced.withColumn("merge_action", F.lit("replaced")).unionByName(
        inserted.withColumn("merge_action", F.lit("inserted"))
    )


def _merge_fact(draft: Draft, fact: DataFrame) -> None:
    def get_changes(*actions: str) -> DataFrame:
        return (
            draft[LAST_MERGE]
            .filter(F.col("merge_action").isin(*actions))
            .select(*fact.columns)
        )

    if FACT in draft:
        apply_changes(
            draft, FACT, "sales_key", get_changes("inserted"), get_changes("replaced")
        )
    else:
        unchanged = fact.join(draft[LAST_REPLACED], "sales_key", "left_anti")
        write_fact(draft, unchanged.unionByName(get_changes("inserted", "replaced")))
