"""Reload the dimensions from an export without modifying the fact table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.measures import line_count
from ordermart.model import (
    CALENDAR,
    DIMENSIONS,
    EXPORT,
    FACT,
    ORDER_DATE_FK,
    SHIP_DATE_FK,
    Dimension,
)
from ordermart.operators.reshape import sum_by, union_all
from ordermart.plans.incremental.dimensions import (
    find_missing_dates,
    get_new_members,
    assign_date_keys,
)
from ordermart.plans.load.dimensions import get_member_versions, get_unambiguous_members
from ordermart.plans.load.recovery import copy_star
from ordermart.plans.load.screening import parse_once
from ordermart.plans.quality.foreign_keys import require_same_members
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

RELOAD_REPORT = "dimension_reload"


def reload_dimensions_under_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Sync all five dimensions with the export, preserving the fact table's referential integrity.

    Members in the export are inserted, updated or kept. Others are deleted unless the fact table
    references them, in which case they are retained and listed in a table like ``customer_held``.
    The calendar is append-only. If the target has no star schema, it is copied from the source.
    Returns member and fact row counts per table and merge action. Nothing is published if a fact
    row would lose its dimension member.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    previous_release = warehouse.current()
    if FACT not in previous_release:
        previous_release = copy_star(Star(spark, tables), warehouse)
    with Scratch(spark) as scratch, warehouse.update() as draft:
        lines = parse_once(tables[EXPORT], scratch).lines
        versions = scratch.keep(get_member_versions(lines, DIMENSIONS))
        results = run_concurrently(
            spark,
            partial(_extend_calendar, draft, lines),
            *(
                partial(_reload_dimension, draft, dimension, versions, scratch)
                for dimension in DIMENSIONS
            ),
        )
        require_same_members(draft[FACT], previous_release, draft)
        draft.write(
            RELOAD_REPORT, sum_by(union_all(results), ["table_name", "merge_action"])
        )
    return draft[RELOAD_REPORT]


def _reload_dimension(
    draft: Draft, dimension: Dimension, versions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Write one dimension and return the merge action for each member."""
    existing = draft[dimension.table]
    incoming = get_unambiguous_members(versions, dimension)
    reference_counts = scratch.keep(
        draft[FACT].groupBy(dimension.key).agg(line_count())
    )
    (max_referenced_key,) = reference_counts.agg(
        F.coalesce(F.max(dimension.key), F.lit(0))
    ).first()
    new_members = get_new_members(
        existing, incoming, dimension, floor=max_referenced_key
    )

    attributes = F.struct(*dimension.attributes)
    updates = incoming.select(*dimension.natural_key, attributes.alias("offered"))
    action = (
        F.when(attributes == F.col("offered"), "kept")
        .when(F.isnotnull("offered"), "updated")
        .when(F.isnotnull("line_count"), "held")
        .otherwise("deleted")
    )
    joined = existing.join(updates, list(dimension.natural_key), "left")
    merged = joined.join(reference_counts, dimension.key, "left").select(
        dimension.key,
        *(
            F.coalesce(f"offered.{name}", name).alias(name)
            for name in dimension.attributes
        ),
        action.alias("merge_action"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
    )
    inserted = new_members.selectExpr(
        "*", "'inserted' AS merge_action", "0L AS line_count"
    )
    merged = scratch.keep(merged.unionByName(inserted))

    draft.write(
        dimension.table,
        merged.filter("merge_action <> 'deleted'").select(*existing.columns),
    )
    held_table = f"{dimension.name}_held"
    if held_count := draft.write(
        held_table, merged.filter("merge_action = 'held'").drop("merge_action")
    ):
        log.warning(
            "%d members stay only because the fact uses them; see %s",
            held_count,
            held_table,
        )
    return _to_report_rows(dimension.table, merged.withColumn("member_count", F.lit(1)))


def _extend_calendar(draft: Draft, lines: DataFrame) -> DataFrame:
    """Add missing dates to the calendar and return separate report rows for dates and facts."""
    existing = draft[CALENDAR]
    new_dates = assign_date_keys(
        find_missing_dates(existing, lines), existing.select("date_key")
    )
    draft.write(CALENDAR, existing.unionByName(new_dates))

    date_actions = existing.selectExpr("date_key", "'kept' AS merge_action").union(
        new_dates.selectExpr("date_key", "'inserted'")
    )
    date_fks = ORDER_DATE_FK.column, SHIP_DATE_FK.column
    reference_counts = draft[FACT].groupBy(*date_fks).agg(line_count())
    for fk in date_fks:
        reference_counts = reference_counts.join(
            date_actions.toDF(fk, f"{fk}_action"), fk, "left"
        )
    actions = F.array_distinct(
        F.array_compact(F.array(*(f"{fk}_action" for fk in date_fks)))
    )
    line_actions = reference_counts.select(
        F.explode(actions).alias("merge_action"), "line_count"
    )
    combined = line_actions.unionByName(
        date_actions.withColumn("member_count", F.lit(1)), allowMissingColumns=True
    )
    return _to_report_rows(CALENDAR, combined.fillna(0))


def _to_report_rows(table: str, df: DataFrame) -> DataFrame:
    counts = (F.col(name).cast("bigint") for name in ("member_count", "line_count"))
    return df.select(F.lit(table).alias("table_name"), "merge_action", *counts)
