"""Merge feed records into the dimensions, preserving existing surrogate keys.

Each job reads the dimension from the target warehouse if it exists, and otherwise from the source.
New surrogate keys also exceed all foreign keys in the fact table, so they never match orphan rows.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.model import CUSTOMER, FACT, FEED, PRODUCT, VERSION_ORDER, Dimension
from ordermart.operators.reshape import latest_per
from ordermart.plans.load.calendar import calendar_between, day_bounds
from ordermart.plans.load.dimensions import with_keys
from ordermart.plans.quality.foreign_keys import get_max_keys
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

# Exclusive upper bound for yyyyMMdd date keys.
_DATE_KEY_SPAN = 100_000_000


def merge_dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert customers from the feed, keeping the latest name and segment (SCD Type 1).

    The dimension has no last-updated timestamp, so feeds must be merged in order. Returns the
    merged dimension with a ``merge_action`` of inserted, updated or kept.
    """
    return _merge_dimension(spark, source, target, CUSTOMER)


def merge_dim_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new products from the feed. An existing ID with a different name counts as new.

    Returns the merged dimension with a ``merge_action`` of inserted or kept.
    """
    return _merge_dimension(spark, source, target, PRODUCT)


def get_latest_members(messages: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension attributes from the latest complete message for each natural key."""
    complete = messages.select(*dimension.attributes, *VERSION_ORDER).dropna()
    if not dimension.descriptions:
        return complete.select(*dimension.attributes).distinct()
    return latest_per(complete, dimension.natural_key, VERSION_ORDER).select(
        *dimension.attributes
    )


def get_new_members(
    existing: DataFrame, incoming: DataFrame, dimension: Dimension, floor: int
) -> DataFrame:
    """Return new members with surrogate keys above both the existing maximum and ``floor``."""
    (max_key,) = existing.agg(F.greatest(F.max(dimension.key), F.lit(floor))).first()
    new_members = incoming.join(existing, list(dimension.natural_key), "left_anti")
    return with_keys(new_members, dimension, after=max_key)


def find_missing_dates(calendar: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the calendar rows missing from the range spanned by ``calendar`` and ``lines``."""
    dates = lines.select("order_date", "ship_date").union(
        calendar.select("full_date", "full_date")
    )
    date_spine = calendar_between(
        calendar.sparkSession, *dates.agg(*day_bounds()).first()
    )
    return date_spine.join(calendar, "full_date", "left_anti").select(
        *date_spine.columns
    )


def assign_date_keys(
    dates: DataFrame, reserved_keys: DataFrame, floor: int = 0
) -> DataFrame:
    """Keep yyyyMMdd date keys, offsetting collisions above ``reserved_keys`` and ``floor``."""
    used_keys = reserved_keys.toDF("date_key").distinct()
    max_key_sql = f"greatest(max(date_key), {floor})"
    free_range_start = used_keys.selectExpr(
        f"({max_key_sql} div {_DATE_KEY_SPAN} + 1) * {_DATE_KEY_SPAN}"
    )
    offset = F.when(F.col("is_used"), free_range_start.scalar()).otherwise(0)
    flagged = dates.join(
        used_keys.withColumn("is_used", F.lit(True)), "date_key", "left"
    )
    return flagged.withColumn("date_key", F.col("date_key") + offset).drop("is_used")


def _merge_dimension(
    spark: SparkSession, source: Source, target: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source)
    join_keys = list(dimension.natural_key)
    with warehouse.update() as draft:
        existing = ChainMap(draft, tables)[dimension.table]
        incoming = get_latest_members(tables[FEED], dimension)
        updated = existing
        if dimension.descriptions:
            latest_cols = (
                F.coalesce(incoming[name], existing[name])
                for name in dimension.descriptions
            )
            updated = existing.join(incoming, join_keys, "left").select(
                dimension.key, *join_keys, *latest_cols
            )
            updated = updated.toDF(dimension.key, *join_keys, *dimension.descriptions)
        fact = ChainMap(draft, tables).get(FACT)
        max_fact_key = 0 if fact is None else get_max_keys(draft, fact)[dimension.key]
        merged = updated.unionByName(
            get_new_members(existing, incoming, dimension, max_fact_key)
        )
        draft.write(dimension.table, merged.select(*existing.columns))

    attributes = F.struct(*dimension.attributes)
    before = existing.select(dimension.key, attributes.alias("before"))
    action = F.when(F.isnull("before"), "inserted").when(
        attributes != F.col("before"), "updated"
    )
    compared = draft[dimension.table].join(before, dimension.key, "left")
    return compared.select(
        *existing.columns, action.otherwise("kept").alias("merge_action")
    )
