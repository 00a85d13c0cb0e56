"""Build the four dimensions derived from the string columns of candidate lines.

Strings are compared exactly. A natural key with multiple attribute versions, such as a customer ID
with two names, is a *conflict*. The correct version cannot be determined, so the key is excluded.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import IntegrityError
from ordermart.functions.measures import line_count
from ordermart.model import (
    CUSTOMER,
    EXPORT,
    FACT,
    LOCATION,
    PRODUCT,
    SHIP_MODE,
    Dimension,
)
from ordermart.operators.keys import assign_surrogate_keys
from ordermart.plans.staging.lines import IS_CANDIDATE, parse
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension, writing conflicting IDs to ``customer_conflicts``."""
    return _load_dimension(spark, source, target, CUSTOMER)


def load_dim_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the product dimension. An ID reused with a different name produces two members."""
    return _load_dimension(spark, source, target, PRODUCT)


def load_dim_location(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the location dimension, writing country conflicts to ``location_conflicts``."""
    return _load_dimension(spark, source, target, LOCATION)


def load_dim_ship_mode(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the ship mode dimension."""
    return _load_dimension(spark, source, target, SHIP_MODE)


def get_member_versions(
    parsed: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return each member version in the candidate lines with its ``line_count``, in one scan.

    Each row populates one dimension's attributes and leaves the other dimensions' attributes null.
    """
    grouping_sets = [list(dimension.attributes) for dimension in dimensions]
    return (
        parsed.filter(IS_CANDIDATE)
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .agg(line_count())
    )


def get_unambiguous_members(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row for each natural key that has exactly one version."""
    if dimension.descriptions:
        versions = _aggregate_by_natural_key(versions, dimension).filter(
            "version_count = 1"
        )
    return versions.select(*dimension.attributes).dropna()


def build_dimension_tables(
    versions: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Return each dimension's members by table name, with surrogate keys starting at 1."""
    return {
        dim.table: with_keys(get_unambiguous_members(versions, dim), dim)
        for dim in dimensions
    }


def build_conflict_tables(
    versions: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Return the conflicting natural keys by table name, with their version and line counts."""
    return {
        dim.conflict_table: (
            _aggregate_by_natural_key(versions, dim)
            .filter("version_count > 1")
            .drop(*dim.descriptions)
        )
        for dim in dimensions
        if dim.descriptions
    }


def with_keys(
    new_members: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    """Assign surrogate keys to the members, starting at ``after + 1``."""
    return assign_surrogate_keys(
        new_members, dimension.key, dimension.natural_key, after
    )


def _aggregate_by_natural_key(versions: DataFrame, dimension: Dimension) -> DataFrame:
    dimension_versions = versions.dropna(subset=dimension.attributes)
    return dimension_versions.groupBy(*dimension.natural_key).agg(
        F.count("*").alias("version_count"),
        F.sum("line_count").alias("line_count"),
        *(F.min(name).alias(name) for name in dimension.descriptions),
    )


def _load_dimension(
    spark: SparkSession, source: Source, target: str | None, dimension: Dimension
) -> DataFrame:
    staged = open_tables(spark, source)[EXPORT]
    dimensions = [dimension]
    with Scratch(spark) as scratch, Warehouse(spark, target).update() as draft:
        if FACT in draft and not draft[FACT].isEmpty():
            raise IntegrityError(
                f"New keys in {dimension.table} would not match the target's fact. Load the whole"
                " star, or merge into the dimension."
            )
        versions = scratch.keep(get_member_versions(parse(staged), dimensions))
        draft.write_all(
            build_dimension_tables(versions, dimensions)
            | build_conflict_tables(versions, dimensions)
        )
    if conflict_count := draft.rows_written.get(dimension.conflict_table):
        log.warning(
            "left out %d keys in conflict; see %s",
            conflict_count,
            dimension.conflict_table,
        )
    return draft[dimension.table]
