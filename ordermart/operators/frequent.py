"""Partial broadcast joins that reduce shuffling when a lookup table is too large to broadcast.

A small fraction of customers or products usually accounts for most order lines. The lookup rows
for these hot keys are broadcast, up to the session's threshold, and only the rest are shuffled.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.operators.joins import Lookup, fits_broadcast, lookup
from ordermart.operators.reshape import union_all
from ordermart.session import broadcast_threshold, estimate_size_bytes
from ordermart.sources.scratch import Scratch, materialize

# Each split table doubles the number of input scans.
_MAX_SPLIT_TABLES = 2
# A subset compresses less well than the full table, so target this fraction of the threshold.
_BROADCAST_LIMIT_FRACTION = 0.85


def lookup_hot_keys_first(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join like ``lookup``, but broadcast the hot-key rows of the largest tables.

    ``rows`` is scanned several times and should be materialized.
    """
    spark = rows.sparkSession
    sizes = {join: estimate_size_bytes(join.table) for join in lookups}
    large_joins = [
        join for join in lookups if sizes[join] > broadcast_threshold(spark) > 0
    ]
    largest = sorted(large_joins, key=sizes.get, reverse=True)[:_MAX_SPLIT_TABLES]
    hot_dfs = run_concurrently(
        spark, *(partial(_select_hot_rows, rows, join) for join in largest)
    )

    branches = [(rows, list(lookups))]
    for join, hot_df in zip(largest, hot_dfs, strict=True):
        if fits_broadcast(hot_df) and not hot_df.isEmpty():
            branches = [
                split
                for branch in branches
                for split in _split_by_hot_keys(*branch, join, hot_df)
            ]
    tasks = (partial(lookup, branch_df, *joins) for branch_df, joins in branches)
    return union_all(run_concurrently(spark, *tasks))


def _select_hot_rows(rows: DataFrame, join: Lookup) -> DataFrame:
    """Return the most frequently referenced lookup rows, materialized so their size is known."""
    spark = rows.sparkSession
    fraction = (
        _BROADCAST_LIMIT_FRACTION
        * broadcast_threshold(spark)
        / estimate_size_bytes(join.table)
    )
    with Scratch(spark) as scratch:
        key_counts = scratch.keep(
            rows.groupBy(*join.on).agg(F.count("*").alias("_uses"))
        )
        count_threshold = key_counts.agg(
            F.percentile_approx("_uses", 1 - fraction)
        ).scalar()
        hot_keys = key_counts.filter(F.col("_uses") > count_threshold)
        return materialize(join.table.join(hot_keys, list(join.on), "left_semi"))


def _split_by_hot_keys(
    rows: DataFrame, lookups: list[Lookup], join: Lookup, hot_df: DataFrame
) -> list[tuple[DataFrame, list[Lookup]]]:
    """Split ``rows`` into hot and cold branches, each paired with its lookups.

    The hot branch uses ``hot_df`` in place of ``join.table``.
    """
    hot_keys = F.broadcast(hot_df.select(*join.on))
    matched_df, unmatched_df = (
        rows.join(hot_keys, list(join.on), how).select(*rows.columns)
        for how in ("left_semi", "left_anti")
    )
    hot_lookups = [
        replace(spec, table=hot_df) if spec is join else spec for spec in lookups
    ]
    return [(matched_df, hot_lookups), (unmatched_df, lookups)]
