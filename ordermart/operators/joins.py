"""Skew-aware joins from a large DataFrame to lookup tables with unique keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sieve import flag_possible_matches
from ordermart.session import (
    broadcast_threshold,
    estimate_size_bytes,
    shuffle_partitions,
)

# Keys are counted per hash bucket to bound the aggregation regardless of key cardinality.
_KEY_BUCKETS = 1 << 16
# Any key has a large share of a tiny input, so a hot key must also exceed this row count.
_FEW_ROWS = 20
# Salts are hash-partitioned, so they spread evenly only if each is a small part of a task's load.
_SALTS_PER_TASK = 8
# Cap the task count that salting targets, so replication grows the lookup table by only about an
# eighth. Adaptive query execution handles the remaining skew on larger clusters.
_MAX_SALTED_TASKS = 1_000
# Maximum build-side size per task for a shuffle hash join, in bytes as stored.
_MAX_HASH_JOIN_BYTES = 8 << 20


@dataclass(frozen=True, eq=False)
class Lookup:
    """A join to ``table``. The join keys ``on`` must have the same names and types on both sides.

    ``how`` is one of inner, left, left_semi and left_anti.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "inner"


def exists_lookup(table: DataFrame, on: Sequence[str], flag_col: str) -> Lookup:
    """Build a lookup that adds ``flag_col``: true if the key exists in ``table``, else null."""
    return Lookup(table.select(*on, F.lit(True).alias(flag_col)), on, "left")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= broadcast_threshold(table.sparkSession)


def lookup(
    rows: DataFrame, *lookups: Lookup, keys_from: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to each lookup table, salting hot keys to avoid skew.

    Tables within the session's broadcast threshold are broadcast. For larger tables, one scan of
    the join keys detects hot keys, including null. Hot keys are salted in proportion to their
    frequency, and only their lookup rows are replicated.

    If ``rows`` is expensive to compute, pass a materialized DataFrame with a similar key
    distribution as ``keys_from``.
    """
    large_joins = [join for join in lookups if not fits_broadcast(join.table)]
    salts = (
        _compute_salt_counts(rows if keys_from is None else keys_from, large_joins)
        if large_joins
        else {}
    )
    # The salt must be deterministic across task retries, so it cannot be random. Hash the first
    # column (usually the row ID) with the partition ID, which also spreads duplicate rows.
    seed = F.hash(rows.columns[0], F.spark_partition_id())

    for join in _order_joins_by_cost(lookups, large_joins):
        if join in large_joins:
            rows = _shuffled_join(rows, join, salts.get(join), seed)
        else:
            rows = rows.join(F.broadcast(join.table), list(join.on), join.how)
    return rows


def lookup_sparse(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join like ``lookup``, optimized for left joins with a low match rate.

    For tables too large to broadcast, a Bloom filter limits the shuffle to rows that may match.
    In that case ``rows`` is scanned several times and should be cheap to read.
    """
    if any(join.how != "left" for join in lookups):
        raise ValueError("Only a left join keeps the rows that the sieve sets aside.")
    large_joins = [join for join in lookups if not fits_broadcast(join.table)]
    if large_joins:
        flag_cols = [f"_possible_{index}" for index in range(len(large_joins))]
        for join, flag_col in zip(large_joins, flag_cols, strict=True):
            rows = flag_possible_matches(rows, join.table.select(*join.on), flag_col)
        may_match = F.expr(" OR ".join(flag_cols))
        candidates, unmatched = (
            rows.filter(cond).drop(*flag_cols) for cond in (may_match, ~may_match)
        )
        rows = unmatched.unionByName(
            lookup(candidates, *large_joins), allowMissingColumns=True
        )
    return lookup(rows, *(join for join in lookups if join not in large_joins))


def _order_joins_by_cost(
    lookups: Sequence[Lookup], large_joins: Sequence[Lookup]
) -> list[Lookup]:
    """Order joins to keep shuffled rows narrow: resolve wide keys first, add attributes last."""
    small_joins = [join for join in lookups if join not in large_joins]
    widening = [
        join for join in small_joins if len(join.table.columns) > 2 * len(join.on)
    ]
    narrowing = [join for join in small_joins if join not in widening]
    return [*narrowing, *sorted(large_joins, key=lambda join: -len(join.on)), *widening]


def _bucket(join: Lookup) -> Column:
    return F.pmod(F.xxhash64(*join.on), F.lit(_KEY_BUCKETS)).cast("int")


def _compute_salt_counts(
    rows: DataFrame, joins: Sequence[Lookup]
) -> dict[Lookup, dict[int, int]]:
    """Return each join's salt counts for buckets exceeding half the average rows per task."""
    num_tasks = min(shuffle_partitions(rows.sparkSession), _MAX_SALTED_TASKS)
    buckets = rows.select(
        F.posexplode(F.array(*map(_bucket, joins))).alias("join", "bucket")
    )
    counts = buckets.groupBy("join", "bucket").count()
    row_count = counts.agg(F.sum("count") / len(joins)).scalar()
    shares = counts.withColumn("share", F.col("count") / row_count)
    # Shares sum to 1, so this collects fewer than 2 * num_tasks buckets per join.
    hot_buckets = shares.filter(
        (F.col("share") > 0.5 / num_tasks) & (F.col("count") > _FEW_ROWS)
    ).collect()
    salts: dict[Lookup, dict[int, int]] = {}
    for row in hot_buckets:
        salt_count = math.ceil(_SALTS_PER_TASK * row.share * num_tasks)
        salts.setdefault(joins[row.join], {})[row.bucket] = salt_count
    return salts


def _shuffled_join(
    rows: DataFrame, join: Lookup, salts: dict[int, int] | None, seed: Column
) -> DataFrame:
    spark, table = rows.sparkSession, join.table
    # Use a shuffle hash join to avoid sorting when each lookup partition is small enough.
    partition_bytes = estimate_size_bytes(table) // shuffle_partitions(spark)
    if partition_bytes <= min(broadcast_threshold(spark), _MAX_HASH_JOIN_BYTES):
        table = table.hint("shuffle_hash")
    if not salts:
        return rows.join(table, list(join.on), join.how)

    salt_map = F.create_map(
        *(F.lit(value) for entry in salts.items() for value in entry)
    )
    salt_count = F.coalesce(F.try_element_at(salt_map, _bucket(join)), F.lit(1))
    salted = rows.withColumn("_salt", F.pmod(seed, salt_count))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*join.on, "_salt"], join.how).drop("_salt")
