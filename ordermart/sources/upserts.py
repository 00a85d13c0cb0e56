"""Upsert into a large keyed table at a cost that scales with the change, not the table size.

Inserts are appended. Updates go to a small pending corrections table, which is merged with the
base table on read and periodically compacted into it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.sources.scratch import Scratch
from ordermart.sources.warehouse import Draft, corrections_table_name, partition_value

SHARD = "shard"
# Compaction threshold. Bounds both the pending corrections and the small files left by appends.
CHANGES_PER_FOLD = 64
# Keys are sequential and a batch mostly holds recent ones, so sharding by ranges of four million
# keys means a batch reads few shards. Assigning the ranges round-robin bounds the shard count.
_KEY_RANGE_BITS = 22
_NUM_SHARDS = 1_024
# A task writes one file per shard in its input.
_MAX_FILES_PER_TASK = 16


class UpsertResult(NamedTuple):
    """A table's rows for the upserted keys, before and after the upsert."""

    before: DataFrame
    after: DataFrame
    key_count: int


def upsert(
    draft: Draft,
    table: str,
    source_df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> UpsertResult:
    """Merge ``source_df`` into a table on the integer ``key``, creating the table if needed.

    ``merge_fn`` receives the union of the incoming rows and the existing rows with the same keys,
    and returns one row per key. Only the shards for these keys are read, and only once.
    """
    shard = F.pmod(F.shiftright(key, _KEY_RANGE_BITS), F.lit(_NUM_SHARDS)).cast("int")
    observation = Observation()
    metrics = F.collect_set(shard).alias("shards"), F.count("*").alias("keys")
    keys_df = scratch.keep(
        source_df.select(key).distinct().observe(observation, *metrics)
    )
    affected_shards = set(observation.get["shards"])

    draft.declare(table, {**dict(source_df.dtypes), SHARD: "int"}, SHARD)
    before_df = (
        draft.read(table, affected_shards).join(keys_df, key, "left_semi").drop(SHARD)
    )
    if not affected_shards:
        return UpsertResult(before_df, before_df, 0)
    if draft.tables[table].folders:
        before_df = scratch.keep(before_df)
    after_df = scratch.keep(
        merge_fn(before_df.unionByName(source_df)).withColumn(SHARD, shard)
    )
    inserts_df = after_df.join(before_df, key, "left_anti")
    if len(affected_shards) > _MAX_FILES_PER_TASK:
        # Rebalancing splits a large shard across tasks and writes a small one as a single file.
        inserts_df = inserts_df.hint("rebalance", SHARD)
    apply_changes(
        draft, table, key, inserts_df, after_df.join(before_df, key, "left_semi")
    )
    return UpsertResult(before_df, after_df.drop(SHARD), observation.get["keys"])


def apply_changes(
    draft: Draft, table: str, key: str, inserts_df: DataFrame, updates_df: DataFrame
) -> None:
    """Apply inserts and updates to a partitioned table, compacting it at the change threshold."""
    draft.append(table, inserts_df)
    if not updates_df.isEmpty():
        draft.correct(table, updates_df, key)
    if draft.tables[table].changes >= CHANGES_PER_FOLD:
        compact_table(draft, table)


def compact_table(draft: Draft, table: str) -> None:
    """Rewrite partitions with pending corrections or multiple folders. The data is unchanged."""
    metadata = draft.tables[table]
    if not metadata.changes:
        return
    folder_counts = Counter(map(partition_value, metadata.folders))
    partitions = {partition for partition, count in folder_counts.items() if count > 1}
    if metadata.corrected_by:
        pending_df = draft[corrections_table_name(table)]
        # A correction can move a row between partitions, so rewrite its old partition too.
        old_df = draft.read_uncorrected(table).join(
            pending_df, metadata.corrected_by, "left_semi"
        )
        partitions_df = (
            old_df.unionByName(pending_df).select(metadata.partition_by).distinct()
        )
        partitions |= {partition for (partition,) in partitions_df.collect()}
    draft.replace_partitions(table, draft.read(table, partitions), partitions)
    draft.forget(corrections_table_name(table))
    draft.amend(table, corrected_by=None, changes=0)
