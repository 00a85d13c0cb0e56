"""Run streaming queries and apply their micro-batches to a warehouse exactly once.

Corrections apply however late they arrive, so no watermark could safely evict state. State is
therefore stored in warehouse tables rather than on the executors. Each batch publishes all of its
table changes atomically and is idempotent, so it can safely be replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermart.sources.scratch import Scratch
from ordermart.sources.upserts import upsert
from ordermart.sources.warehouse import Draft, Warehouse, empty_table


def run_queries(
    writers: Mapping[str, DataStreamWriter], root: str, every: str | None
) -> None:
    """Run named queries concurrently, checkpointing under ``root``. If one fails, stop them all."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as cleanup:
        running = []
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{root}/_checkpoints/{name}")
            running.append(writer.trigger(**trigger).start())
            cleanup.callback(running[-1].stop)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]


def run_micro_batches(
    stream_df: DataFrame,
    apply_batch: Callable[[Draft, DataFrame, Scratch], None],
    warehouse: Warehouse,
    table: str,
    every: str | None,
) -> DataFrame:
    """Apply each micro-batch to a warehouse draft and publish it. Return the final ``table``."""

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        with Scratch(spark) as scratch, Warehouse(
            spark, warehouse.root
        ).update() as draft:
            apply_batch(draft, batch, scratch)

    run_queries(
        {table: stream_df.writeStream.foreachBatch(publish_batch)},
        warehouse.root,
        every,
    )
    if table not in warehouse.current():
        publish_batch(empty_table(warehouse.spark, dict(stream_df.dtypes)), 0)
    return warehouse.current()[table]


def deduplicate_messages(
    draft: Draft, table: str, messages_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Drop duplicate messages and any whose ``feed_id`` was in an earlier batch for ``table``."""
    ids_df = messages_df.select("feed_id")
    seen = upsert(
        draft, f"{table}_seen", ids_df, "feed_id", lambda df: df.distinct(), scratch
    )
    return messages_df.distinct().join(seen.before, "feed_id", "left_anti")
