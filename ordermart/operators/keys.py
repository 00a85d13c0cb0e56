"""Dense surrogate keys, assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import shuffle_partitions

_BUCKETS_PER_TASK = 16


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    unique_key: Sequence[str],
    after: int = 0,
    cluster_by: Column | None = None,
    parts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Prepend a column ``key_col`` of unique, consecutive keys starting at ``after + 1``.

    Rows are numbered in key hash order. Hash buckets are ranked in parallel and offset by the row
    count of the preceding buckets, so only the bucket counts go through a single task. The result
    depends only on the keys, not on input order, configuration or task retries.

    Rows with the same ``cluster_by`` value get adjacent keys; each such group must be small.
    ``df`` is scanned twice and should be cheap to read.

    Each DataFrame in ``parts`` holds additional columns for the same rows, keyed by ``unique_key``.
    They are merged in the shuffle that the numbering already requires.
    """
    bucket_bits = (_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    key_hash = F.xxhash64(*unique_key) if cluster_by is None else F.xxhash64(cluster_by)
    bucket = F.shiftright(key_hash, 64 - bucket_bits)
    bucketed = df.withColumns({"_hash": key_hash, "_bucket": bucket})

    offset = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    offsets = (
        bucketed.groupBy("_bucket").count().select("_bucket", offset.alias("_start"))
    )
    if parts:
        for part in parts:
            df = df.unionByName(part, allowMissingColumns=True)
        partitioned = df.withColumn("_bucket", bucket).repartition("_bucket")
        agg_exprs = (
            F.first(name, True).alias(name) for name in df.drop(*unique_key).columns
        )
        grouped = partitioned.withColumn("_hash", key_hash).groupBy(
            "_bucket", "_hash", *unique_key
        )
        bucketed = grouped.agg(*agg_exprs)
    rank = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_hash", *unique_key)
    )
    # Safe to broadcast: there are at most 2 ** bucket_bits offsets, regardless of row count.
    ranked = bucketed.withColumn("_rank", rank).join(F.broadcast(offsets), "_bucket")
    return ranked.select(
        (F.col("_start") + F.col("_rank") + after).alias(key_col), *df.columns
    )
