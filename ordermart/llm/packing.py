"""Bin-pack tokenised documents into training sequences, with a lower bound on the number needed.

Pieces are hash-partitioned into partitions of bounded size. Each partition is packed with best-fit
decreasing and gets a lower bound on its sequence count. A partition that meets its bound is optimal
and is left unchanged. The rest are grouped into pools, where the pieces of all partially filled
sequences are repacked together. The new packing is accepted only if it uses fewer sequences.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from ordermart.llm.bins import best_fit_decreasing, bin_count_lower_bound
from ordermart.llm.runtime import (
    StepMaterializer,
    repartition_by_keys,
    limit_arrow_batch_size,
)
from ordermart.llm.tokens import Encoder, read_tokenizer
from ordermart.sources.scratch import materialize

# Factor by which the number of partitions per pool grows in each repacking round.
_POOL_GROWTH = 4
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "_row long, length long, partition long, bin long, offset long, bins long, bound long"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = 0,
    with_ids: bool = True,
    **options: int,
) -> DataFrame:
    """Run ``tokenize_and_split`` and then ``pack_pieces``, passing ``options`` to the latter."""
    pieces = tokenize_and_split(docs, capacity, tokenizer, end_id, with_ids)
    return pack_pieces(pieces, capacity, **options)


def tokenize_and_split(
    docs: DataFrame, capacity: int, tokenizer: str | None, end_id: int, with_ids: bool
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start``, ``length``, ``ids_crc32`` (of little-endian 32-bit ids) and, if
    ``with_ids`` is set, ``ids``. A null or empty text yields only ``end_id``. Every row is processed,
    including duplicates and regardless of its id. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(
            _tokenize_and_split_batches, tokenizer_broadcast, capacity, end_id, with_ids
        ),
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 16_384, exchanges: int = 2
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Its ``length`` must be 1 to ``capacity``.

    Also adds the row's ``partition``, the number of sequences that partition uses
    (``partition_sequences``) and a lower bound for any packing of it (``partition_bound``). A task
    holds the lengths of up to roughly ``partition_pieces * 4 ** exchanges`` pieces.
    """
    keyed = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    n_partitions = max(math.ceil(keyed.count() / partition_pieces), 1)
    partition = F.pmod(F.xxhash64("_row"), F.lit(n_partitions)).alias("partition")
    partitioned = repartition_by_keys(
        keyed.select("_row", "length", partition), "partition"
    ).groupBy("partition")
    placements = partitioned.applyInPandas(
        lambda pdf: _pack_partition(pdf, capacity), _PLACEMENT_SCHEMA
    )

    with StepMaterializer(pieces.sparkSession) as steps:
        for repack_round in range(1, exchanges + 1):
            placements = steps.keep(placements)
            pool_id = F.floor(F.col("partition") / _POOL_GROWTH**repack_round)
            above_bound = placements.where("bins > bound").withColumn("pool", pool_id)
            pools = repartition_by_keys(above_bound, "pool").groupBy("pool")
            repacked = pools.applyInPandas(
                lambda pdf: _repack_pool(pdf, capacity), _PLACEMENT_SCHEMA
            )
            placements = placements.where("bins = bound").union(repacked)
        placements = materialize(placements)

    new_columns = {
        "sequence_id": F.shiftleft("partition", 32) + F.col("bin"),
        "offset": F.col("offset"),
        "partition": F.col("partition"),
        "partition_sequences": F.col("bins"),
        "partition_bound": F.col("bound"),
    }
    placements = placements.select(
        "_row", *(column.alias(name) for name, column in new_columns.items())
    )
    return keyed.drop(*new_columns).join(placements, "_row").drop("_row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split_batches(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        ids, text_bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, text_bounds[1:], end_id).astype("<i4")
        token_counts = np.diff(text_bounds) + 1
        piece_counts = -(-token_counts // capacity)
        text_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = token_counts[text_idx] - capacity * (
            piece_counts[text_idx] - 1 - piece_idx
        )
        lengths = np.minimum(ends, capacity)
        offsets = counts_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(text_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": np.fromiter(
                map(zlib.crc32, np.split(ids, offsets)[1:-1]), np.int64
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        yield pa.record_batch(columns)


def _pack_partition(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    if not pieces["length"].between(1, capacity).all():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    pieces = pieces.sort_values("_row")
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _add_offsets_and_bounds(pieces.assign(bin=bins), capacity)


def _repack_pool(pool: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack a pool as one partition, or keep the existing packing if that saves no sequences."""
    pool = pool.drop(columns="pool").sort_values("_row")
    sequences = pool.groupby(["partition", "bin"])
    is_underfilled = (sequences["length"].transform("sum") < capacity).to_numpy()
    bins = sequences.ngroup().to_numpy().copy()
    lengths = pool["length"].to_numpy()
    bins[is_underfilled] = sequences.ngroups + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    bins, used_bins = pd.factorize(bins)
    if len(used_bins) >= sequences.ngroups:
        return pool
    return _add_offsets_and_bounds(
        pool.assign(partition=pool["partition"].min(), bin=bins), capacity
    )


def _add_offsets_and_bounds(placements: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return placements.assign(
        offset=placements.groupby("bin")["length"].cumsum() - placements["length"],
        bins=placements["bin"].max() + 1,
        bound=bin_count_lower_bound(placements["length"].to_numpy(), capacity),
    )
