"""Helpers that limit Python worker memory and the disk usage of multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.arrays import run_starts
from ordermart.session import shuffle_partitions
from ordermart.sources.scratch import Scratch

# Target bytes of text per sub-batch, chosen so that the working arrays fit in the CPU cache.
_SUB_BATCH_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_sub_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``_SUB_BATCH_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    batch_starts = np.flatnonzero(run_starts(end_offsets // _SUB_BATCH_BYTES)).tolist()
    return (slice(*bounds) for bounds in pairwise([*(batch_starts or [0]), len(texts)]))


def make_text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` per sub-batch. The first column must be text."""
    limit_arrow_batch_size(spark)

    def apply_in_sub_batches(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[row_slice] for column in columns))
            for row_slice in iter_sub_batches(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_sub_batches, return_type)


def map_sub_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow sub-batch of ``df``, which must have a ``text`` column."""
    limit_arrow_batch_size(df.sparkSession)

    def apply_in_sub_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            function(batch[row_slice])
            for batch in batches
            for row_slice in iter_sub_batches(batch["text"])
        )

    return df.mapInArrow(apply_in_sub_batches, schema)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with a fixed count, so Spark won't coalesce small but costly partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


class StepMaterializer(Scratch):
    """Materialize an operator's intermediate results, cleaning up shuffle files after each step."""

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_CLEANUP_SETTING)
        conf.set(_CLEANUP_SETTING, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(_CLEANUP_SETTING, previous_value)
