"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.concurrency import run_concurrently
from ordermart.errors import ConfigurationError
from ordermart.session import is_single_node
from ordermart.sources.files import ManagedFolder

# Codec for intermediate copies of all lines, where file size matters more than write speed.
HIGH_COMPRESSION_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster that would not be
    shared between machines, so there it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_node(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files that last for this run, and read it back.

    Besides truncating lineage, this gives Spark accurate size statistics and enables column
    pruning downstream, neither of which ``checkpoint()`` does.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, shared_folder(spark), "result")
    materialized_df = _store(df, folder.path)
    folder.remove_at_exit()
    return materialized_df


def _store(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Temporary storage for materialized DataFrames, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, shared_folder(spark), "scratch")

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        return _store(df, self.new_path())

    def keep_compact(self, df: DataFrame) -> DataFrame:
        """Materialize a large DataFrame with the high-compression codec."""
        return _store(df, self.new_path(), HIGH_COMPRESSION_CODEC)

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several DataFrames concurrently."""
        return run_concurrently(self._spark, *(partial(self.keep, df) for df in dfs))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()
