"""Read source CSV files as numbered lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import Lookup, lookup
from ordermart.sources.scratch import materialize


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at a path or glob pattern into the ``export_csv_lines`` schema.

    Large files are read in parallel splits. Each task numbers its own lines, and the numbers are
    then offset by the line counts of the file's earlier splits, so no task needs the whole file.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.min("position").alias("first"), F.count("*").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name",
        "split",
        (running_total - F.col("lines") - F.col("first") + 1).alias("shift"),
    )
    return lookup(lines_df, Lookup(offsets_df, ["file_name", "split"])).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )
