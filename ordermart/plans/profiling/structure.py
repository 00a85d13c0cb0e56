"""Profile the structure of the export: rows, columns and grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.model import EXPORT, LINE_COLUMNS
from ordermart.operators.repeats import mark_repeated
from ordermart.sources.scratch import Scratch, materialize
from ordermart.sources.tables import Source, open_tables


def profile_structure(spark: SparkSession, source: Source) -> DataFrame:
    """Report the export's size, duplicate rows and row ids, and null or empty values."""
    with Scratch(spark) as scratch:
        lines = mark_repeated(open_tables(spark, source)[EXPORT], "row_id", scratch)
        return materialize(_compute_structure_metrics(lines))


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls, empty strings and distinct values in each export column.

    All columns are unpivoted and counted together, which takes one scan and one shuffle.
    """
    export_df = open_tables(spark, source)[EXPORT]
    string_values = F.array(*(F.expr(f"string({name})") for name in LINE_COLUMNS))
    unpivoted_df = export_df.select(F.posexplode(string_values).alias("place", "value"))
    value_counts = unpivoted_df.groupBy("place", "value").count()
    column_stats = value_counts.groupBy("place").agg(
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("count"))).alias("empty_count"),
        F.count("value").alias("distinct_count"),
    )
    names = spark.range(1).select(
        F.posexplode(F.lit(list(LINE_COLUMNS))).alias("place", "name")
    )
    profile_df = names.join(column_stats, "place", "left").selectExpr(
        "name AS column_name",
        "place + 1 AS column_position",
        "null_count",
        "empty_count",
        "distinct_count",
    )
    return profile_df.fillna(0)


def profile_order_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Report lines per order and how often an order lists the same product more than once."""
    lines = open_tables(spark, source)[EXPORT].filter("order_id IS NOT NULL")
    duplicate_count = F.when(F.isnotnull("product_id"), F.col("count") - 1).otherwise(0)
    pair_counts = lines.groupBy("order_id", "product_id").count()
    order_stats = pair_counts.groupBy("order_id").agg(
        F.sum("count").alias("lines"),
        F.count_if(duplicate_count > 0).alias("repeated"),
        F.sum(duplicate_count).alias("surplus"),
    )
    metrics_df = order_stats.agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("order_count"),
        F.avg("lines").alias("lines_per_order"),
        F.max("lines").alias("max_lines"),
        F.sum("repeated").alias("repeated_pairs"),
        F.sum("surplus").alias("surplus_lines"),
    )
    return metrics_df.fillna(0, ["line_count", "repeated_pairs", "surplus_lines"])


def _compute_structure_metrics(lines: DataFrame) -> DataFrame:
    missing_sql = " + ".join(
        f"int(coalesce(string({name}), '') = '')" for name in LINE_COLUMNS
    )
    # Only rows with a duplicate or null id can be duplicates, so only those are grouped by content.
    row_struct = F.when(
        F.col("is_repeated") | F.isnull("row_id"), F.struct(*LINE_COLUMNS)
    )
    grouped_df = (
        lines.withColumn("missing", F.expr(missing_sql))
        .groupBy(row_struct.alias("line"), "missing")
        .agg(F.count("*").alias("size"))
    )
    metrics_df = grouped_df.selectExpr(
        "sum(size) AS row_count",
        f"{len(LINE_COLUMNS)} AS column_count",
        "sum(if(line IS NULL, 0, size - 1)) AS duplicate_rows",
        "sum(if(line.row_id IS NULL, 0, size)) - count(DISTINCT line.row_id) AS duplicate_row_ids",
        "sum(missing * size) AS missing_values",
        "sum(if(missing > 0, size, 0)) AS incomplete_rows",
    )
    return metrics_df.fillna(0)
