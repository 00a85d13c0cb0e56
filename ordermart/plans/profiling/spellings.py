"""Detect conflicting names and inconsistent spellings in the export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import folded
from ordermart.model import EXPORT
from ordermart.operators.reshape import unpivot_entries
from ordermart.sources.tables import Source, open_tables

FREE_TEXT_COLUMNS = (
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "postal_code",
    "category",
    "sub_category",
    "product_name",
)


def profile_id_name_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find product and customer ids that map to more than one name."""
    entities = {
        entity: [
            F.col(f"{entity}_id").alias("entity_id"),
            F.col(f"{entity}_name").alias("name"),
        ]
        for entity in ("product", "customer")
    }
    pairs = (
        open_tables(spark, source)[EXPORT]
        .select(unpivot_entries("entity", entities))
        .dropna()
    )
    name_counts = pairs.groupBy("entity", "entity_id", "name").count()
    id_stats = name_counts.groupBy("entity", "entity_id").agg(
        F.count("*").alias("name_count"),
        F.sum("count").alias("line_count"),
        F.min("name").alias("min_name"),
        F.max("name").alias("max_name"),
    )
    return id_stats.filter("name_count > 1")


def profile_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find values differing only in case or trailing spaces, which many databases treat as equal."""
    variants_df = find_spelling_variants(
        open_tables(spark, source)[EXPORT], FREE_TEXT_COLUMNS
    )
    return variants_df.drop("folded")


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each column's normalized (``folded``) values that have multiple spellings.

    The most frequent spelling is returned as ``usual_spelling``.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "spelling").dropna()
    spelling_counts = unpivoted_df.groupBy("column_name", "spelling").count()
    grouped_df = spelling_counts.groupBy(
        "column_name", folded("spelling").alias("folded")
    ).agg(
        F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
            "usual_spelling"
        ),
        F.count("*").alias("spelling_count"),
        F.sum("count").alias("line_count"),
        (F.sum("count") - F.max("count")).alias("variant_lines"),
    )
    return grouped_df.filter("spelling_count > 1")
