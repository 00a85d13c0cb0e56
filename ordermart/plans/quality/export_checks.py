"""Pre-load checks that detect data in the staged export that the warehouse would reject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.measures import line_count
from ordermart.model import CUSTOMER, EXPORT, LINE_COLUMNS, LOCATION, MAX_LENGTHS
from ordermart.operators.repeats import mark_repeated
from ordermart.operators.reshape import unpivot_entries
from ordermart.plans.quality.constraints import column_limits, value_constraints
from ordermart.plans.staging import lines
from ordermart.sources.scratch import Scratch, materialize
from ordermart.sources.tables import Source, open_tables


def check_staged_types(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines that fail to parse, overall and per column, before a load.

    An empty staging table raises an error, since loading it would wipe the warehouse.
    """
    staged_df = open_tables(spark, source)[EXPORT]
    lines.require_lines(staged_df)
    counts = lines.parse(staged_df).agg(
        line_count("total_rows"),
        rules.count_violations(lines.IS_INVALID).alias("bad_rows"),
        *(
            rules.count_violations(rule).alias(f"bad_{name}")
            for name, rule in lines.PARSE_FAILURE_RULES.items()
        ),
    )
    return counts.withColumn(
        "status", F.when(F.col("bad_rows") == 0, "PASS").otherwise("WARNING")
    )


def check_column_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and values over the maximum length in each string column of the export."""
    return column_limits(open_tables(spark, source)[EXPORT], MAX_LENGTHS)


def check_value_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the valid lines that violate each fact constraint and report the lowest row id."""
    return value_constraints(
        lines.read_parsed_export(spark, source).filter(lines.IS_VALID), "row_id"
    )


def check_natural_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers, locations and row ids with conflicting attributes in the candidate lines.

    Such a key cannot be loaded: it would match multiple dimension members or multiple fact rows.
    """
    with Scratch(spark) as scratch:
        flagged_df = mark_repeated(
            open_tables(spark, source)[EXPORT], "row_id", scratch
        )
        return materialize(_find_key_conflicts(flagged_df))


def _find_key_conflicts(flagged_df: DataFrame) -> DataFrame:
    def to_string_array(columns: Sequence[str]) -> Column:
        return F.expr(
            f"array({', '.join(f'string({lines.text_of(name)})' for name in columns)})"
        )

    key_specs = {
        "customer": (CUSTOMER.natural_key, CUSTOMER.descriptions),
        "location": (LOCATION.natural_key, LOCATION.descriptions),
        "source_row": (LINE_COLUMNS[:1], LINE_COLUMNS[1:]),
    }
    key_exprs = {
        key_name: [
            to_string_array(key).alias("key"),
            to_string_array(attributes).alias("version"),
        ]
        for key_name, (key, attributes) in key_specs.items()
    }
    candidates = lines.parse(flagged_df).filter(lines.IS_CANDIDATE)
    return (
        candidates.select("is_repeated", unpivot_entries("key_name", key_exprs))
        .filter("key_name <> 'source_row' OR is_repeated")
        .groupBy("key_name", "key", "version")
        .count()
        .groupBy("key_name", "key")
        .agg(F.count("*").alias("version_count"), F.sum("count").alias("line_count"))
        .filter("version_count > 1")
        .selectExpr(
            "key_name",
            "array_join(key, '|') AS key_value",
            "version_count",
            "line_count",
        )
    )
