"""Preview what a reload would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import TOTAL_TYPE
from ordermart.model import DIMENSIONS, EXPORT, MEASURES
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.repeats import mark_repeated
from ordermart.plans.staging.lines import IS_VALID, raw_columns, parse
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch, materialize
from ordermart.sources.tables import Source

# Natural keys behind a fact row's foreign keys. Names, segments and countries are excluded because
# they are descriptive dimension attributes.
_DIMENSION_COLUMNS = (
    "order_date",
    "ship_date",
    *(name for dimension in DIMENSIONS for name in dimension.natural_key),
)
_COMPARED_COLUMNS = ("order_id", *MEASURES, *_DIMENSION_COLUMNS)
_DELTA_COLUMNS = {"sales_delta": "sales_amount", "profit_delta": "profit"}


def diff_export_against_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each row ID in the valid export lines as new, changed, unchanged or conflict.

    A conflict means the export has differing versions of a row. The deltas show how sales and
    profit would change. Warehouse rows missing from the export are omitted.
    """
    with Scratch(spark) as scratch:
        return materialize(
            _classify_changes(_compare_lines(Star(spark, source), scratch))
        )


def _classify_changes(compared: DataFrame) -> DataFrame:
    delta_aggs = [F.min(name).alias(name) for name in _DELTA_COLUMNS]
    agg_exprs = (
        F.every("is_new").alias("is_new"),
        F.every("is_same").alias("is_same"),
        *delta_aggs,
    )
    versions = compared.groupBy("row_id", "version").agg(*agg_exprs)
    row_diffs = versions.groupBy("row_id").agg(
        (F.count("*") > 1).alias("is_conflict"), *agg_exprs
    )
    change_kind = (
        F.when(F.col("is_conflict"), "conflict")
        .when(F.col("is_new"), "new")
        .when(F.col("is_same"), "unchanged")
        .otherwise("changed")
    )
    deltas = (
        F.when(~F.col("is_conflict"), F.col(name)).cast(TOTAL_TYPE).alias(name)
        for name in _DELTA_COLUMNS
    )
    return row_diffs.select("row_id", change_kind.alias("change_kind"), *deltas)


def _compare_lines(star: Star, scratch: Scratch) -> DataFrame:
    """Compare valid export lines with stored rows, keeping raw values only for duplicate IDs."""
    export = star.tables[EXPORT].filter("row_id IS NOT NULL")
    version = F.when(F.col("is_repeated"), F.struct(*raw_columns()))
    flagged = mark_repeated(export, "row_id", scratch)
    incoming = parse(flagged).filter(IS_VALID).withColumn("version", version)
    stored_lookup = Lookup(
        _denormalize_stored_lines(star, export, scratch), ["row_id"], "left"
    )

    def compute_delta(measure: str) -> Column:
        return F.col(measure) - F.coalesce(f"stored.{measure}", F.lit(0))

    # A null on either side counts as a difference.
    all_equal = " AND ".join(f"{name} = stored.{name}" for name in _COMPARED_COLUMNS)
    return lookup(incoming, stored_lookup, keys_from=export).select(
        "row_id",
        "version",
        F.isnull("stored").alias("is_new"),
        F.expr(f"({all_equal}) IS TRUE").alias("is_same"),
        *(
            compute_delta(measure).alias(name)
            for name, measure in _DELTA_COLUMNS.items()
        ),
    )


def _denormalize_stored_lines(
    star: Star, export: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join dimension columns onto the fact rows whose row IDs appear in the export.

    The fact table is filtered first, so only matching rows are widened with string columns. The
    result is materialized; if it turns out to be small, the export is never shuffled.
    """
    export_ids = export.selectExpr("row_id AS source_row_id").distinct()
    matched = scratch.keep(star.fact.join(export_ids, "source_row_id", "left_semi"))
    lines = star.lines(*_DIMENSION_COLUMNS, of=matched, how="left")
    stored_struct = F.struct(*_COMPARED_COLUMNS).alias("stored")
    return scratch.keep(
        lines.select(F.col("source_row_id").alias("row_id"), stored_struct)
    )
