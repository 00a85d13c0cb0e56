"""Validate staged lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions import rules
from ordermart.functions.measures import line_count, order_count, total_sales
from ordermart.model import EXPORT
from ordermart.plans.staging.lines import (
    IS_INVALID,
    IS_VALID,
    PARSE_FAILURE_RULES,
    raw_columns,
    parse,
    clean_valid_lines,
)
from ordermart.sources.scratch import new_folder
from ordermart.sources.tables import Source, open_stream
from ordermart.streaming import FILES_PER_BATCH
from ordermart.streaming.batches import run_queries

CLEAN_LINES = "clean_lines"
QUARANTINE = "quarantine"


def stream_validate_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append parsed valid lines to ``clean_lines`` and raw invalid lines to ``quarantine``.

    Both are folders in the target, written by Spark's file sink with exactly-once semantics.
    Returns line count, order count and sales per outcome: valid, or the first unparseable column.
    """
    root = target or new_folder(spark, "validation")
    parsed_df = parse(open_stream(spark, source, EXPORT, files_per_batch))
    reject_reasons = rules.violated_rule_names(PARSE_FAILURE_RULES).alias(
        "reject_reasons"
    )
    streams = {
        CLEAN_LINES: clean_valid_lines(parsed_df.filter(IS_VALID)),
        QUARANTINE: parsed_df.filter(IS_INVALID).select(*raw_columns(), reject_reasons),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{root}/{name}")
        for name, df in streams.items()
    }
    run_queries(writers, root, every)

    clean_df, quarantined_df = (
        spark.read.schema(df.schema).parquet(f"{root}/{name}")
        for name, df in streams.items()
    )
    outcomes_df = clean_df.selectExpr(
        "'valid' AS outcome", "order_id", "sales_amount"
    ).union(
        quarantined_df.selectExpr(
            "substring_index(reject_reasons, ',', 1)", "order_id", "NULL"
        )
    )
    return outcomes_df.groupBy("outcome").agg(
        line_count(), order_count(), total_sales()
    )
