"""Parse the date and numeric columns of staged lines.

A line is *valid* if its two dates and four measures can be parsed. It is a *candidate* for loading
if it is valid and all its other columns are also non-null.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import EmptyStagingError
from ordermart.functions import rules
from ordermart.functions.parsing import read_date, parse_value
from ordermart.model import EXPORT, LINE_COLUMNS, VALUE_TYPES
from ordermart.operators.reshape import evaluate_once
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "quarantined_lines"

# SQL predicates on parsed lines.
PARSE_FAILURE_RULES = {name: f"{name} IS NULL" for name in VALUE_TYPES}
IS_INVALID = rules.any_of(PARSE_FAILURE_RULES.values())
IS_VALID = f"NOT {IS_INVALID}"
IS_CANDIDATE = f"NOT {rules.any_null(LINE_COLUMNS)}"


def require_lines(staged_df: DataFrame) -> None:
    """Raise ``EmptyStagingError`` if there are no staged lines."""
    if staged_df.isEmpty():
        raise EmptyStagingError


def text_of(name: str) -> str:
    """Return the name of the column that holds the raw value of ``name`` after parsing."""
    return f"{name}_text" if name in VALUE_TYPES else name


def parse(staged_df: DataFrame) -> DataFrame:
    """Parse the dates and measures, keeping their raw text. Unparseable values become null."""
    renamed_df = staged_df.withColumnsRenamed(
        {name: text_of(name) for name in VALUE_TYPES}
    )
    parsed_cols = (
        parse_value(F.col(text_of(name)), dtype).alias(name)
        for name, dtype in VALUE_TYPES.items()
    )
    return renamed_df.select("*", evaluate_once(*parsed_cols))


def select_parsed_dates(staged_df: DataFrame) -> DataFrame:
    """Select only the parsed order and ship dates. Unparseable values become null."""
    date_cols = (
        read_date(F.col(name)).alias(name) for name in ("order_date", "ship_date")
    )
    return staged_df.select(evaluate_once(*date_cols))


def raw_columns(*names: str) -> list[Column]:
    """Return the raw columns of parsed lines under their staging names; all of them by default."""
    return [F.expr(f"{text_of(name)} AS {name}") for name in names or LINE_COLUMNS]


def read_parsed_export(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse the staging table."""
    return parse(open_tables(spark, source)[EXPORT])


def clean_valid_lines(valid_df: DataFrame) -> DataFrame:
    """Select typed columns, trim postal codes and flag rule violations without dropping rows."""
    return valid_df.select(*LINE_COLUMNS).withColumns(
        {
            "postal_code": F.trim("postal_code"),
            "non_positive_quantity": F.expr(rules.NON_POSITIVE_QUANTITY),
            "discount_out_of_range": F.expr(rules.DISCOUNT_OUT_OF_RANGE),
        }
    )


def typed_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid staged lines, typed and flagged for an out-of-range quantity or discount."""
    return clean_valid_lines(read_parsed_export(spark, source).filter(IS_VALID))


def rejected_order_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write invalid staged lines to ``quarantined_lines``, listing their unparseable columns."""
    invalid_df = read_parsed_export(spark, source).filter(IS_INVALID)
    reasons = rules.violated_rule_names(PARSE_FAILURE_RULES).alias("reject_reasons")
    rejected_df = invalid_df.select(
        *raw_columns("row_id", "order_id", *VALUE_TYPES), reasons
    )
    with Warehouse(spark, target).update() as txn:
        if row_count := txn.write(QUARANTINE, rejected_df):
            log.warning(
                "%d lines have an unreadable date or number; see %s",
                row_count,
                QUARANTINE,
            )
    return txn[QUARANTINE]
