"""Ingest CSV files, provided as a table of raw lines. Line 1 of each file is its header.

Fields are mapped to columns either by position, which ignores the header, or by header name, which
rejects files with missing columns. In both cases a single file can be processed by many tasks in
parallel. ``ordermart.sources.csv_files`` builds the input table from files on disk.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.csv import field_value, split_fields, split_header
from ordermart.functions.parsing import parse_number
from ordermart.model import CSV_LINES, EXPORT, LINE_COLUMNS, SOURCE_HEADERS
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.reshape import evaluate_once
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERED_FILES = "delivered_files"
MALFORMED_LINES = "malformed_lines"
_MAX_LOGGED_REJECTIONS = 20


def stage_csv_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the CSV lines, mapped by position and kept as strings.

    Lines with broken quoting, the wrong field count or a non-numeric row ID are written to
    ``malformed_lines``. Every line keeps its file name and line number.
    """
    mapped_df = map_fields_by_position(open_tables(spark, source)[CSV_LINES])
    with Warehouse(spark, target).update() as txn:
        txn.write_all(
            {
                EXPORT: get_well_formed_lines(mapped_df),
                MALFORMED_LINES: malformed_lines(mapped_df),
            }
        )
    if malformed_count := txn.rows_written[MALFORMED_LINES]:
        log.warning(
            "%d lines were not staged; see %s", malformed_count, MALFORMED_LINES
        )
    return txn[EXPORT]


def check_file_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Report each source file's missing required columns and whether it can be loaded."""
    return validate_files(open_tables(spark, source)[CSV_LINES]).drop(
        "field_count", "positions"
    )


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Return one validation result per file, with the ``positions`` of the required columns."""
    counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(F.col("line_no") != 1).alias("data_lines")
    )
    files_df = counts_df.join(lines_df.filter("line_no = 1"), "file_name", "left")
    header = split_header(F.col("line_text")).alias("header")
    return validate_headers(files_df.select("file_name", header, "data_lines"))


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``header`` array with its validation result; see ``validate_files``."""
    header = F.col("header")
    required = F.lit(list(SOURCE_HEADERS.values()))
    missing = F.array_except(required, header)
    matched_count = F.size(
        F.filter(header, lambda name: F.array_contains(required, name))
    )
    positions = F.transform(required, lambda name: F.array_position(header, name) - 1)
    return files_df.select(
        "file_name",
        F.array_join(missing, ",").alias("missing_headers"),
        (F.size(F.array_remove(header, "")) - matched_count).alias("extra_count"),
        ((F.size(missing) == 0) & (matched_count == len(SOURCE_HEADERS))).alias(
            "accepted"
        ),
        (header == required).alias("in_order"),
        *files_df.drop("file_name", "header").columns,
        F.size(header).alias("field_count"),
        positions.cast("array<int>").alias("positions"),
    )


def log_rejected_files(files_df: DataFrame) -> int:
    """Log warnings for files that failed validation and return their count."""
    rejected_df = files_df.filter("NOT accepted")
    count = rejected_df.count()
    if count:
        log.warning(
            "%d files were refused; all are listed in %s", count, DELIVERED_FILES
        )
        for file in rejected_df.orderBy("file_name").take(_MAX_LOGGED_REJECTIONS):
            reason = (
                f"lacks {file.missing_headers}"
                if file.missing_headers
                else "repeats a column"
            )
            log.warning("%s %s", file.file_name, reason)
    return count


def map_fields_by_position(lines_df: DataFrame) -> DataFrame:
    """Map each data line's fields to staging columns by position, with any error in ``problem``."""
    raw_row_id = field_value("fields", 0)
    has_bad_row_id = (
        raw_row_id.isNotNull() & parse_number(raw_row_id, "bigint").isNull()
    )
    error = _structural_error(F.lit(len(LINE_COLUMNS))).when(
        has_bad_row_id, "bad_row_id"
    )
    return _map_fields(lines_df, F.lit(list(range(len(LINE_COLUMNS))))).withColumn(
        "problem", error
    )


def map_fields_by_header(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Map fields to staging columns by header name, for the accepted files in ``files_df``.

    Unlike ``map_fields_by_position``, this sets non-numeric row IDs to null and trims postal codes.
    """
    layouts_df = files_df.filter("accepted").select(
        "file_name", "field_count", "positions"
    )
    mapped_df = _map_fields(
        lookup(lines_df, Lookup(layouts_df, ["file_name"])), F.col("positions")
    )
    error = _structural_error(F.col("field_count"))
    return mapped_df.withColumns(
        {"postal_code": F.trim("postal_code"), "problem": error}
    )


def get_well_formed_lines(df: DataFrame) -> DataFrame:
    """Return the mapped lines that can be staged."""
    return df.filter("problem IS NULL").select("file_name", "line_no", *LINE_COLUMNS)


def malformed_lines(df: DataFrame) -> DataFrame:
    """Return the mapped lines that cannot be staged, with their raw text."""
    return df.filter("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "line_text"
    )


def _map_fields(lines_df: DataFrame, positions: Column) -> DataFrame:
    """Split data lines into ``fields`` and map those at ``positions`` to staging columns."""
    fields = split_fields(F.col("line_text")).alias("fields")
    split_df = lines_df.filter("line_no <> 1").select("*", evaluate_once(fields))
    # One expression per column would generate a method too large for the JVM to compile.
    values = F.transform(positions, lambda position: field_value("fields", position))
    columns = {name: F.get("values", i) for i, name in enumerate(LINE_COLUMNS)}
    columns["row_id"] = parse_number(columns["row_id"], "bigint")
    return split_df.withColumn("values", values).withColumns(columns)


def _structural_error(field_count: Column) -> Column:
    quoting_error = F.when(F.isnull("fields"), "broken_quoting")
    return quoting_error.when(F.size("fields") != field_count, "wrong_field_count")
