"""Ingest Excel workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_number
from ordermart.model import EXPORT, LINE_COLUMNS
from ordermart.operators.joins import Lookup, lookup
from ordermart.plans.staging.files import (
    DELIVERED_FILES,
    validate_headers,
    log_rejected_files,
)
from ordermart.sources.scratch import Scratch
from ordermart.sources.warehouse import Warehouse
from ordermart.sources.workbooks import read_sheet_rows, read_workbooks

log = logging.getLogger(__name__)


def stage_workbooks(
    spark: SparkSession,
    source: str | DataFrame,
    target: str | None = None,
    sheet_name: str = "Orders",
) -> DataFrame:
    """Overwrite the staging table with one sheet from each workbook, mapping columns by header.

    The source is a path or glob of .xlsx files, or a DataFrame of ``file_name`` and ``content``. A
    workbook is rejected unless it has the sheet, with each required header exactly once in row 1;
    ``delivered_files`` records the reason. Dates become ``yyyy-MM-dd`` and blank cells become null.
    A row ID is null unless its cell is numeric, and empty rows are dropped.
    """
    workbooks_df = read_workbooks(spark, source) if isinstance(source, str) else source
    with Scratch(spark) as scratch, Warehouse(spark, target).update() as txn:
        rows_df = scratch.keep(read_sheet_rows(workbooks_df, sheet_name))
        file_count = txn.write(DELIVERED_FILES, _validate_workbooks(rows_df))
        rejected_count = log_rejected_files(txn[DELIVERED_FILES])
        row_count = txn.write(EXPORT, _map_cells(rows_df, txn[DELIVERED_FILES]))
    log.info(
        "extracted %d rows from %d workbooks", row_count, file_count - rejected_count
    )
    return txn[EXPORT]


def _validate_workbooks(rows_df: DataFrame) -> DataFrame:
    is_header = F.col("sheet_row") == 1
    files_df = rows_df.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(is_header, F.col("cells"))), F.array()).alias("header"),
        F.count_if(~is_header).alias("data_lines"),
        (F.count("cells") > 0).alias("has_sheet"),
    )
    return validate_headers(files_df)


def _map_cells(rows_df: DataFrame, files_df: DataFrame) -> DataFrame:
    def get_cell_value(position: Column) -> Column:
        return F.when(F.get("cells", position) != "", F.get("cells", position))

    layouts_df = files_df.filter("accepted").select("file_name", "positions")
    joined_df = lookup(
        rows_df.filter("sheet_row > 1"), Lookup(layouts_df, ["file_name"])
    )
    values_df = joined_df.withColumn("values", F.transform("positions", get_cell_value))
    columns = {name: F.get("values", i) for i, name in enumerate(LINE_COLUMNS)}
    is_numeric = F.array_contains("number_cells", F.get("positions", 0))
    columns["row_id"] = F.when(is_numeric, parse_number(columns["row_id"], "bigint"))
    exprs = (column.alias(name) for name, column in columns.items())
    return values_df.filter(F.exists("values", F.isnotnull)).select(
        "file_name", "sheet_row", *exprs
    )
