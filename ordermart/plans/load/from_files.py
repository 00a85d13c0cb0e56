"""Load delivered files into a reconciled star schema with a single command."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions import measures
from ordermart.model import CALENDAR, CSV_LINES, EXPORT, FACT
from ordermart.plans.load.full_load import FullLoad
from ordermart.plans.staging.files import (
    DELIVERED_FILES,
    MALFORMED_LINES,
    map_fields_by_header,
    validate_files,
    malformed_lines,
    log_rejected_files,
    get_well_formed_lines,
)
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_star_from_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    max_rejected_pct: float | None = None,
) -> DataFrame:
    """Validate the file headers, load the accepted files, and return summary totals.

    Fields are mapped by header name, so column order does not matter. The star schema is published
    with the staging table, ``malformed_lines``, ``rejected_lines`` and ``delivered_files``,
    which lists each rejected file's missing columns. The calendar spans the valid lines' dates.
    Nothing is published if more than ``max_rejected_pct`` of the staged lines are rejected.
    """
    lines = open_tables(spark, source)[CSV_LINES]
    load = FullLoad(
        Warehouse(spark, target), days_of_valid_lines=True, may_start_empty=True
    )
    file_count = load.draft.write(DELIVERED_FILES, validate_files(lines))
    files = load.draft[DELIVERED_FILES]
    mapped_lines = map_fields_by_header(lines, files)
    rejected_file_count, malformed_line_count, _ = run_concurrently(
        spark,
        lambda: log_rejected_files(files),
        lambda: load.draft.write(MALFORMED_LINES, malformed_lines(mapped_lines)),
        lambda: load.draft.write(EXPORT, get_well_formed_lines(mapped_lines)),
    )
    if malformed_line_count:
        log.warning(
            "%d lines do not fit their file's header; see %s",
            malformed_line_count,
            MALFORMED_LINES,
        )

    report = load.run(load.draft[EXPORT], max_rejected_pct)

    def bigint_literal(name: str, count: int) -> Column:
        return F.lit(count).cast("bigint").alias(name)

    return report.release[FACT].agg(
        bigint_literal("files_accepted", file_count - rejected_file_count),
        bigint_literal("files_refused", rejected_file_count),
        bigint_literal("valid_lines", report.figures.valid_lines),
        measures.line_count("fact_rows"),
        measures.total_sales(),
        measures.total_profit(),
        measures.total_quantity(),
        measures.mean_discount().alias("avg_discount"),
        measures.order_count(),
        bigint_literal("calendar_days", report.release.rows_written[CALENDAR]),
    )
