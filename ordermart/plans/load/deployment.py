"""Create, load and validate a warehouse, and register it in the catalog for SQL users."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.measures import line_count
from ordermart.model import EXPORT, FACT, LINE_COLUMNS, ORDER_YEAR, SCHEMAS, STAR_TABLES
from ordermart.operators.reshape import union_all
from ordermart.plans.load.full_load import FullLoad
from ordermart.plans.quality.control_totals import (
    compare_totals,
    compute_source_totals,
    compute_warehouse_totals,
)
from ordermart.plans.quality.warehouse_audits import (
    validate_business_rules,
    validate_orphan_keys,
)
from ordermart.plans.reporting.catalog_objects import create_view_and_reports
from ordermart.plans.reporting.performance import SALES_PERFORMANCE
from ordermart.plans.staging.lines import parse
from ordermart.sources.catalog import quoted_name, register_tables
from ordermart.sources.scratch import HIGH_COMPRESSION_CODEC, new_folder
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.upserts import compact_table
from ordermart.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

DATABASE = "ordermart"
ROW_COUNTS = "row_counts"


def deploy_and_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Create the tables, view and reports, load the export, validate, and return the row counts.

    Stops at the first failed step. The deployment is idempotent.
    """
    deployment = Deployment(spark, target or new_folder(spark, "deployment"), database)
    deployment.create()
    deployment.load(open_tables(spark, source)[EXPORT])
    return deployment.validate()[ROW_COUNTS]


class Deployment:
    """A staging area and a warehouse under ``root``, each with its own database in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE):
        self.spark = spark
        self.staging = Warehouse(spark, f"{root}/staging", HIGH_COMPRESSION_CODEC)
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.database = database
        self.staging_database = f"{database}_staging"

    def create(self) -> None:
        """Create missing objects, preserving existing data. All are immediately queryable."""
        with self.staging.update() as staging_draft:
            staging_draft.declare(EXPORT, SCHEMAS[EXPORT])
        with self.warehouse.update() as draft:
            draft.declare(
                FACT, {**SCHEMAS[FACT], ORDER_YEAR: "int"}, partition_by=ORDER_YEAR
            )
            for name in STAR_TABLES:
                draft.declare(name, SCHEMAS[name])
        self.refresh_catalog()
        create_view_and_reports(self.spark, self.database)

    def load(self, export: DataFrame) -> None:
        """Overwrite the staging table with the export, then reload the star schema from it."""
        staged = self.staging.replace(EXPORT, export.select(*LINE_COLUMNS))
        FullLoad(self.warehouse, in_place=True).run(staged)
        self.refresh_catalog()

    def refresh_catalog(self) -> None:
        """Point the catalog at the latest releases. Call after other jobs update the warehouse."""
        if self.warehouse.current().tables[FACT].changes:
            with self.warehouse.update() as draft:
                compact_table(draft, FACT)
        register_tables(self.staging.current(), self.staging_database, [EXPORT])
        register_tables(self.warehouse.current(), self.database, STAR_TABLES)

    def validate(self) -> Release:
        """Write the three validation reports and row counts. Failed checks only log a warning."""
        spark = self.spark
        release = self.warehouse.current()
        staged = parse(self.staging.current()[EXPORT])
        reports = {
            "control_totals": lambda: compare_totals(
                compute_source_totals(staged), compute_warehouse_totals(release)
            ),
            "orphan_keys": lambda: validate_orphan_keys(spark, release),
            "business_rules": lambda: validate_business_rules(spark, release),
            ROW_COUNTS: self._row_counts,
        }
        with self.warehouse.update() as draft:

            def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
                draft.write(name, build_report())

            run_concurrently(
                spark, *(partial(write_report, *entry) for entry in reports.items())
            )

        failed_totals = (
            draft["control_totals"].filter("status = 'FAIL'").select("metric")
        )
        failed_checks = (
            draft["orphan_keys"].union(draft["business_rules"]).filter("violations > 0")
        )
        # Safe to collect: there are only 18 checks in total.
        if failed_names := [
            name
            for (name,) in failed_totals.union(
                failed_checks.select("check_name")
            ).collect()
        ]:
            log.warning(
                "checks that the load did not pass: %s", "; ".join(failed_names)
            )
        return draft

    def _row_counts(self) -> DataFrame:
        qualified_names = {"staging": quoted_name(self.staging_database, EXPORT)} | {
            name: quoted_name(self.database, name)
            for name in (*STAR_TABLES, SALES_PERFORMANCE)
        }
        return union_all(
            self.spark.table(table).agg(
                F.lit(name).alias("table_name"), line_count("row_count")
            )
            for name, table in qualified_names.items()
        )
