"""Reconcile a load by comparing eight control totals between the export and the warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import ReportArgumentError
from ordermart.functions.measures import rounded_ratio, total
from ordermart.model import CUSTOMER, EXPORT, FACT, PRODUCT
from ordermart.operators.reshape import unpivot_entries, union_all
from ordermart.plans.load.full_load import FullLoad
from ordermart.plans.staging.lines import IS_VALID, read_parsed_export
from ordermart.sources.scratch import Scratch, materialize
from ordermart.sources.tables import Source, Tables, open_tables
from ordermart.sources.warehouse import Warehouse

ORDERS_METRIC = "Distinct Orders"
CUSTOMERS_METRIC = "Distinct Customers"
PRODUCTS_METRIC = "Distinct Products (natural ProductID count)"
TOLERANCE = Decimal("0.01")
_METRIC_TYPE = "decimal(30,6)"


def validate_control_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the export, then compare its control totals with those of the loaded tables."""
    load = FullLoad(Warehouse(spark, target), may_start_empty=True)
    with Scratch(spark) as scratch:
        parsed = load.parse(open_tables(spark, source)[EXPORT], scratch)
        release = load.run_parsed(parsed).release
        return materialize(
            compare_totals(
                compute_source_totals(parsed.lines), compute_warehouse_totals(release)
            )
        )


def recheck_control_totals(
    spark: SparkSession, source: Source, warehouse: Source
) -> DataFrame:
    """Compare the export's control totals with those of a previously loaded warehouse."""
    source_totals = compute_source_totals(read_parsed_export(spark, source))
    return compare_totals(
        source_totals, compute_warehouse_totals(open_tables(spark, warehouse))
    )


def validate_stated_totals(
    spark: SparkSession,
    source: Source,
    stated_totals: Iterable[tuple[str, Decimal | int | str]],
) -> DataFrame:
    """Compare a loaded star schema with (metric, value) control totals supplied by the sender.

    External totals can detect a truncated export, which totals computed from the export cannot.
    A mismatched or unknown metric gets the status FAIL and does not raise an error.
    """
    metric_exprs = {
        metric: [F.lit(str(value)).cast(_METRIC_TYPE).alias("value")]
        for metric, value in stated_totals
    }
    if not metric_exprs:
        raise ReportArgumentError("State at least one control total.")
    expected_df = spark.range(1, numPartitions=1).select(
        unpivot_entries("metric", metric_exprs)
    )
    result_df = compare_totals(
        expected_df, compute_warehouse_totals(open_tables(spark, source))
    )
    return result_df.withColumnRenamed("source_value", "stated_value")


def compute_source_totals(parsed_df: DataFrame) -> DataFrame:
    """Compute (``metric``, ``value``) totals over all valid staged lines, loadable or not."""
    id_columns = {
        ORDERS_METRIC: "order_id",
        CUSTOMERS_METRIC: "customer_id",
        PRODUCTS_METRIC: "product_id",
    }
    return _compute_line_totals(parsed_df.filter(IS_VALID), id_columns)


def compute_warehouse_totals(tables: Tables) -> DataFrame:
    """Compute fact table totals and customer and product row counts as (``metric``, ``value``)."""
    return union_all(
        [
            _compute_line_totals(tables[FACT], {ORDERS_METRIC: "order_id"}),
            _aggregate_metrics(
                tables[CUSTOMER.table], {CUSTOMERS_METRIC: F.count("*")}
            ),
            _aggregate_metrics(tables[PRODUCT.table], {PRODUCTS_METRIC: F.count("*")}),
        ]
    )


def compare_totals(
    expected_df: DataFrame, actual_df: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return a pass/fail status per metric. ``expected_df`` may also hold sender-supplied totals.

    A reused product id creates several dimension rows, so the product count may exceed the id count.
    """
    joined_df = expected_df.withColumnRenamed("value", "source_value").join(
        actual_df.withColumnRenamed("value", "warehouse_value"), "metric", "left"
    )
    diff = F.col("warehouse_value") - F.col("source_value")
    is_product_metric = joined_df.metric == PRODUCTS_METRIC
    status = (
        F.when(is_product_metric, F.when(diff >= 0, "PASS (see note)"))
        .when(diff == 0, "PASS")
        .when(F.abs(diff) < tolerance, "PASS (rounding)")
    )
    return joined_df.withColumn("status", F.coalesce(status, F.lit("FAIL")))


def _compute_line_totals(lines: DataFrame, id_columns: dict[str, str]) -> DataFrame:
    """Compute totals over the lines, plus a distinct count for each metric in ``id_columns``.

    In a single aggregation, Spark would hold and shuffle partial sums for every distinct id.
    Aggregating separately shuffles one row of sums per task, and only the ids for the counts.
    """
    sums = {
        "Row Count (FactSales)": F.count("*"),
        "Total Sales": total("sales_amount"),
        "Total Profit": total("profit"),
        "Total Quantity": F.sum("quantity"),
        "Average Discount": rounded_ratio(total("discount"), F.count("*"), places=6),
    }
    counts = {metric: F.count_distinct(column) for metric, column in id_columns.items()}
    return union_all(
        [_aggregate_metrics(lines, sums), _aggregate_metrics(lines, counts)]
    )


def _aggregate_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    metric_exprs = {
        name: [value.cast(_METRIC_TYPE).alias("value")]
        for name, value in metrics.items()
    }
    return df.agg(unpivot_entries("metric", metric_exprs))
