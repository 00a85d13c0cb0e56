"""Tests for what a load shuffles when its dimensions and exception lists exceed the broadcast threshold."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from ordermart import jobs
from ordermart.expected import load_expected_sql
from ordermart.model import EXPORT, FACT
from ordermart.operators import joins
from ordermart.plans.load.full_load import FullLoad
from ordermart.sources.tables import open_tables
from tests.building import make_line, write_tables
from tests.comparing import assert_matches_sql, get_physical_plan, collect_rows

LINE_COUNT = 8_000


def make_skewed_line(row_id: int) -> dict:
    """Build a line with skewed customer and product IDs: each is a hot key on 75% of lines, else unique."""
    customer, product = (
        row_id if row_id % 4 == remainder else -(row_id % 5) for remainder in (0, 1)
    )
    return make_line(
        row_id,
        order_id=f"SO-{row_id}",
        customer_id=f"C{customer}",
        customer_name=f"Customer {customer}",
        product_id=f"P{product}",
        product_name=f"Product {product}",
    )


@pytest.fixture
def many_members(tmp_path_factory, setting) -> str:
    """Write an export where only the customer and product dimensions exceed the broadcast threshold."""
    setting("spark.sql.autoBroadcastJoinThreshold", "8k")
    lines = [make_skewed_line(row_id) for row_id in range(LINE_COUNT)]
    return write_tables(
        tmp_path_factory.mktemp("members"), order_export=lines + lines[:3]
    )


@pytest.fixture
def written(monkeypatch) -> list[tuple[list[str], str]]:
    """Record the columns and physical plan of each DataFrame written to Parquet."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        df = writer._df
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        writes.append((df.columns, explain(df._jdf.queryExecution(), "formatted")))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.fixture
def shuffled_lines(monkeypatch) -> list[int]:
    """Record the input row count of each lookup join that shuffles full order lines."""
    row_counts = []
    original_join = joins._shuffled_join

    def record_join(df, *args):
        if "order_id" in df.columns:
            row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "_shuffled_join", record_join)
    return row_counts


def find_dimension_key_shuffles(plan: str) -> list[str]:
    """Return the plan's Exchange nodes that partition line-level measures by customer or product."""
    exchanges = (
        node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    )
    return [
        node
        for node in exchanges
        if re.search(r"(?s)\bprofit#.*ing\((customer|product)_", node)
    ]


def test_dimension_lookups_shuffle_only_lines_with_infrequent_keys(
    spark, many_members, shuffled_lines
):
    result_df = jobs.load_star_schema(spark, many_members)
    assert_matches_sql(
        result_df.drop("sales_key"), many_members, load_expected_sql("loadable_lines")
    )
    assert sum(shuffled_lines) <= LINE_COUNT / 2


def test_large_duplicate_id_list_shuffles_only_matching_lines(
    spark, source, warehouse, setting, shuffled_lines
):
    setting("spark.sql.autoBroadcastJoinThreshold", "4k")
    lines = [
        make_line(row_id * 7_919) for row_id in (*range(LINE_COUNT), *range(2_000))
    ]
    report = FullLoad(warehouse).run(
        open_tables(spark, source(order_export=lines))[EXPORT]
    )
    assert report.release.rows_written[FACT] == LINE_COUNT
    assert 4_000 <= sum(shuffled_lines) < 4_100


def test_case_insensitive_load_writes_line_text_columns_once(spark, source, written):
    lines = [make_line(1), make_line(2), make_line(3, ship_mode="GROUND ")]
    result_df = jobs.load_star_ignoring_case(spark, source(order_export=lines))
    assert collect_rows(result_df, "ship_mode") == [("Ground",)] * 3
    text_writes = [
        columns
        for columns, _ in written
        if {"order_id", "product_name"} <= set(columns)
    ]
    assert (
        len([columns for columns in text_writes if "reject_reasons" not in columns])
        == 1
    )


def test_reload_aggregates_lines_before_customer_join(spark, many_members, written):
    result_df = jobs.reload_after_stop(spark, many_members)
    assert not find_dimension_key_shuffles(get_physical_plan(result_df))
    assert not [
        node for _, plan in written for node in find_dimension_key_shuffles(plan)
    ]
    assert_matches_sql(result_df, many_members, load_expected_sql("loaded_months"))


def test_deployment_does_not_shuffle_full_lines_by_dimension_key(
    spark, many_members, target, database, written
):
    result_df = jobs.deploy_and_load(spark, many_members, target, database)
    assert not [
        node for _, plan in written for node in find_dimension_key_shuffles(plan)
    ]
    assert_matches_sql(
        result_df, many_members, load_expected_sql("deployed_row_counts")
    )


def test_control_totals_do_not_shuffle_full_lines_by_dimension_key(
    spark, many_members, written
):
    result_df = jobs.validate_control_totals(spark, many_members)
    assert not [
        node for _, plan in written for node in find_dimension_key_shuffles(plan)
    ]
    assert_matches_sql(result_df, many_members, load_expected_sql("control_totals"))


def test_deployment_writes_line_text_columns_once(
    spark, source, target, database, written
):
    source_dir = source(
        order_export=[
            make_line(1),
            make_line(1),
            make_line(2),
            make_line(3, quantity="many"),
        ]
    )
    result_df = jobs.deploy_and_load(spark, source_dir, target, database)
    assert_matches_sql(result_df, source_dir, load_expected_sql("deployed_row_counts"))
    text_writes = [
        columns
        for columns, _ in written
        if {"order_id", "product_name"} <= set(columns)
    ]
    assert (
        len([columns for columns in text_writes if "reject_reasons" not in columns])
        == 1
    )


def test_control_totals_exclude_sums_from_id_shuffles(spark, source, written):
    lines = [
        make_line(1),
        make_line(1),
        make_line(2, order_id="SO-2"),
        make_line(3, order_id=None, product_id="P-3"),
    ]
    source_dir = source(order_export=lines)
    result_df = jobs.validate_control_totals(spark, source_dir)
    assert_matches_sql(result_df, source_dir, load_expected_sql("control_totals"))
    (plan,) = (plan for columns, plan in written if "source_value" in columns)
    shuffle_pattern = (
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning.*order_id"
    )
    shuffle_inputs = re.findall(shuffle_pattern, plan)
    assert len(shuffle_inputs) == 2
    assert not [columns for columns in shuffle_inputs if "sum#" in columns]
