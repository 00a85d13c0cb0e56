"""Tests for warehouse deployment and parity between its SQL reports and the Python jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from ordermart import jobs
from ordermart.errors import EmptyStagingError
from ordermart.model import EXPORT, SCHEMAS, STAR_TABLES
from ordermart.plans.load.deployment import Deployment
from tests.building import make_line, make_message
from tests.comparing import (
    assert_same_rows,
    collect_tables,
    get_physical_plan,
    collect_rows,
)

REPORT_JOBS = {
    "sales_performance": jobs.sales_performance,
    "year_summary(2017)": lambda *args: jobs.year_summary(*args, 2017),
    "most_profitable_products()": jobs.most_profitable_products,
    "most_profitable_products(3, 'Technology')": (
        lambda *args: jobs.most_profitable_products(*args, 3, "Technology")
    ),
    "customer_summary('WC-10000')": lambda *args: jobs.report_customer_summary(
        *args, "WC-10000"
    ),
}
EXPECTED_ERRORS = {
    "year_summary(1999)": "no year 1999",
    "most_profitable_products(0)": "at least 1",
    "customer_summary('nobody')": "no customer with the id nobody",
}


@pytest.fixture(scope="module")
def deployed(spark, sample, tmp_path_factory) -> Deployment:
    root = str(tmp_path_factory.mktemp("deployed"))
    jobs.deploy_and_load(spark, sample, root, "deployed")
    return Deployment(spark, root, "deployed")


@pytest.fixture
def select(spark):
    """Query a view or report. Spark resolves table functions only in the current database."""

    def run_query(database: str, call: str):
        spark.catalog.setCurrentDatabase(database)
        return spark.sql(f"SELECT * FROM {call}")

    yield run_query
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("call", REPORT_JOBS)
def test_sql_view_and_reports_match_python_jobs(spark, deployed, select, call):
    actual_df = select(deployed.database, call)
    expected_df = REPORT_JOBS[call](spark, deployed.warehouse.root)
    assert actual_df.dtypes == expected_df.dtypes
    assert not actual_df.isEmpty()
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("call", EXPECTED_ERRORS)
def test_reports_reject_invalid_arguments(deployed, select, call):
    with pytest.raises(PySparkException, match=EXPECTED_ERRORS[call]):
        select(deployed.database, call).collect()


def test_top_n_limit_is_pushed_down(deployed, select):
    plan = get_physical_plan(
        select(deployed.database, "most_profitable_products(top_n => 3)")
    )
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_large_top_n_filters_before_single_partition_shuffle(deployed, select):
    plan = get_physical_plan(
        select(deployed.database, "most_profitable_products(1001)")
    )
    assert re.search(r"place_in_heat#\d+ <= 1001.*SinglePartition", plan, re.DOTALL)


def test_year_summary_uses_partition_pruning(deployed, select):
    plan = get_physical_plan(select(deployed.database, "year_summary(2017)"))
    assert re.search(r"PartitionFilters: .*order_year#\d+ = 2017", plan)


def test_persists_validation_results(deployed):
    snapshot = deployed.warehouse.current()
    table_names = "control_totals", "orphan_keys", "business_rules"
    assert [snapshot[name].count() for name in table_names] == [8, 6, 4]


def test_catalog_objects_are_queryable_before_first_load(
    spark, empty, target, database, select
):
    with pytest.raises(EmptyStagingError):
        jobs.deploy_and_load(spark, empty, target, database)
    for name in (EXPORT, *STAR_TABLES):
        df = spark.table(f"{database}{'_staging' if name == EXPORT else ''}.{name}")
        assert (dict(df.drop("order_year").dtypes), df.count()) == (SCHEMAS[name], 0)
    for call in ("sales_performance", "most_profitable_products()"):
        assert select(database, call).collect() == []


def test_redeployment_is_idempotent(spark, source, target, database):
    def deploy(*lines: dict) -> dict:
        jobs.deploy_and_load(spark, source(order_export=lines), target, database)
        return collect_tables(
            {name: spark.table(f"{database}.{name}") for name in STAR_TABLES}
        )

    lines = make_line(1), make_line(2, customer_id="C-2", order_date="2015-12-31")
    assert deploy(*lines) == deploy(*lines)
    assert len(deploy(make_line(1))["fact_sales"]) == 1


def test_failed_catalog_refresh_never_exposes_empty_fact_table(
    spark, source, target, database, monkeypatch
):
    def fail_if_partitioned(entry):
        if entry.stored.partition_by:
            raise OSError("made to fail")

    input_dir = source(
        order_export=[make_line(1)],
        order_feed=[make_message(1, 1, profit="7"), make_message(2, 2)],
    )
    jobs.deploy_and_load(spark, input_dir, target, database)
    deployment = Deployment(spark, target, database)
    jobs.upsert_fact_from_feed(spark, input_dir, deployment.warehouse.root)

    def get_profits_after_failure(method_name: str) -> list[tuple]:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made to fail"
        ):
            patch.setattr(
                f"ordermart.sources.catalog._Entry.{method_name}", fail_if_partitioned
            )
            deployment.refresh_catalog()
        return collect_rows(spark.table(f"{database}.fact_sales"), "profit")

    assert get_profits_after_failure("withdraw") == [(10,)]
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        get_profits_after_failure("promote_successor")
    deployment.refresh_catalog()
    assert collect_rows(spark.table(f"{database}.fact_sales"), "profit") == [
        (7,),
        (10,),
    ]
