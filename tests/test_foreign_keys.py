"""Jobs that write to a loaded warehouse never orphan a fact row or remap it to another dimension row."""

from __future__ import annotations

from datetime import date

import pytest

from ordermart import jobs
from ordermart.model import CUSTOMER, FACT, PRODUCT, STAR_TABLES
from ordermart.plans.load.recovery import copy_star
from ordermart.plans.star import Star
from tests.building import (
    make_calendar,
    make_fact_row,
    make_line,
    make_member,
    make_message,
    make_star,
)
from tests.comparing import collect_tables, collect_rows

# The second row is an orphan: its foreign keys are one above the highest customer and product keys.
LINES = [make_fact_row(1), make_fact_row(2, customer_key=2, product_key=2)]


@pytest.fixture
def loaded(spark, source, warehouse) -> str:
    return copy_star(Star(spark, source(**make_star(LINES))), warehouse).warehouse.root


@pytest.mark.parametrize(
    "dimension", [CUSTOMER, PRODUCT], ids=lambda dimension: dimension.name
)
def test_dimension_merge_does_not_reuse_orphaned_keys(spark, source, loaded, dimension):
    feed_dir = source(
        order_feed=[make_message(1, 9, customer_id="C-2", product_id="P-2")]
    )
    merged_df = getattr(jobs, f"merge_{dimension.table}")(spark, feed_dir, loaded)
    assert collect_rows(merged_df, dimension.key, "merge_action") == [
        (1, "kept"),
        (3, "inserted"),
    ]


def test_dimension_reload_retains_rows_referenced_by_fact(spark, source, warehouse):
    customers = [
        make_member(CUSTOMER, key, customer_id=f"C-{key}") for key in (1, 2, 3, 4)
    ]
    fact_rows = [
        make_fact_row(1),
        make_fact_row(2, customer_key=3),
        make_fact_row(3, customer_key=5),
    ]
    date_rows = make_calendar(date(2016, 3, 1), date(2016, 3, 2))
    tables = make_star(fact_rows, dim_customer=customers, dim_date=date_rows)
    export = [
        make_line(1),
        make_line(2, customer_id="C-2", segment="Trade"),
        make_line(3, customer_id="C-9"),
    ]
    source_dir = source(**tables, order_export=export)

    report_df = jobs.reload_dimensions_under_fact(spark, source_dir, warehouse.root)
    assert collect_rows(
        report_df.filter("table_name IN ('dim_customer', 'dim_date')")
    ) == [
        ("dim_customer", "deleted", 1, 0),
        ("dim_customer", "held", 1, 1),
        ("dim_customer", "inserted", 1, 0),
        ("dim_customer", "kept", 1, 1),
        ("dim_customer", "updated", 1, 0),
        ("dim_date", "inserted", 2, 3),
        ("dim_date", "kept", 2, 3),
    ]
    reloaded = warehouse.current()
    customer_keys = dict(
        collect_rows(reloaded[CUSTOMER.table], "customer_id", "customer_key")
    )
    assert customer_keys == {"C-1": 1, "C-2": 2, "C-3": 3, "C-9": 6}
    assert collect_rows(reloaded["customer_held"], "customer_id") == [("C-3",)]
    assert reloaded.tables[FACT] == warehouse.release(1).tables[FACT]

    jobs.reload_dimensions_under_fact(spark, source_dir, warehouse.root)
    assert collect_tables(warehouse.current(), *STAR_TABLES) == collect_tables(
        reloaded, *STAR_TABLES
    )
