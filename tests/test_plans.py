"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from ordermart import jobs
from ordermart.functions.measures import total_sales
from ordermart.model import FACT, LOCATION
from ordermart.plans.analytics.suite import ADVANCED_ANALYSES, STANDARD_ANALYSES
from ordermart.plans.load.recovery import copy_star
from ordermart.plans.star import Star, summary_table_name
from tests.comparing import get_physical_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        node for node in plan.split("\n\n") if re.search(f"Location: .*/{table}", node)
    ]


def get_executed_plan(df, capsys) -> str:
    """Run the query and return its final plan, omitting the initial plans replaced by AQE."""
    df.collect()
    df.explain()
    plan_lines, initial_plan_depth = [], None
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.mark.parametrize(
    "job", [*STANDARD_ANALYSES, *ADVANCED_ANALYSES, jobs.sales_performance]
)
def test_large_dimensions_are_never_broadcast(spark, sample, no_broadcast, job):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_physical_plan(job(spark, sample))
    )


def test_report_prunes_unused_columns(spark, sample):
    [scan] = find_table_scans(
        get_physical_plan(jobs.top_cities_by_sales(spark, sample)), FACT
    )
    assert "ReadSchema: struct<location_key:bigint,sales_amount:decimal(12,4)>" in scan


def test_report_filters_are_pushed_down(spark, sample):
    [scan] = find_table_scans(
        get_physical_plan(jobs.report_customer_summary(spark, sample)), FACT
    )
    assert "EqualTo(customer_key," in scan
    [scan] = find_table_scans(
        get_physical_plan(jobs.year_summary(spark, sample, 2015)), FACT
    )
    assert "GreaterThanOrEqual(order_date_key,20150101)" in scan


def test_year_summary_prunes_partitions(spark, sample, warehouse):
    stored = copy_star(Star(spark, sample), warehouse)
    [scan] = find_table_scans(
        get_physical_plan(jobs.year_summary(spark, stored, 2015)), FACT
    )
    assert re.search(r"PartitionFilters: .*order_year#\d+ = 2015", scan)


@pytest.mark.parametrize(
    "job",
    [
        jobs.high_value_customers,
        jobs.customers_above_avg_sales,
        jobs.products_above_avg_sales,
        jobs.products_below_avg_profit,
        jobs.top_customer_share,
        jobs.validate_orphan_keys,
    ],
)
def test_fact_table_is_scanned_once(spark, sample, setting, capsys, job):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    assert get_executed_plan(job(spark, sample), capsys).count(f"/{FACT}.parquet") == 1


def test_summary_table_is_used_only_if_it_has_required_measures(spark, sample, scratch):
    star = Star(spark, sample)
    summary = scratch.keep(star.totals_per_key(LOCATION.link, total_sales()))
    tables = {**star.tables, summary_table_name(LOCATION.link): summary}
    assert not find_table_scans(
        get_physical_plan(jobs.top_cities_by_sales(spark, tables)), FACT
    )
    assert find_table_scans(get_physical_plan(jobs.sales_by_state(spark, tables)), FACT)


def test_staged_text_is_parsed_once_without_shuffle(spark, sample):
    plan = get_physical_plan(jobs.typed_order_lines(spark, sample))
    assert "Exchange" not in plan
    assert plan.count("RLIKE(quantity") == 1


def test_rank_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"rank\(.*, 3, Partial",
        get_physical_plan(jobs.product_profit_rank(spark, sample)),
    )
