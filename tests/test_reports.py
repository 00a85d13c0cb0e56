"""Test reports on small datasets with hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ordermart import jobs
from ordermart.errors import ReportArgumentError
from ordermart.model import CUSTOMER, PRODUCT
from tests.building import make_fact_row, make_member, make_star
from tests.comparing import collect_rows


@pytest.fixture
def products(source):
    """Return a factory that builds a star schema with one fact row per product=profit argument."""

    def build(**profits: int) -> str:
        members = [
            make_member(PRODUCT, key, product_name=name)
            for key, name in enumerate(profits)
        ]
        fact_rows = [
            make_fact_row(key, product_key=key, profit=n)
            for key, n in enumerate(profits.values())
        ]
        return source(**make_star(fact_rows, dim_product=members))

    return build


def test_shipment_only_year_has_null_totals_and_unknown_year_raises(spark, source):
    source_dir = source(
        **make_star(
            [make_fact_row(1), make_fact_row(2, ship_date_key=20170102, profit="-30")]
        )
    )
    row_2016 = (2016, 200, -20, 4, 1, -10)
    row_2017 = (2017, None, None, None, 0, None)
    assert collect_rows(jobs.year_summary(spark, source_dir, 2017)) == [row_2017]
    assert collect_rows(
        jobs.report_sales_by_year(spark, source_dir, [2016, 2017, 2018])
    ) == [row_2016, row_2017]
    with pytest.raises(ReportArgumentError, match="no year 2018"):
        jobs.year_summary(spark, source_dir, 2018)


def test_top_n_breaks_ties_by_code_point(spark, products):
    source_dir = products(a=5, B=5, c=9, d=-1)
    top_products = jobs.most_profitable_products(spark, source_dir, top_n=2)
    assert [row.product_name for row in top_products.collect()] == ["c", "B"]
    assert (
        jobs.most_profitable_products(
            spark, source_dir, category="technology"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.report_top_products_by_profit,
        jobs.top_products_by_sales,
        jobs.loss_making_products,
        jobs.top_customers_by_profit,
        jobs.top_cities_by_sales,
    ],
)
def test_top_n_rejects_zero(spark, empty, job):
    with pytest.raises(ReportArgumentError, match="at least 1"):
        job(spark, empty, top_n=0)


def test_ties_share_a_rank(spark, products):
    ranked = jobs.product_profit_rank(spark, products(a=50, b=49, c=-1, d=-1, e=-2))
    assert collect_rows(ranked, "product_name", "profit_rank", "profit_class") == [
        ("a", 1, "High Profit"),
        ("b", 2, "Low Profit"),
        ("c", 3, "Loss"),
        ("d", 3, "Loss"),
    ]


def test_above_and_below_average_reports_exclude_equal_totals(spark, products):
    source_dir = products(a=1, b=2, c=3)
    assert collect_rows(
        jobs.products_below_avg_profit(spark, source_dir), "product_name"
    ) == [("a",)]
    assert jobs.products_above_avg_sales(spark, source_dir).collect() == []


def test_customer_summary_filters_by_exact_customer_id(spark, source):
    customers = [
        make_member(CUSTOMER, key, customer_id=f"C-{key}") for key in (1, 2, 3)
    ]
    fact_rows = [make_fact_row(1), make_fact_row(2), make_fact_row(3, customer_key=2)]
    source_dir = source(**make_star(fact_rows, dim_customer=customers))
    summary = jobs.report_customer_summary(spark, source_dir, "C-1")
    assert collect_rows(summary) == [("Odra Venn", "Household", 1, 4, 200, 20)]
    assert jobs.report_customer_summary(spark, source_dir, "C-3").collect() == []
    with pytest.raises(ReportArgumentError, match="'c-1'"):
        jobs.report_customer_summary(spark, source_dir, "c-1")


def test_yoy_growth_skips_years_without_orders(spark, source):
    sales = {2013: "0", 2014: "80", 2016: "100"}
    fact_rows = [
        make_fact_row(y, order_date_key=y * 10_000 + 101, sales_amount=sales[y])
        for y in sales
    ]
    assert collect_rows(
        jobs.yoy_sales_growth(spark, source(**make_star(fact_rows)))
    ) == [
        (2013, 0, None, None),
        (2014, 80, 0, None),
        (2016, 100, 80, 25),
    ]


def test_recent_top20_extends_lookback_as_needed(spark, source):
    months = [(year, month) for year in (2013, 2015, 2016) for month in range(1, 10)]
    date_keys = [year * 10_000 + month * 100 + 1 for year, month in months]
    source_dir = source(
        **make_star([make_fact_row(key, order_date_key=key) for key in date_keys])
    )
    latest_rows = jobs.performance_recent_top20(spark, source_dir).collect()
    assert [row[:2] for row in latest_rows] == months[::-1][:20]


def test_zero_slope_has_no_break_even_discount(spark, source):
    points = [("0.1", "99999999.1"), ("0.2", "99999999.7"), ("0.3", "99999999.1")]
    fact_rows = [
        make_fact_row(key, discount=x, profit=y) for key, (x, y) in enumerate(points)
    ]
    regression = jobs.discount_profit_regression(spark, source(**make_star(fact_rows)))
    assert collect_rows(regression, "slope", "correlation", "break_even_discount") == [
        (0, 0, None)
    ]


def test_republishing_replaces_view_and_dashboard(spark, source, warehouse, database):
    for amount in ("1", "2.5"):
        source_dir = source(**make_star([make_fact_row(1, sales_amount=amount)]))
        jobs.publish_sales_performance(spark, source_dir, warehouse.root, database)
        jobs.kpi_dashboard_refresh(spark, source_dir, warehouse.root)
        expected = [(Decimal(amount),)]
        assert (
            collect_rows(spark.table(f"{database}.sales_performance"), "total_sales")
            == expected
        )
        assert (
            collect_rows(warehouse.current()["kpi_dashboard"], "total_sales")
            == expected * 6
        )
