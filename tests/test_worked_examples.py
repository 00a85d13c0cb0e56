"""Test jobs against hand-calculated results on a small synthetic dataset of edge cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ordermart import jobs
from ordermart.model import CUSTOMER, LOCATION, PRODUCT, SHIP_MODE
from tests.building import (
    HEADER,
    make_csv_rows,
    make_fact_row,
    make_line,
    make_member,
    make_star,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

SAMPLE_CSV_LINES = [
    make_line(1),
    make_line(1),
    make_line(
        2,
        sales_amount="0",
        discount="1.00004",
        customer_name="odra venn ",
        postal_code=" 07 ",
    ),
    make_line(
        2,
        order_id="SO-2",
        quantity="0",
        discount="-.1",
        sales_amount="-20",
        country="Sudland",
    ),
    make_line(
        None, order_id=None, ship_date="2/28/2016", quantity="3.5", city="", segment=" "
    ),
    make_line(
        4, order_date="2016-02-30", profit="1e2", product_id="P-2", postal_code="𝒜" * 11
    ),
]
SAMPLE_CSV_FILES = [
    *make_csv_rows("a", f"\ufeff{HEADER}\r", ""),
    *make_csv_rows("b", f"{HEADER},Sales,,Note"),
    *make_csv_rows("c", HEADER.replace("City", "city"), "x", "y"),
]


def make_sales_fact_row(
    key: int, order: str, date_keys: tuple[int, int], member_key: int, *measures: str
) -> dict:
    return make_fact_row(
        key,
        order_id=order,
        **dict(zip(("order_date_key", "ship_date_key"), date_keys, strict=True)),
        **{
            dimension.key: member_key
            for dimension in (CUSTOMER, PRODUCT, LOCATION, SHIP_MODE)
        },
        **dict(zip(("sales_amount", "discount", "profit"), measures, strict=True)),
    )


# Dimension members 1 and 2 share a name. Dimension key 9 and date key 7 are orphan foreign keys.
SAMPLE_STAR_SCHEMA = make_star(
    [
        make_sales_fact_row(1, "A", (20151231, 20160102), 1, "100", "0", "0"),
        make_sales_fact_row(2, "A", (20160101, 20160101), 2, "200", "0.2", "20"),
        make_sales_fact_row(3, "B", (20160401, 20160331), 3, "200", "0.4", "-30"),
        make_sales_fact_row(4, "C", (20160501, 20160505), 1, "0", "0.2001", "19.9999"),
        make_sales_fact_row(5, "D", (7, 7), 9, "-100", "-0.1", "0.0001")
        | {"quantity": 0},
    ],
    dim_customer=[
        make_member(CUSTOMER, 1),
        make_member(CUSTOMER, 2, customer_id="c-1 "),
        make_member(
            CUSTOMER, 3, customer_id="C-3", customer_name="Ilo Brand", segment="Trade"
        ),
    ],
    dim_product=[
        make_member(PRODUCT, 1),
        make_member(PRODUCT, 2, product_id="P-2"),
        make_member(
            PRODUCT, 3, product_id="P-2", product_name="Desk", category="Furniture"
        ),
        make_member(PRODUCT, 4, product_id="P" * 31, product_name="Unsold"),
    ],
    dim_location=[
        make_member(LOCATION, 1),
        make_member(LOCATION, 2, postal_code="2"),
        make_member(LOCATION, 3, state="Westmark"),
    ],
    dim_ship_mode=[
        make_member(SHIP_MODE, 1),
        make_member(SHIP_MODE, 2, ship_mode="Air"),
        make_member(SHIP_MODE, 3, ship_mode="Sea"),
    ],
)
CONSTRAINTS = "discount", "quantity", "sales_amount"
ODRA = ("Odra Venn", "Household")
ILO = ("Ilo Brand", "Trade")
CABLE = ("Flat Cable", "Technology", "Cables")
DESK = ("Desk", "Furniture", "Cables")

# Expected rows by job name. An optional SQL filter after " | " selects the rows to compare.
EXPECTED_RESULTS = {
    "profile_structure": [(6, 21, 1, 2, 3, 1)],
    "profile_columns | column_position IN (1, 8, 10, 20)": [
        ("city", 10, 0, 1, 2),
        ("discount", 20, 0, 0, 3),
        ("row_id", 1, 1, 0, 3),
        ("segment", 8, 0, 0, 2),
    ],
    "profile_order_grain": [(5, 2, 2.5, 4, 1, 2)],
    "profile_value_counts | column_name = 'city'": [
        ("city", "", 1, 16.67),
        ("city", "Elmby", 5, 83.33),
    ],
    "profile_measures | measure_name IN ('quantity', 'sales_amount')": [
        ("quantity", 4, 0, 1.5, 2, 2, 2, 1.5, 1.0),
        ("sales_amount", 4, -20, -5, 50, 100, 100, 45, 4100**0.5),
    ],
    "profile_dates": [
        (
            date(2016, 3, 1),
            date(2016, 3, 1),
            date(2016, 2, 28),
            date(2016, 3, 4),
            6,
            2,
            -2,
            3,
            1,
        )
    ],
    "profile_id_name_conflicts": [("customer", "C-1", 2, 6, "Odra Venn", "odra venn ")],
    "profile_spelling_variants": [("customer_name", "Odra Venn", 2, 6, 1)],
    "check_file_headers": [
        ("a", "", 0, True, True, 1),
        ("b", "", 1, False, False, 0),
        ("c", "City", 1, False, False, 2),
    ],
    "check_staged_types": [(6, 2, 1, 0, 0, 1, 0, 1, "WARNING")],
    "check_column_limits | null_rows + too_long_rows > 0": [
        ("order_id", 20, 1, 0, 4),
        ("postal_code", 10, 0, 1, 11),
    ],
    "check_value_constraints": [(name, 4, 1, 2) for name in CONSTRAINTS],
    "check_natural_key_conflicts": [
        ("customer", "C-1", 2, 4),
        ("location", "Elmby|Eastmark|01234|Coast", 2, 3),
        ("source_row", "2", 2, 2),
    ],
    "rejected_order_lines": [
        (None, None, "2016-03-01", "2/28/2016", "100", "3.5", "0.2", "10", "quantity"),
        (
            4,
            "SO-1",
            "2016-02-30",
            "2016-03-04",
            "100",
            "2",
            "0.2",
            "1e2",
            "order_date,profit",
        ),
    ],
    "validate_orphan_keys": [
        (f"Orphan {name}Key", 1)
        for name in (
            "Customer",
            "Location",
            "OrderDate",
            "Product",
            "ShipDate",
            "ShipMode",
        )
    ],
    "validate_business_rules": [
        ("Discount out of [0,1] range", 1),
        ("Negative or zero Sales", 2),
        ("Non-positive Quantity", 1),
        ("Ship Date before Order Date", 1),
    ],
    "audit_fact_constraints": [(name, 5, 1, 5) for name in CONSTRAINTS],
    "audit_warehouse_keys | status = 'FAIL'": [
        ("dim_customer", "natural", 3, 2, 1, "FAIL")
    ],
    "audit_warehouse_columns | too_long_rows > 0": [
        ("dim_product", "product_id", 30, 0, 1, 31)
    ],
    "total_sales": [(400,)],
    "total_profit": [(10,)],
    "total_quantity": [(8,)],
    "average_discount": [(0.14002,)],
    "headline_kpis": [(4, 400, 10, 8, 0.14002, 2.5)],
    "discount_band_impact": [
        ("High Discount (>40%)", 1, -100, 0.0001, 0),
        ("Low Discount (0-20%)", 1, 200, 20, 20),
        ("Medium Discount (20-40%)", 2, 200, -10.0001, -5),
        ("No Discount", 1, 100, 0, 0),
    ],
    "sales_by_year": [(2015, 100, 0, 2), (2016, 400, 9.9999, 6)],
    "sales_by_quarter": [
        (2015, 4, 100, 0),
        (2016, 1, 200, 20),
        (2016, 2, 200, -10.0001),
    ],
    "sales_by_month | month_number > 4": [
        (2015, 12, "December", 100, 0),
        (2016, 5, "May", 0, 19.9999),
    ],
    "avg_order_value_by_year": [(2015, 100), (2016, 133.33)],
    "period_sales_growth": [(2015, 2016, 100, 400, 300, 2016, 300)],
    "month_seasonality": [
        (2015, 12, 100, 0, 1, True, True, False),
        (2016, 1, 200, 20, 1, True, False, False),
        (2016, 4, 200, -30, 1, True, False, True),
        (2016, 5, 0, 19.9999, 3, False, True, False),
    ],
    "sales_by_category": [
        ("Furniture", 200, -30, -15),
        ("Technology", 300, 39.9999, 13.33),
    ],
    "profit_by_sub_category": [(*DESK[1:], 200, -30), (*CABLE[1:], 300, 39.9999)],
    "performance_category_for_year": [
        ("Furniture", 200, -30),
        ("Technology", 200, 39.9999),
    ],
    "profit_mix_by_category": [("Furniture", 1, 0, 0, 1), ("Technology", 0, 2, 1, 3)],
    "top_products_by_profit": [(*DESK, -30), (*CABLE, 39.9999)],
    "loss_product_count": [("Furniture", 1, 1, -30, 100), ("Technology", 2, 0, 0, 0)],
    "product_identity_groups": [
        (1, 1, 3, 2, 2),
        (2, 1, 3, 2, 2),
        (3, 1, 3, 2, 2),
        (4, 4, 1, 1, 1),
    ],
    "top_customers_by_sales": [(*ILO, 200), (*ODRA, 300)],
    "customers_above_avg_sales": [(*ILO, 200), (*ODRA, 300)],
    "high_value_customers": [
        (2, *ODRA, 200, 20, 500 / 3),
        (3, *ILO, 200, -30, 500 / 3),
    ],
    "top_customer_share": [(2, 500, 500, 100)],
    "sales_by_segment": [
        ("Household", 2, 300, 39.9999, 60),
        ("Trade", 1, 200, -30, 40),
    ],
    "customer_account_summaries": [
        ("C-1", *ODRA, 2, 4, 100, 19.9999),
        ("C-3", *ILO, 1, 2, 200, -30),
        ("c-1 ", *ODRA, 1, 2, 200, 20),
    ],
    "sales_by_state": [
        ("Eastmark", 300, 39.9999, 60, False),
        ("Westmark", 200, -30, 40, True),
    ],
    "sales_by_ship_mode": [
        ("Air", 1, 200, 20),
        ("Ground", 2, 100, 19.9999),
        ("Sea", 1, 200, -30),
    ],
    "shipping_days_by_mode": [("Air", 0), ("Ground", 3), ("Sea", -1)],
    "kpi_dashboard_refresh | panel IN ('total', 'year', 'segment')": [
        ("segment", "Household", 2, 6, 300, 39.9999, 13.33),
        ("segment", "Trade", 1, 2, 200, -30, -15),
        ("total", "all", 4, 8, 400, 10, 2.5),
        ("year", "2015", 1, 2, 100, 0, 0),
        ("year", "2016", 3, 6, 400, 9.9999, 2.5),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("worked")
    return write_tables(
        source_dir,
        **SAMPLE_STAR_SCHEMA,
        order_export=SAMPLE_CSV_LINES,
        export_csv_lines=SAMPLE_CSV_FILES,
    )


@pytest.mark.parametrize("case", EXPECTED_RESULTS)
def test_job_output_matches_hand_calculated_rows(spark, tables, case):
    job_name, _, condition = case.partition(" | ")
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in collect_rows(
            getattr(jobs, job_name)(spark, tables).filter(condition or "true")
        )
    ]
    assert_same_rows(actual, EXPECTED_RESULTS[case])
