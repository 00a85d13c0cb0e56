"""Tests for the full load's output tables, reported metrics and failure recovery."""

from __future__ import annotations

import logging
from collections import Counter
from decimal import Decimal

import pytest
from pyspark import TaskContext

from ordermart import jobs
from ordermart.errors import EmptyStagingError, IntegrityError, TooManyRejectsError
from ordermart.expected import load_expected_sql
from ordermart.model import (
    CUSTOMER,
    DIMENSIONS,
    EXPORT,
    FACT,
    LINE_COLUMNS,
    STAR_TABLES,
)
from ordermart.plans.load import full_load
from ordermart.plans.load.full_load import FullLoad
from ordermart.sources.tables import open_tables
from ordermart.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.building import make_line, make_member, write_tables
from tests.comparing import (
    assert_matches_sql,
    collect_tables,
    get_input_files,
    collect_rows,
)

LOADABLE = [
    make_line(1),
    make_line(2, sales_amount="0", discount="1", ship_date="2016-02-27"),
    make_line(3, product_name="Coiled Cable", order_date="12/31/2015"),
    make_line(4),
    make_line(5),
]
DUPLICATES = [make_line(4)] * 40
# Pairs of (line, expected reject reasons).
REJECTED = [
    (make_line(5, profit=""), "unreadable_profit"),
    (make_line(6, order_date="x", ship_date="2016-03-09"), "unreadable_order_date"),
    (make_line(7, city=None, quantity="1.5"), "unreadable_quantity,missing_value"),
    (make_line(None), "missing_value"),
    (make_line(8, quantity="0", ship_mode="Air"), "quantity_out_of_range"),
    (
        make_line(9, discount="2", sales_amount="-1"),
        "discount_out_of_range,sales_amount_out_of_range",
    ),
    (make_line(10), "row_id_conflict"),
    (make_line(10, quantity="-2"), "quantity_out_of_range,row_id_conflict"),
    (make_line(11, customer_id="C-2"), "customer_conflict"),
    (make_line(12, customer_id="C-2", segment="Business"), "customer_conflict"),
    (make_line(13, city="Oakby"), "location_conflict"),
    (make_line(14, city="Oakby", country="Sudland"), "location_conflict"),
]
MIXED = [*LOADABLE, *DUPLICATES, *(row for row, _ in REJECTED * 2)]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("mixed"), order_export=MIXED)
    return FullLoad(Warehouse(spark)).run(open_tables(spark, source_dir)[EXPORT])


@pytest.fixture
def failing_fact(monkeypatch):
    """Return a function that makes every load fail on the fact write until the patch is undone."""

    def fail_write(draft, rows):
        raise OSError("made to fail")

    def inject_failure():
        monkeypatch.setattr(full_load, "write_fact", fail_write)
        return pytest.raises(OSError, match="made to fail")

    return inject_failure


def test_loadable_lines_are_deduplicated_and_get_contiguous_keys(loaded):
    assert collect_rows(loaded.release[FACT], "source_row_id") == [
        (n,) for n in range(1, 6)
    ]
    assert collect_rows(loaded.release[FACT], "sales_key") == [
        (n,) for n in range(1, 6)
    ]


def test_rejected_lines_are_stored_with_raw_values_and_reasons(loaded):
    rejected_df = loaded.release["rejected_lines"].select(
        *LINE_COLUMNS, "copies", "reject_reasons"
    )
    assert set(collect_rows(rejected_df)) == {
        (*row.values(), 2, reasons) for row, reasons in REJECTED
    }


def test_dimension_conflicts_are_reported(loaded):
    assert collect_rows(loaded.release["customer_conflicts"]) == [("C-2", 2, 4)]
    assert collect_rows(
        loaded.release["location_conflicts"], "city", "version_count"
    ) == [("Oakby", 2)]


def test_rows_written_are_reported(loaded):
    row_counts = loaded.release.rows_written
    assert row_counts == {name: df.count() for name, df in loaded.release.items()}
    assert [row_counts[name] for name in STAR_TABLES] == [1, 2, 1, 2, 70, 5]
    assert (loaded.figures.staged_lines, loaded.figures.valid_lines) == (
        len(MIXED),
        len(MIXED) - 6,
    )


def test_loaded_star_schema_has_no_orphan_keys(spark, loaded):
    assert (
        collect_rows(jobs.validate_orphan_keys(spark, loaded.release), "violations")
        == [(0,)] * 6
    )


def test_keys_are_independent_of_input_order_and_join_strategy(
    spark, source, warehouse, loaded, no_broadcast, caplog
):
    jobs.load_star_schema(spark, source(order_export=MIXED[::-1]), warehouse.root)
    assert collect_tables(warehouse.current()) == collect_tables(loaded.release)
    assert "63 valid lines gave 5 fact rows" in caplog.text
    assert (
        "4 valid lines have a quantity below 1, and 2 a discount outside" in caplog.text
    )


def test_only_successful_load_replaces_star_schema(
    spark, source, warehouse, failing_fact
):
    jobs.load_star_schema(spark, source(order_export=[make_line(1)]), warehouse.root)
    next_export_dir = source(
        order_export=[make_line(2, customer_id="C-2", order_date="2015-01-01")]
    )
    reloaded_df = jobs.load_star_schema(spark, next_export_dir, warehouse.root)
    assert collect_rows(reloaded_df, "source_row_id", "customer_id") == [(2, "C-2")]

    tables_before = warehouse.current().tables
    with pytest.raises(EmptyStagingError):
        jobs.load_star_schema(spark, source(), warehouse.root)
    with failing_fact():
        jobs.load_star_schema(
            spark, source(order_export=[make_line(3)]), warehouse.root
        )
    assert warehouse.current().tables == tables_before


def test_load_is_not_published_when_rejects_exceed_threshold(spark, source, warehouse):
    source_dir = source(
        order_export=[make_line(1), make_line(2), *[make_line(3, quantity="x")] * 2]
    )
    with pytest.raises(TooManyRejectsError, match="2 of 4 lines"):
        jobs.load_star_schema(spark, source_dir, warehouse.root, max_rejected_pct=49.9)
    assert warehouse.current().number == 0
    assert (
        jobs.load_star_schema(
            spark, source_dir, warehouse.root, max_rejected_pct=50
        ).count()
        == 2
    )


def test_task_retries_do_not_change_output_or_metrics(spark, source, warehouse, loaded):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    staged_df = open_tables(spark, source(order_export=MIXED))[EXPORT]
    report = FullLoad(warehouse).run(
        staged_df.mapInArrow(fail_first_attempt, staged_df.schema)
    )
    assert report.figures == loaded.figures
    assert report.release.rows_written == loaded.release.rows_written
    assert collect_tables(report.release) == collect_tables(loaded.release)


def test_restart_reuses_dimensions_and_matches_uninterrupted_load(
    spark, source, warehouse, loaded, failing_fact, monkeypatch
):
    source_dir = source(order_export=MIXED)
    with failing_fact():
        jobs.load_star_schema(spark, source_dir, warehouse.root, "night")
    customer_files = get_input_files(warehouse.draft("night")[CUSTOMER.table])
    monkeypatch.undo()

    jobs.load_star_schema(spark, source_dir, warehouse.root, "night")
    assert get_input_files(warehouse.current()[CUSTOMER.table]) == customer_files
    assert collect_tables(warehouse.current()) == collect_tables(loaded.release)


def test_restart_fully_reloads_modified_export_with_same_row_count(
    spark, source, warehouse, scratch
):
    original_df = open_tables(
        spark, source(order_export=[make_line(1), make_line(2), make_line(3)])
    )[EXPORT]
    interrupted_load = FullLoad(warehouse, "night")
    interrupted_load.load_dimensions(interrupted_load.parse(original_df, scratch))
    modified_dir = source(
        order_export=[
            make_line(row_id, customer_name="Renamed") for row_id in (1, 1, 3)
        ]
    )
    lines_df = jobs.load_star_schema(spark, modified_dir, warehouse.root, "night")
    assert collect_rows(lines_df, "source_row_id", "customer_name") == [
        (1, "Renamed"),
        (3, "Renamed"),
    ]


@pytest.mark.parametrize("job", [jobs.load_star_schema, jobs.validate_control_totals])
def test_load_reads_each_staged_line_once(spark, source, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    staged_df = open_tables(spark, source(order_export=MIXED))[EXPORT]
    job(spark, {EXPORT: staged_df.mapInArrow(count_rows, staged_df.schema)}).collect()
    assert rows_read.value == len(MIXED)


@pytest.mark.parametrize("damage", [lambda df: df.union(df), lambda df: df.limit(0)])
def test_load_fails_on_duplicate_or_missing_dimension_rows(
    spark, source, warehouse, scratch, damage
):
    load = FullLoad(warehouse)
    staged_df = open_tables(spark, source(order_export=[make_line(1)]))[EXPORT]
    parsed = load.parse(staged_df, scratch)
    load.load_dimensions(parsed)
    load.draft.write(CUSTOMER.table, damage(load.draft[CUSTOMER.table]))
    with pytest.raises(IntegrityError, match="one member each"):
        load.load_fact(parsed)


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dimension_gets_contiguous_surrogate_keys(spark, sample, dimension, caplog):
    caplog.set_level(logging.INFO, "ordermart")
    keys = collect_rows(
        getattr(jobs, f"load_{dimension.table}")(spark, sample), dimension.key
    )
    assert keys == [(n + 1,) for n in range(len(keys))]
    assert f"{dimension.table}: {len(keys)} rows written" in caplog.text


def test_dimension_is_overwritten_only_when_no_fact_references_it(
    spark, source, target, loaded
):
    jobs.load_dim_customer(spark, source(order_export=[make_line(1)]), target)
    next_export_dir = source(order_export=[make_line(1, customer_id="C-2")])
    assert collect_rows(
        jobs.load_dim_customer(spark, next_export_dir, target), "customer_id"
    ) == [("C-2",)]
    with pytest.raises(IntegrityError, match="would not match the target's fact"):
        jobs.load_dim_customer(spark, next_export_dir, loaded.release.warehouse.root)


def test_case_insensitive_load_normalizes_to_most_frequent_spelling(spark, source):
    lines = [
        make_line(1),
        make_line(2),
        make_line(3, ship_mode="GROUND ", customer_id="c-1", customer_name="odra venn"),
        make_line(4, ship_mode=" Ground"),
        make_line(5, ship_mode=None),
    ]
    result_df = jobs.load_star_ignoring_case(spark, source(order_export=lines))
    assert collect_rows(
        result_df, "source_row_id", "ship_mode", "customer_id", "customer_name"
    ) == [
        *((row_id, "Ground", "C-1", "Odra Venn") for row_id in (1, 2, 3)),
        (4, " Ground", "C-1", "Odra Venn"),
    ]


def test_case_insensitive_load_matches_load_of_normalized_export(
    spark, source, awkward
):
    rows = [dict(row) for row in make_edge_case_tables()[EXPORT]]
    for column in (name for dimension in DIMENSIONS for name in dimension.attributes):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        by_frequency = sorted(sorted(counts), key=counts.get, reverse=True)
        canonical_values = {
            text.rstrip(" ").lower(): text for text in reversed(by_frequency)
        }
        for row in rows:
            if row[column] is not None:
                row[column] = canonical_values[row[column].rstrip(" ").lower()]
    result_df = jobs.load_star_ignoring_case(spark, awkward).drop("sales_key")
    assert_matches_sql(
        result_df, source(order_export=rows), load_expected_sql("loadable_lines")
    )


def test_control_totals_pass_for_clean_export_and_fail_for_modified_export(
    spark, source, target
):
    clean_dir = source(order_export=LOADABLE)
    statuses = dict(
        collect_rows(
            jobs.validate_control_totals(spark, clean_dir, target), "metric", "status"
        )
    )
    assert sorted(statuses.values()) == ["PASS"] * 7 + ["PASS (see note)"]

    modified_dir = source(
        order_export=[
            *LOADABLE[1:],
            make_line(1, sales_amount="100.0099", profit="10.01"),
        ]
    )
    rechecked_df = jobs.recheck_control_totals(spark, modified_dir, target)
    changed_statuses = {"Total Sales": "PASS (rounding)", "Total Profit": "FAIL"}
    assert (
        dict(collect_rows(rechecked_df, "metric", "status"))
        == statuses | changed_statuses
    )


def test_stated_totals_detect_truncated_export(spark, source, target):
    stated_totals = {
        "Row Count (FactSales)": 3,
        "Total Sales": "300",
        "Average Discount": "0.2099",
    }
    stated_totals |= {"Distinct Orders": 1, "No such metric": 0}
    jobs.load_star_schema(
        spark, source(order_export=[make_line(1), make_line(2)]), target
    )
    assert collect_rows(
        jobs.validate_stated_totals(spark, target, stated_totals.items())
    ) == [
        ("Average Discount", Decimal("0.2099"), Decimal("0.2"), "PASS (rounding)"),
        ("Distinct Orders", 1, 1, "PASS"),
        ("No such metric", 0, None, "FAIL"),
        ("Row Count (FactSales)", 3, 2, "FAIL"),
        ("Total Sales", 300, 200, "FAIL"),
    ]
