"""Applying the feed in batches, or replaying it, gives the same result as applying it once."""

from __future__ import annotations

import logging
from datetime import date, datetime

import pytest

from ordermart import jobs
from ordermart.expected import load_expected_sql
from ordermart.model import CUSTOMER, FACT, FEED, PRODUCT, STAR_TABLES
from ordermart.plans.incremental.performance import MONTHLY_PERFORMANCE
from ordermart.sources.tables import open_tables
from tests.awkward import make_edge_case_tables
from tests.building import make_fact_row, make_line, make_message, make_star
from tests.comparing import (
    assert_matches_sql,
    collect_tables,
    get_input_files,
    collect_rows,
)

THREE_YEARS = [
    make_fact_row(year, order_date_key=year * 10_000 + 301)
    for year in (2014, 2015, 2016)
]


def apply_feed_in_batches(job, spark, source, target):
    tables = make_edge_case_tables()
    for batch in (tables["order_feed"][:170], tables["order_feed"][150:]):
        result_df = job(spark, source(**tables | {"order_feed": batch}), target)
    return result_df


@pytest.mark.parametrize(
    ("job", "dimension"),
    [(jobs.merge_dim_customer, CUSTOMER), (jobs.merge_dim_product, PRODUCT)],
)
def test_merge_preserves_existing_keys_and_is_idempotent(
    spark, awkward, target, job, dimension
):
    key_columns = dimension.key, *dimension.natural_key
    existing_keys = collect_rows(
        open_tables(spark, awkward)[dimension.table], *key_columns
    )
    merged_df = job(spark, awkward, target)
    assert (
        collect_rows(merged_df.filter("merge_action <> 'inserted'"), *key_columns)
        == existing_keys
    )
    new_keys = [
        key
        for (key,) in collect_rows(
            merged_df.filter("merge_action = 'inserted'"), dimension.key
        )
    ]
    assert min(new_keys) > existing_keys[-1][0] and len(set(new_keys)) == len(new_keys)

    assert collect_rows(job(spark, awkward, target)) == [
        (*row[:-1], "kept") for row in collect_rows(merged_df)
    ]


def test_upsert_preserves_all_keys_and_is_idempotent(spark, awkward, warehouse):
    existing_tables = open_tables(spark, awkward)
    jobs.upsert_fact_from_feed(spark, awkward, warehouse.root)
    merged_tables = collect_tables(warehouse.current(), *STAR_TABLES)
    for name, rows in merged_tables.items():
        preserved = slice(2 if name == FACT else None)
        assert {row[preserved] for row in collect_rows(existing_tables[name])} <= {
            row[preserved] for row in rows
        }
        assert len({row[0] for row in rows}) == len(rows)

    rerun_df = jobs.upsert_fact_from_feed(spark, awkward, warehouse.root)
    assert set(collect_rows(rerun_df, "merge_action")) == {("kept",)}
    assert collect_tables(warehouse.current(), *STAR_TABLES) == merged_tables


def test_batched_upserts_match_single_upsert(spark, source, awkward, target):
    merged_df = apply_feed_in_batches(jobs.upsert_fact_from_feed, spark, source, target)
    lines_df = merged_df.drop("sales_key", "merge_action")
    assert_matches_sql(lines_df, awkward, load_expected_sql("current_fact"))


def test_upsert_writes_only_changes_and_compaction_rewrites_only_affected_years(
    spark, source, warehouse
):
    export = [
        make_line(row_id, order_date=f"{2014 + row_id % 3}-03-01")
        for row_id in range(6)
    ]
    jobs.load_star_schema(spark, source(order_export=export), warehouse.root)
    loaded = warehouse.current()

    update = make_message(1, 1, order_date=date(2018, 1, 1), city="Oakby")
    jobs.upsert_fact_from_feed(
        spark, source(order_feed=[update, make_message(2, None)]), warehouse.root
    )
    merged = warehouse.current()
    rewritten = [
        name
        for name in STAR_TABLES
        if get_input_files(loaded[name]) - get_input_files(merged[name])
    ]
    assert rewritten == ["dim_location", "dim_date"]
    assert merged.rows_written[FACT] + merged.rows_written["fact_sales_pending"] == 1
    assert collect_rows(merged["unusable_feed_lines"], "reject_reasons") == [
        ("missing_value",)
    ]

    jobs.compact_warehouse(spark, warehouse.root)
    compacted = warehouse.current()
    assert get_input_files(compacted.read(FACT, [2014, 2016])) == get_input_files(
        loaded.read(FACT, [2014, 2016])
    )
    for release in (merged, compacted):
        years = [
            year
            for _, year in collect_rows(release[FACT], "source_row_id", "order_year")
        ]
        assert years == [2014, 2018, 2016, 2014, 2015, 2016]
        assert collect_rows(release.read(FACT, [2015, None]), "source_row_id") == [(4,)]
        assert (
            collect_rows(jobs.validate_orphan_keys(spark, release), "violations")
            == [(0,)] * 6
        )


def test_feed_is_reapplied_after_full_load(spark, source, target):
    source_dir = source(
        order_export=[make_line(1)], order_feed=[make_message(1, 1, profit="7")]
    )
    for _ in range(2):
        jobs.load_star_schema(spark, source_dir, target)
        merged_df = jobs.upsert_fact_from_feed(spark, source_dir, target)
        assert collect_rows(merged_df, "profit", "merge_action") == [(7, "replaced")]


def test_order_is_counted_in_month_until_all_its_lines_move(spark, source, target):
    def refresh(*messages: dict) -> list[tuple]:
        source_dir = source(
            **make_star([make_fact_row(1), make_fact_row(2)]), order_feed=messages
        )
        monthly_df = jobs.refresh_sales_performance(spark, source_dir, target)
        return collect_rows(monthly_df, "sales_month", "order_count", "total_sales")

    april = date(2016, 4, 1)
    assert refresh(make_message(1, 1, order_date=april)) == [(3, 1, 100), (4, 1, 100)]
    assert refresh(make_message(2, 2, order_date=april)) == [(4, 1, 200)]
    assert refresh(
        make_message(3, 1, order_date=april, order_id="SO-2"), make_message(0, 2)
    ) == [(4, 2, 200)]


def test_batched_refreshes_match_single_refresh(spark, source, awkward, target):
    refreshed_df = apply_feed_in_batches(
        jobs.refresh_sales_performance, spark, source, target
    )
    assert_matches_sql(refreshed_df, awkward, load_expected_sql("monthly_performance"))


def test_refresh_rewrites_only_changed_month_partitions(spark, source, warehouse):
    date_update = make_message(1, 2015, order_date=date(2018, 1, 1))
    noop_update = make_message(2, 2016)
    source_dir = source(**make_star(THREE_YEARS), order_feed=[date_update, noop_update])
    refreshed_df = jobs.refresh_sales_performance(spark, source_dir, warehouse.root)
    assert collect_rows(refreshed_df, "sales_year", "sales_month") == [
        (2014, 3),
        (2016, 3),
        (2018, 1),
    ]
    new_files = get_input_files(refreshed_df) - get_input_files(
        warehouse.release(1)["monthly_performance"]
    )
    assert [path.parent.name for path in new_files] == ["period=201801"]

    rerun_df = jobs.refresh_sales_performance(spark, source_dir, warehouse.root)
    assert get_input_files(rerun_df) == get_input_files(refreshed_df)


def test_refresh_reflects_upserts_and_full_reloads(spark, source, warehouse, caplog):
    def load(*months: int) -> None:
        export = [
            make_line(month, order_date=f"2016-{month:02}-01") for month in months
        ]
        jobs.load_star_schema(spark, source(order_export=export), warehouse.root)

    def upsert(*messages: dict) -> str:
        feed_dir = source(order_feed=messages)
        jobs.upsert_fact_from_feed(spark, feed_dir, warehouse.root)
        return feed_dir

    def refresh(feed_dir: str) -> dict:
        feed = {FEED: open_tables(spark, feed_dir)[FEED]}
        monthly_df = jobs.refresh_sales_performance(spark, feed, warehouse.root)
        return dict(collect_rows(monthly_df, "sales_month", "total_sales"))

    caplog.set_level(logging.INFO, "ordermart")
    load(1, 2)
    assert refresh(upsert(make_message(1, 2))) == {1: 100, 3: 100}
    january_files = get_input_files(
        warehouse.current().read(MONTHLY_PERFORMANCE, [201601])
    )
    next_feed_dir = upsert(
        make_message(2, 9, sales_amount="1000"), make_message(3, 2, sales_amount="5")
    )
    assert refresh(next_feed_dir) == {1: 100, 3: 1005}
    assert "summed again" not in caplog.text

    load(1, 4)
    assert refresh(source()) == {1: 100, 4: 100}
    assert (
        get_input_files(warehouse.current().read(MONTHLY_PERFORMANCE, [201601]))
        == january_files
    )


def test_feed_cycle_records_each_delivery_and_is_idempotent(
    spark, source, warehouse, caplog
):
    fact_rows = [
        make_fact_row(1),
        make_fact_row(2, product_key=2),
        make_fact_row(3, order_date_key=20170110),
    ]
    later_dates = {"changed_at": datetime(2017, 3, 1), "order_date": date(2017, 2, 1)}
    feed = [
        make_message(1, 1),
        make_message(2, 4, quantity=0),
        make_message(3, 5, product_id="P-2", **later_dates),
    ]
    source_dir = source(**make_star(fact_rows), order_feed=feed * 2)
    for _ in range(2):
        assert collect_rows(jobs.run_feed_cycle(spark, source_dir, warehouse.root)) == [
            (1, 0, 1, 3, 2, 1, 100, 10),
            (2, 0, 0, 3, 2, 1, 100, 10),
            (3, 1, 0, 4, 1, 3, 300, 30),
        ]
    assert "the months sum to" not in caplog.text
    assert collect_rows(
        jobs.year_summary(spark, warehouse.root, 2017), "total_sales"
    ) == [(200,)]


def test_diff_classifies_lines_as_unchanged_changed_conflict_or_new(spark, source):
    export = [
        *[make_line(1, customer_name="Renamed", sales_amount="100.00")] * 2,
        make_line(2, profit="7"),
        make_line(3, city=None),
        make_line(4, discount="0.2"),
        make_line(4, discount=".2"),
        make_line(9),
        make_line(9, quantity="x"),
    ]
    source_dir = source(
        **make_star([make_fact_row(key) for key in range(1, 6)]), order_export=export
    )
    assert collect_rows(jobs.diff_export_against_warehouse(spark, source_dir)) == [
        (1, "unchanged", 0, 0),
        (2, "changed", 0, -3),
        (3, "changed", 0, 0),
        (4, "conflict", None, None),
        (9, "new", 100, 10),
    ]
