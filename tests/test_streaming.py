"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ordermart import jobs
from ordermart.expected import load_expected_sql
from ordermart.model import EXPORT, FACT, FEED
from ordermart.sources.warehouse import Draft
from tests.awkward import make_edge_case_tables
from tests.building import append_file, make_line, make_message
from tests.comparing import assert_matches_sql, collect_rows

FEED_STREAMS = {
    "current_order_lines": jobs.stream_latest_order_lines,
    "daily_category_sales": jobs.stream_daily_category_sales,
    "hourly_rule_checks": jobs.stream_hourly_rule_checks,
}
RESTARTABLE_STREAMS = FEED_STREAMS | {FACT: jobs.stream_fact_from_feed}


@pytest.mark.parametrize("table", RESTARTABLE_STREAMS)
def test_feed_stream_recovers_from_failures_before_and_after_publish(
    spark, source, warehouse, monkeypatch, table
):
    tables = make_edge_case_tables()
    job = RESTARTABLE_STREAMS[table]
    source_dir = source(**tables | {FEED: tables[FEED][:100]})
    append_file(source_dir, FEED, tables[FEED][100:200])
    attempts = count(1)
    original_publish = Draft.publish

    def publish_with_failures(draft: Draft):
        attempt = next(attempts)
        if attempt != 2:
            release = original_publish(draft)
        if attempt in (2, 3):
            raise OSError("made to fail")
        return release

    monkeypatch.setattr(Draft, "publish", publish_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made to fail"):
            job(spark, source_dir, warehouse.root, files_per_batch=1)
        assert not warehouse.current()[table].isEmpty()

    append_file(source_dir, FEED, tables[FEED][200:])
    result = job(spark, source_dir, warehouse.root, files_per_batch=1)
    expected_sql = load_expected_sql("current_fact" if table == FACT else table)
    assert_matches_sql(result.drop("sales_key"), source_dir, expected_sql)
    assert next(attempts) == 6


@pytest.mark.parametrize("job", [*FEED_STREAMS.values(), jobs.stream_validate_export])
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    append_file(tmp_path, "dim_customer", [])
    for name in (EXPORT, FEED):
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_correction_retracts_previous_version_from_aggregates(spark, source, target):
    first_day = date(2016, 3, 1)
    second_day = date(2016, 3, 2)
    source_dir = source(
        order_feed=[
            make_message(5, 1),
            make_message(6, 2, profit=None),
            make_message(7, 3),
        ]
    )
    daily_sales = jobs.stream_daily_category_sales(spark, source_dir, target)
    assert collect_rows(daily_sales) == [(first_day, "Technology", 3, 300, 20)]

    date_update = make_message(8, 1, order_date=second_day)
    category_update = make_message(9, 3, category=None)
    late_update = make_message(1, 2, profit="99")
    append_file(source_dir, FEED, [date_update, category_update, late_update])
    daily_sales = jobs.stream_daily_category_sales(spark, source_dir, target)
    assert collect_rows(daily_sales) == [
        (first_day, "Technology", 1, 100, None),
        (second_day, "Technology", 1, 100, 10),
    ]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, source, warehouse
):
    def wait_for_release(number: int) -> None:
        deadline = time.monotonic() + 120
        while warehouse.current().number < number:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    source_dir = source(order_feed=[make_message(1, 1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_daily_category_sales,
            spark,
            source_dir,
            warehouse.root,
            every="1 second",
        )
        try:
            wait_for_release(1)
            append_file(source_dir, FEED, [make_message(2, 2)])
            wait_for_release(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result(), "line_count") == [(2,)]


def test_validation_resumes_without_duplicating_rows(spark, source, target):
    rows = make_edge_case_tables()[EXPORT]
    source_dir = source(order_export=rows[:100])
    jobs.stream_validate_export(spark, source_dir, target)
    append_file(source_dir, EXPORT, rows[100:200])
    append_file(source_dir, EXPORT, rows[200:])
    for _ in range(2):
        outcomes = jobs.stream_validate_export(
            spark, source_dir, target, files_per_batch=1
        )
        assert_matches_sql(
            outcomes, source_dir, load_expected_sql("validation_outcomes")
        )


def test_invalid_lines_are_quarantined_unchanged(spark, source, target):
    invalid_line = make_line(2, quantity="3.5", profit=None, postal_code=" 0 ")
    jobs.stream_validate_export(
        spark, source(order_export=[make_line(1), invalid_line]), target
    )
    quarantined_df = spark.read.parquet(f"{target}/quarantine")
    assert collect_rows(quarantined_df) == [(*invalid_line.values(), "quantity,profit")]
    clean_df = spark.read.parquet(f"{target}/clean_lines")
    assert collect_rows(clean_df, "row_id", "order_date", "quantity") == [
        (1, date(2016, 3, 1), 2)
    ]
