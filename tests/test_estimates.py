"""Tests that approximate aggregates stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from ordermart import jobs
from ordermart.expected import load_expected_sql
from ordermart.model import QUARTILES
from ordermart.plans.reporting.estimates import roll_up_sketches
from tests.comparing import collect_rows, run_sql


def test_distinct_counts_are_within_five_percent(spark, any_tables):
    actual = collect_rows(jobs.approx_distinct_rollup(spark, any_tables))
    expected = sorted(
        run_sql(any_tables, load_expected_sql("exact_distinct_rollup"))[1]
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimates, exact_counts in zip(actual, expected, strict=True):
        for estimate, exact_count in zip(estimates[3:], exact_counts[3:], strict=True):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_merging_duplicate_sketches_changes_only_line_count(spark, awkward, warehouse):
    baseline = collect_rows(jobs.approx_distinct_rollup(spark, awkward, warehouse.root))
    sketches_df = warehouse.current()["monthly_sketches"]
    merged = collect_rows(roll_up_sketches(sketches_df.union(sketches_df)))
    assert merged == [(*row[:2], 2 * row[2], *row[3:]) for row in baseline]


def test_quartile_rank_error_is_within_one_percent(spark, any_tables):
    _, reference_rows = run_sql(any_tables, load_expected_sql("sorted_measures"))
    values_by_group = {
        (category, name): values for category, name, values in reference_rows
    }
    actual = jobs.approx_measure_quartiles(spark, any_tables).collect()
    assert sorted(row[:2] for row in actual) == sorted(values_by_group)
    for row in actual:
        values = values_by_group[row[:2]]
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert row.p25 <= row.p50 <= row.p75
        for name, quantile in QUARTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(values) + 1
            assert upper_rank >= (quantile - 0.01) * len(values) - 1
