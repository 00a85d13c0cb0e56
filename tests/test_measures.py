"""Sums are exact, and ratios are rounded only once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.functions.measures import (
    TOTAL_TYPE,
    percent,
    rounded_ratio,
    exact_integer_sum,
    total,
)


def quotients(spark, ratio_fn, pairs: list[tuple[str, str]]) -> list[str | None]:
    rows = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    df = spark.createDataFrame(rows, f"part {TOTAL_TYPE}, whole {TOTAL_TYPE}")
    result_df = df.select(ratio_fn(F.col("part"), F.col("whole")).cast("string"))
    return [value for (value,) in result_df.collect()]


def test_total_matches_decimal_sum_across_full_amount_range(spark):
    amount_expr = (
        "cast(xxhash64(id) % 1000000000000 * 0.0001 AS decimal(12,4)) AS amount"
    )
    grouped = (
        spark.range(300_000)
        .selectExpr("id % 1000 AS group", amount_expr)
        .groupBy("group")
    )
    sums_df = grouped.agg(
        total("amount").alias("found"), F.sum("amount").alias("expected")
    )
    assert sums_df.filter("found = expected").count() == 1_000


def test_total_of_nulls_is_null(spark):
    nulls_df = spark.range(3).selectExpr("cast(NULL AS decimal(12,4)) AS amount")
    assert nulls_df.agg(total("amount")).first()[0] is None


def test_exact_integer_sum_avoids_64_bit_overflow(spark):
    for value in (2**62 + 12_345, -(2**62) - 12_345):
        assert (
            spark.range(1_000).agg(exact_integer_sum(F.lit(value))).first()[0]
            == 1_000 * value
        )


def test_percent_rounds_half_away_from_zero(spark):
    pairs = [("1", "800"), ("-1", "800"), ("1", "-800"), ("2", "3"), ("1", "0")]
    assert quotients(spark, percent, pairs) == ["0.13", "-0.13", "-0.13", "66.67", None]


def test_ratio_just_below_midpoint_rounds_down(spark):
    pairs = [
        ("4999999999999.9999", "1000000000000000"),
        ("5000000000000", "1000000000000000"),
    ]
    assert quotients(spark, rounded_ratio, pairs) == ["0.00", "0.01"]


def test_margin_on_near_zero_sales_does_not_overflow(spark):
    assert quotients(spark, percent, [("99999999.9999", "0.0001")]) == [
        "99999999999900.00"
    ]
