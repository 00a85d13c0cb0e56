"""Exact sums and ratios that keep report results independent of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,4)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"

# Measures have at most four decimal places, so scaling by this factor always gives an integer.
FIXED_POINT_SCALE = 10_000
_LOW_BITS = 20


def to_fixed_point(measure: str) -> Column:
    """Convert a line-level measure to ten-thousandths. Its 12 digits fit a double losslessly."""
    return F.expr(f"bigint(rint(double({measure}) * {FIXED_POINT_SCALE}))")


def exact_integer_sum(values: Column) -> Column:
    """Return the exact sum of an integer column as a decimal.

    Spark sums high-precision decimals as heap objects, which makes grouped reports take up to 50%
    longer. High and low bits are summed separately to avoid overflow even with trillions of rows.
    """
    high_sum = F.sum(F.shiftright(values, _LOW_BITS))
    low_sum = F.sum(values.bitwiseAND((1 << _LOW_BITS) - 1))
    return high_sum.cast("decimal(20,0)") * (1 << _LOW_BITS) + low_sum


def total(measure: str) -> Column:
    """Return the exact sum of a measure over order lines. Use ``F.sum`` to roll up these totals."""
    return (
        exact_integer_sum(to_fixed_point(measure)) * (Decimal(1) / FIXED_POINT_SCALE)
    ).cast(TOTAL_TYPE)


def total_sales() -> Column:
    return total("sales_amount").alias("total_sales")


def total_profit() -> Column:
    return total("profit").alias("total_profit")


def total_quantity() -> Column:
    return F.sum("quantity").alias("total_quantity")


def line_count(name: str = "line_count") -> Column:
    return F.count("*").alias(name)


def order_count(name: str = "order_count") -> Column:
    """Count distinct orders exactly. Unlike the totals, this is not additive across groups."""
    return F.count_distinct("order_id").alias(name)


def mean_discount() -> Column:
    """Return the unweighted mean discount across order lines."""
    return ratio(total("discount"), F.count("discount"))


def weighted_discount() -> Column:
    """Return the sales-weighted mean discount, or null if sales sum to 0."""
    sales = to_fixed_point("sales_amount")
    weighted_sum = F.sum((to_fixed_point("discount") * sales).cast("decimal(18,0)"))
    return ratio(weighted_sum, exact_integer_sum(sales) * FIXED_POINT_SCALE)


def profit_margin() -> Column:
    """Return ``total_profit`` as a percentage of ``total_sales``."""
    return percent(F.col("total_profit"), F.col("total_sales")).alias(
        "profit_margin_pct"
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", numerator, denominator)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the quotient rounded half away from zero, or null if the denominator is 0.

    Decimal division rounds to its own scale first, which can turn 0.0049999996 into 0.005 and then
    0.01. Truncating to one extra decimal place avoids this double rounding.
    """
    scale = 10 ** (places + 1)
    truncated = integer_divide(numerator * scale, F.when(denominator != 0, denominator))
    return (truncated * (Decimal(1) / scale)).cast(f"decimal(18,{places})")


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimals, or null if ``whole`` is 0."""
    return rounded_ratio(part * 100, whole)


def growth_percent(current_col: str, previous_col: str) -> Column:
    """Return the percentage change from ``previous_col`` to ``current_col``."""
    return percent(F.col(current_col) - F.col(previous_col), F.col(previous_col))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient of exact sums, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def centred_cross_product_sum(
    count: str, sum_x: str, sum_y: str, sum_xy: str
) -> Column:
    """Compute the sum of (x - mean x)(y - mean y) from columns of exact integer sums.

    The textbook formula suffers catastrophic cancellation with doubles. Shifting x and y by the
    integer part of their means keeps the subtraction exact, so a true zero evaluates to zero.
    """
    n, x, y = F.col(count), F.col(sum_x), F.col(sum_y)
    shifted = F.col(sum_xy) - integer_divide(x, n) * y - integer_divide(y, n) * (x % n)
    return shifted.cast("double") - ratio((x % n) * (y % n), n)
