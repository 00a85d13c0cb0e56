"""Reports on how discount relates to profit. Both show association, not causation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    FIXED_POINT_SCALE,
    WHOLE_NUMBER_TYPE,
    centred_cross_product_sum,
    to_fixed_point,
    line_count,
    ratio,
    rounded_ratio,
    exact_integer_sum,
    total_profit,
    total_sales,
)
from ordermart.plans.star import Star
from ordermart.sources.tables import Source

# Inclusive upper bound of each band. Other values, including negatives, go in the highest band.
DISCOUNT_BANDS = {
    "No Discount": Decimal("0"),
    "Low Discount (0-20%)": Decimal("0.2"),
    "Medium Discount (20-40%)": Decimal("0.4"),
}
HIGHEST_DISCOUNT_BAND = "High Discount (>40%)"


def discount_band(discount: Column) -> Column:
    """Map a discount to its band label."""
    band = F.when(discount < 0, HIGHEST_DISCOUNT_BAND)
    for label, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, label)
    return band.otherwise(HIGHEST_DISCOUNT_BAND)


def discount_band_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per discount band, most profitable first."""
    band = discount_band(F.col("discount")).alias("discount_band")
    agg_exprs = line_count("line_items"), total_sales(), total_profit()
    bands = Star(spark, source).fact.groupBy(band).agg(*agg_exprs)
    avg_profit = rounded_ratio(F.col("total_profit"), F.col("line_items"))
    bands = bands.withColumn("avg_profit_per_line", avg_profit)
    return bands.orderBy(F.desc("total_profit"), "discount_band")


def discount_profit_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least squares regression of profit on discount for each sub-category.

    The break-even discount, where fitted profit is zero, is reported only for negative slopes. The
    fit uses exact sums so that rounding error cannot turn a zero slope into a negative one.
    """
    x = to_fixed_point("discount")
    y = to_fixed_point("profit")
    sums = Star(spark, source).totals(
        ["category", "sub_category"],
        line_count(),
        exact_integer_sum(x).alias("x"),
        exact_integer_sum(y).alias("y"),
        exact_integer_sum(x * x).alias("xx"),
        F.sum((x * y).cast(WHOLE_NUMBER_TYPE)).alias("xy"),
        F.sum(y.cast(WHOLE_NUMBER_TYPE) * y).alias("yy"),
    )
    centred_sums = sums.withColumns(
        {
            name: centred_cross_product_sum("line_count", *name, name)
            for name in ("xx", "xy", "yy")
        }
    )
    slope = F.try_divide("xy", "xx")
    mean_x, mean_y = (
        ratio(F.col(name), F.col("line_count")) / FIXED_POINT_SCALE for name in "xy"
    )
    fitted = centred_sums.select(
        "category",
        "sub_category",
        "line_count",
        slope.alias("slope"),
        (mean_y - slope * mean_x).alias("intercept"),
        F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"),
    )
    break_even = F.when(F.col("correlation") < 0, -F.try_divide("intercept", "slope"))
    return fitted.withColumn("break_even_discount", break_even)
