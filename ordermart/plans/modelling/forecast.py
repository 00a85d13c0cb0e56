"""Forecast a year of monthly sales per category from trend and seasonality.

Each month's forecast is a growth-adjusted, exponentially weighted mean of the same month in prior
years. Growth and seasonality estimates are noisy for small categories, so the fewer order lines a
category has, the more they are shrunk toward the pooled estimates across all categories.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.measures import TOTAL_TYPE, line_count, total_sales
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST = "sales_forecast"

_MONTH_COLUMNS = ("year_number", "month_number")
# The weight of a year relative to the year after it.
_DECAY_FACTOR = 0.8
# The line count at which a category's estimate and the pooled estimate have equal weight.
_HALF_WEIGHT_LINE_COUNT = 10_000


def monthly_sales_forecast(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Forecast the latest order year from prior years and compare it with actual sales.

    The result is written to ``sales_forecast``. The absolute errors of the forecast and of a
    seasonal naive baseline (the prior year) are logged and recorded in the release metadata.
    """
    star = Star(spark, source)
    by_product = star.lines(*_MONTH_COLUMNS).groupBy("product_key", *_MONTH_COLUMNS)
    totals = star.roll_up(
        by_product.agg(total_sales(), line_count()), ["category", *_MONTH_COLUMNS]
    )
    with Scratch(spark) as scratch, Warehouse(spark, target).update() as draft:
        monthly_df = scratch.keep(totals)
        (latest_year,) = monthly_df.agg(
            F.coalesce(F.max("year_number"), F.lit(0))
        ).first()
        draft.write(
            FORECAST,
            _with_actual_sales(
                forecast_year(monthly_df, latest_year), monthly_df, latest_year
            ),
        )
        errors = draft[FORECAST].selectExpr(
            "sum(abs(forecast_sales - actual_sales)) AS forecast_error",
            "sum(abs(double(prior_year_sales - actual_sales))) AS prior_year_error",
        )
        draft.notes.update(errors.first().asDict())
    log.info(
        "forecast off by %(forecast_error)s, prior year by %(prior_year_error)s",
        draft.notes,
    )
    return draft[FORECAST]


def forecast_year(monthly_df: DataFrame, year: int) -> DataFrame:
    """Forecast all twelve months of ``year`` for each category with earlier monthly totals."""
    history_df = monthly_df.filter(F.col("year_number") < year).selectExpr(
        "*", "double(total_sales) AS sales", "year_number * 12 + month_number AS period"
    )
    forecast_df = _forecast_by_category(history_df, year)
    pooled_forecast = F.sum("own").over(Window.partitionBy("category")) * F.col("share")
    return forecast_df.join(_pooled_seasonality(forecast_df), "month_number").select(
        "category",
        F.lit(year).alias("year_number"),
        "month_number",
        _blend_with_pooled(F.col("own"), pooled_forecast).alias("forecast_sales"),
    )


def _with_actual_sales(
    forecast_df: DataFrame, monthly_df: DataFrame, year: int
) -> DataFrame:
    """Add actual and prior-year monthly sales, defaulting to 0 for months with no order lines."""
    years = {"actual_sales": year, "prior_year_sales": year - 1}
    sum_exprs = (
        F.sum(F.when(F.col("year_number") == sales_year, F.col("total_sales"))).alias(
            name
        )
        for name, sales_year in years.items()
    )
    actuals_df = monthly_df.groupBy("category", "month_number").agg(*sum_exprs)
    amounts = (
        F.coalesce(name, F.lit(0)).cast(TOTAL_TYPE).alias(name) for name in years
    )
    joined_df = forecast_df.join(actuals_df, ["category", "month_number"], "left")
    return joined_df.select("category", *_MONTH_COLUMNS, *amounts, "forecast_sales")


def _forecast_by_category(history_df: DataFrame, year: int) -> DataFrame:
    """Forecast each category and month (column ``own``) from the same month in prior years.

    The weighted sum of past sales is normalized by the sum of the growth-adjusted weights.
    """
    decay_weight = F.pow(F.lit(_DECAY_FACTOR), year - F.col("year_number"))
    weighted_sales = history_df.groupBy("category", "month_number").agg(
        F.sum(decay_weight * F.col("sales")).alias("remembered")
    )
    # A missing month counts as zero sales only if other categories had orders in it and this
    # category's history had already started, so a partial first year does not lower the forecast.
    active_years = history_df.groupBy("month_number").agg(
        F.sort_array(F.collect_set("year_number")).alias("years")
    )
    eligible_years = F.filter(
        "years", lambda y: y * 12 + F.col("month_number") >= F.col("start")
    )
    weight = _DECAY_FACTOR / F.col("growth")
    weight_sum = F.aggregate(
        eligible_years, F.lit(0.0), lambda acc, y: acc + weight ** (year - y)
    )
    return (
        _category_parameters(history_df)
        .withColumn("month_number", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(active_years, "month_number", "left")
        .join(weighted_sales, ["category", "month_number"], "left")
        .withColumn(
            "own", F.coalesce(F.try_divide("remembered", weight_sum), F.lit(0.0))
        )
    )


def _pooled_seasonality(forecast_df: DataFrame) -> DataFrame:
    """Compute each month's ``share`` of the annual forecast across all categories."""
    month_total = F.sum(F.abs("own"))
    share = F.try_divide(month_total, F.sum(month_total).over(Window.partitionBy()))
    return forecast_df.groupBy("month_number").agg(
        F.coalesce(share, F.lit(0.0)).alias("share")
    )


def _category_parameters(history_df: DataFrame) -> DataFrame:
    """Compute each category's ``start`` period, blend weight (``trust``) and annual ``growth``."""
    month_window = Window.partitionBy("category", "month_number").orderBy("year_number")
    prior_year_sales = F.sum("sales").over(month_window.rangeBetween(-1, -1))
    total_lines = F.sum("line_count")
    categories = (
        history_df.withColumn("year_before", prior_year_sales)
        .groupBy("category")
        .agg(
            F.min("period").alias("start"),
            (total_lines / (total_lines + _HALF_WEIGHT_LINE_COUNT)).alias("trust"),
            F.sum(F.when(F.isnotnull("year_before"), F.col("sales"))).alias("later"),
            F.sum("year_before").alias("earlier"),
        )
    )
    pooled_growth = categories.agg(
        _growth_factor(F.sum("later"), F.sum("earlier"))
    ).scalar()
    category_growth = _growth_factor(F.col("later"), F.col("earlier"))
    return categories.withColumn(
        "growth", _blend_with_pooled(category_growth, pooled_growth)
    )


def _growth_factor(current: Column, previous: Column) -> Column:
    """Return ``current / previous``, or 1 (no trend) unless both totals are positive."""
    return F.when((previous > 0) & (current > 0), current / previous).otherwise(1.0)


def _blend_with_pooled(category_estimate: Column, pooled_estimate: Column) -> Column:
    return F.col("trust") * category_estimate + (1 - F.col("trust")) * pooled_estimate
