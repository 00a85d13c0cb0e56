"""Profile the distributions of the export's categorical columns, measures and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.measures import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    line_count,
    percent,
)
from ordermart.model import EXPORT, MEASURES, QUARTILES
from ordermart.operators.statistics import compute_exact_statistics
from ordermart.plans.staging.lines import (
    IS_VALID,
    read_parsed_export,
    select_parsed_dates,
)
from ordermart.sources.tables import Source, open_tables

DESCRIPTIVE_COLUMNS = [
    "ship_mode",
    "segment",
    "category",
    "sub_category",
    "country",
    "sales_region",
    "state",
    "city",
]


def profile_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and percentage of lines for each value of each descriptive column."""
    export_df = open_tables(spark, source)[EXPORT]
    unpivoted_df = export_df.unpivot(
        [], DESCRIPTIVE_COLUMNS, "column_name", "column_value"
    ).dropna()
    counts = unpivoted_df.groupBy("column_name", "column_value").agg(line_count())
    total_lines = export_df.agg(line_count()).scalar()
    return counts.withColumn("share_pct", percent(F.col("line_count"), total_lines))


def profile_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute min, max, exact quartiles, mean and standard deviation per measure on valid lines."""
    valid_df = read_parsed_export(spark, source).filter(IS_VALID)
    fixed_point_df = valid_df.select(
        *(to_fixed_point(name).alias(name) for name in MEASURES)
    )
    names = spark.range(1).select(F.explode(F.lit(list(MEASURES))).alias("name"))
    stat_columns = "min_value", *QUARTILES, "max_value", "mean_value", "std_dev"
    return names.join(
        compute_exact_statistics(fixed_point_df, QUARTILES), "name", "left"
    ).select(
        F.col("name").alias("measure_name"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        *((F.col(name) / FIXED_POINT_SCALE).alias(name) for name in stat_columns),
    )


def profile_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Report the range of parseable dates, the required calendar span and shipping lead times."""
    dates = select_parsed_dates(open_tables(spark, source)[EXPORT])
    date_columns = "order_date", "ship_date"
    span = (
        F.datediff(F.max(F.greatest(*date_columns)), F.min(F.least(*date_columns))) + 1
    )
    ship_days = F.datediff("ship_date", "order_date")
    return dates.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.coalesce(span, F.lit(0)).cast("bigint").alias("calendar_days"),
        F.avg(ship_days).alias("avg_ship_days"),
        F.min(ship_days).alias("min_ship_days"),
        F.max(ship_days).alias("max_ship_days"),
        rules.count_violations(rules.SHIPPED_BEFORE_ORDERED).alias("ship_before_order"),
    )
