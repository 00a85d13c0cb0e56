"""Helpers for ranking totals and comparing them with table-wide aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.errors import ReportArgumentError
from ordermart.functions.measures import percent

# Default row limit for top-N reports.
TOP_N = 10


def get_top_n(totals: DataFrame, top_n: int, *order: Column | str) -> DataFrame:
    """Return the first ``top_n`` rows sorted by ``order``. Each task emits at most that many."""
    if top_n < 1:
        raise ReportArgumentError(f"top_n must be at least 1, but is {top_n}.")
    return totals.orderBy(*order).limit(top_n)


def share_of_sales() -> Column:
    """Return each row's percentage of overall ``total_sales``.

    Uses an unpartitioned window, so it is meant for small results such as totals by state.
    """
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    return percent(F.col("total_sales"), grand_total).alias("sales_share_pct")


class Average:
    """The sum of ``amount_col`` in ``totals``, divided by the row count or by the sum of ``per``.

    Stored as a numerator and denominator, so a total equal to the average compares as neither above
    nor below it. The scalar subquery scales to any row count and reuses the main query's shuffle.
    """

    def __init__(self, totals: DataFrame, amount_col: str, per: str | None = None):
        count = F.sum(per) if per else F.count("*")
        stats = totals.agg(
            F.struct(F.sum(amount_col).alias("sum"), count.alias("count"))
        ).scalar()
        self.sum = stats["sum"]
        self.count = stats["count"]

    def is_below(self, total_col: str) -> Column:
        return self.sum < F.col(total_col) * self.count

    def is_above(self, total_col: str) -> Column:
        return self.sum > F.col(total_col) * self.count
