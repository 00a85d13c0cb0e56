"""Query the star schema by attribute name, joining the fact table to the required dimensions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.model import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    LINE_COLUMNS,
    ORDER_DATE_FK,
    ORDER_YEAR,
    SCHEMAS,
    SHIP_DATE_FK,
    Link,
)
from ordermart.operators.frequent import lookup_hot_keys_first
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.reshape import sum_by
from ordermart.sources.tables import Source, open_tables

# Maps each attribute to its foreign key and dimension column. The calendar is a role-playing
# dimension; its unaliased attributes refer to the order date.
_ATTRIBUTES: dict[str, tuple[Link, str]] = {
    **{
        name: (dimension.link, name)
        for dimension in DIMENSIONS
        for name in dimension.attributes
    },
    **{name: (ORDER_DATE_FK, name) for name in SCHEMAS[CALENDAR]},
    "order_date": (ORDER_DATE_FK, "full_date"),
    "ship_date": (SHIP_DATE_FK, "full_date"),
}


def get_foreign_key(attribute: str) -> Link:
    """Return the fact table's foreign key to the dimension that contains the attribute."""
    return _ATTRIBUTES[attribute][0]


def summary_table_name(fk: Link) -> str:
    """Return the name of the optional summary table pre-aggregated by the foreign key."""
    return f"totals_per_{fk.column}"


class Star:
    """A snapshot of the star schema.

    Bulk loads can leave orphaned fact rows, whose key is missing from a dimension. By default, such
    a row is dropped when an attribute of that dimension is requested.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.tables = open_tables(spark, source)
        self.fact = self.tables[FACT]

    def lines(
        self, *attributes: str, of: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join dimension attributes to the fact table, or to ``of`` if given.

        With ``how="left"``, orphaned rows are kept with null attributes.
        """
        fact_df = self.fact if of is None else of
        return lookup(fact_df, *self._lookups(attributes, how))

    def order_lines(self) -> DataFrame:
        """Denormalize fact rows to the source columns, plus ``sales_key`` and ``source_row_id``."""
        source_cols = [name for name in LINE_COLUMNS if name != "row_id"]
        lookups = self._lookups(name for name in source_cols if name in _ATTRIBUTES)
        joined_df = lookup_hot_keys_first(self.fact, *lookups)
        return joined_df.select("sales_key", "source_row_id", *source_cols)

    def totals_per_key(self, fk: Link, *aggs: Column) -> DataFrame:
        """Aggregate the fact table by a foreign key, including keys missing from the dimension.

        If the source has a summary table with matching column names, it is read instead.
        """
        # A later join implies this filter. Adding it here lets other consumers reuse the same scan.
        totals_df = (
            self.fact.filter(F.isnotnull(fk.column)).groupBy(fk.column).agg(*aggs)
        )
        summary_df = self.tables.get(summary_table_name(fk))
        if summary_df is not None and set(totals_df.columns) <= set(summary_df.columns):
            return summary_df.select(*totals_df.columns)
        return totals_df

    def describe(self, totals_df: DataFrame, *attributes: str) -> DataFrame:
        """Join dimension attributes to rows already aggregated by key, which have no key skew."""
        for dim_lookup in self._lookups(attributes):
            totals_df = totals_df.join(dim_lookup.table, list(dim_lookup.on))
        return totals_df

    def roll_up(self, totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Roll up per-key totals by attribute; ``by`` may also include columns of ``totals_df``."""
        attributes = [name for name in by if name not in totals_df.columns]
        join_keys = {get_foreign_key(name).column for name in attributes}
        return sum_by(self.describe(totals_df, *attributes).drop(*join_keys), by)

    def totals(self, by: Sequence[str], *aggs: Column) -> DataFrame:
        """Compute sums or counts of fact rows, grouped by attributes of a single dimension.

        The fact table is aggregated by key before the join, so raw fact rows are never shuffled, a
        hot key reduces to one row per task, and the dimension need not be broadcastable.
        """
        (fk,) = {get_foreign_key(name) for name in by}
        return self.roll_up(self.totals_per_key(fk, *aggs), by)

    def fact_of_years(self, years: Collection[int]) -> DataFrame:
        """Return the fact rows for the given order years, pruning the scan where possible."""
        dates_df = self.tables[CALENDAR].filter(F.col("year_number").isin(list(years)))
        if ORDER_YEAR in self.fact.columns:
            # Include null years: a row's date may have been added to the calendar after its load.
            predicate = F.col(ORDER_YEAR).isin(list(years)) | F.isnull(ORDER_YEAR)
        else:
            # Parquet statistics let the scan skip row groups outside this key range.
            min_key, max_key = dates_df.agg(
                F.min("date_key"), F.max("date_key")
            ).first()
            predicate = F.col(ORDER_DATE_FK.column).between(min_key, max_key)
        keys_df = dates_df.select(F.col("date_key").alias(ORDER_DATE_FK.column))
        return lookup(
            self.fact.filter(predicate),
            Lookup(keys_df, [ORDER_DATE_FK.column], "left_semi"),
        )

    def _lookups(self, attributes: Iterable[str], how: str = "inner") -> list[Lookup]:
        exprs_by_fk: dict[Link, list[str]] = {}
        for name in attributes:
            fk, column = _ATTRIBUTES[name]
            exprs_by_fk.setdefault(fk, [f"{fk.key} AS {fk.column}"]).append(
                f"{column} AS {name}"
            )
        return [
            Lookup(self.tables[fk.table].selectExpr(*exprs), [fk.column], how)
            for fk, exprs in exprs_by_fk.items()
        ]
