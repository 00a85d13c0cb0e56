"""DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive aliased columns so that a ``select`` evaluates each once per row.

    Predicate pushdown copies a column's expression into every downstream filter that references it.
    Spark does not push filters through a generator, so these columns are produced by one.
    """
    return F.inline(F.array(F.struct(*columns)))


def unpivot_entries(label_col: str, entries: Mapping[str, Sequence[Column]]) -> Column:
    """Unpivot into one row per entry: the entry name in ``label_col``, then its aliased columns.

    Inside ``agg``, this produces a report with a fixed set of rows from a single scan.
    """
    structs = (
        F.struct(F.lit(name).alias(label_col), *cols) for name, cols in entries.items()
    )
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def sum_by(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group by ``group_cols`` and sum all other columns, preserving their data types."""
    sums = (
        f"cast(sum({name}) AS {dtype}) AS {name}"
        for name, dtype in df.drop(*group_cols).dtypes
    )
    return df.groupBy(*group_cols).agg(*map(F.expr, sums))


def latest_per(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``; ``aggregates`` override columns of that row.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of
    how many versions the key has.
    """
    value_cols = [
        name for name in rows.columns if name not in key and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(*key)
        .agg(latest, *agg_exprs)
        .select(*key, "_latest.*", *aggregates)
    )
