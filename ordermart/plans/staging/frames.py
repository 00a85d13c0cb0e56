"""Ingest order lines from DataFrames read from other sources, such as JSON, ORC or a database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_number
from ordermart.model import SOURCE_HEADERS
from ordermart.sources.tables import require_columns


def to_staging_schema(source_df: DataFrame) -> DataFrame:
    """Convert a DataFrame with the source file columns, of any type, to the staging schema.

    Extra columns are dropped. Missing columns raise an error that lists them.
    """
    require_columns(source_df, SOURCE_HEADERS.values(), "The delivery")
    dtypes = dict(source_df.dtypes)
    columns = {
        name: _format_as_string(F.col(header), dtypes[header])
        for name, header in SOURCE_HEADERS.items()
    }
    columns["row_id"] = parse_number(columns["row_id"], "bigint")
    return source_df.select(*(column.alias(name) for name, column in columns.items()))


def _format_as_string(value: Column, dtype: str) -> Column:
    """Cast to string: timestamps as dates, numbers without an exponent or an all-zero fraction."""
    if dtype.startswith("timestamp"):
        return value.cast("date").cast("string")
    if dtype.startswith(("double", "float", "decimal")):
        return F.regexp_replace(
            value.try_cast("decimal(38,4)").cast("string"), r"\.0+$", ""
        )
    return value.cast("string")
