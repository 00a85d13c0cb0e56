"""Inspect Spark results and compare them with DuckDB queries over the same files."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame

from ordermart.model import SCHEMAS

# Map DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB; return the schema (in Spark types) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        schema = zip(
            result.columns,
            (_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes),
            strict=True,
        )
        return list(schema), result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_tables(
    tables: Mapping[str, DataFrame], *names: str
) -> dict[str, list[tuple]]:
    """Collect the sorted rows of the named tables, or of all tables by default."""
    return {name: collect_rows(tables[name]) for name in names or tables}


def get_input_files(df: DataFrame) -> set[Path]:
    """Return a DataFrame's input files, asserting that there is at least one."""
    files = {Path(urlparse(uri).path) for uri in df.inputFiles()}
    assert files
    return files


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str | Path, sql: str, ordered: bool = False
):
    """Assert that column names, types and values match the DuckDB query result."""
    expected_schema, expected = run_sql(data_dir, sql)
    assert result_df.dtypes == expected_schema
    actual = [tuple(row) for row in result_df.collect()]
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Assert that rows are equal, allowing a small tolerance for floating-point values only."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
