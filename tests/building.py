"""Build test rows and write them as input tables. All names and amounts are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermart.model import (
    DIMENSIONS,
    FRACTION_TYPE,
    MONEY_TYPE,
    SCHEMAS,
    SOURCE_HEADERS,
    Dimension,
)

HEADER = ",".join(SOURCE_HEADERS.values())

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(12, 4),
    FRACTION_TYPE: pa.decimal128(5, 4),
}


def make_line(row_id: int | None, **changes) -> dict:
    """Build a valid staged order line, with ``changes`` overriding the defaults."""
    return {
        "row_id": row_id,
        "order_id": "SO-1",
        "order_date": "2016-03-01",
        "ship_date": "2016-03-04",
        "ship_mode": "Ground",
        "customer_id": "C-1",
        "customer_name": "Odra Venn",
        "segment": "Household",
        "country": "Norland",
        "city": "Elmby",
        "state": "Eastmark",
        "postal_code": "01234",
        "sales_region": "Coast",
        "product_id": "P-1",
        "category": "Technology",
        "sub_category": "Cables",
        "product_name": "Flat Cable",
        "sales_amount": "100",
        "quantity": "2",
        "discount": "0.2",
        "profit": "10",
    } | changes


def make_message(feed_id: int, row_id: int | None, **changes) -> dict:
    """Build a valid feed message whose ``changed_at`` increases with ``feed_id``."""
    typed_fields = {
        "feed_id": feed_id,
        "changed_at": datetime(2017, 1, 1) + timedelta(minutes=feed_id),
        "order_date": date(2016, 3, 1),
        "ship_date": date(2016, 3, 4),
        "quantity": 2,
    }
    return make_line(row_id) | typed_fields | changes


def make_fact_row(sales_key: int, **changes) -> dict:
    """Build the fact row for ``make_line(sales_key)``, with surrogate key 1 in every dimension."""
    return {
        "sales_key": sales_key,
        "source_row_id": sales_key,
        "order_id": "SO-1",
        "order_date_key": 20160301,
        "ship_date_key": 20160304,
        **{dimension.key: 1 for dimension in DIMENSIONS},
        "quantity": 2,
        "sales_amount": "100",
        "discount": "0.2",
        "profit": "10",
    } | changes


def make_member(dimension: Dimension, key: int, **changes) -> dict:
    """Build the dimension member that ``make_line`` references, with the given surrogate key."""
    return {
        dimension.key: key,
        **{name: make_line(0)[name] for name in dimension.attributes},
    } | changes


def make_calendar_day(day: date, **changes) -> dict:
    return {
        "date_key": day.year * 10_000 + day.month * 100 + day.day,
        "full_date": day,
        "day_number": day.day,
        "day_name": f"{day:%A}",
        "month_number": day.month,
        "month_name": f"{day:%B}",
        "quarter_number": (day.month + 2) // 3,
        "year_number": day.year,
        "week_number": day.isocalendar().week,
        "is_weekend": int(day.weekday() >= 5),
    } | changes


def make_calendar(
    start: date = date(2013, 1, 1), end: date = date(2017, 1, 5)
) -> list[dict]:
    return [
        make_calendar_day(start + timedelta(n)) for n in range((end - start).days + 1)
    ]


def make_star(
    fact_rows: Iterable[dict], **tables: Iterable[dict]
) -> dict[str, Iterable[dict]]:
    """Build a star schema for the fact rows, with one member per dimension unless overridden."""
    dimensions = {
        dimension.table: [make_member(dimension, 1)] for dimension in DIMENSIONS
    }
    return {
        "fact_sales": fact_rows,
        "dim_date": make_calendar(),
        **dimensions,
        **tables,
    }


def to_csv_line(values: Iterable[object]) -> str:
    """Serialize values as a single CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_csv_rows(file_name: str, *lines: str, first_line: int = 1) -> list[dict]:
    """Build the ``export_csv_lines`` rows for a file with the given lines."""
    numbered_lines = enumerate(lines, first_line)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def append_file(data_dir: str | Path, table: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    rows, path = list(rows), Path(data_dir) / f"{table}.parquet"
    columns = {
        name: pa.array(
            [_coerce_value(row[name], dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in SCHEMAS[table].items()
    }
    path.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(path.iterdir())):03d}.parquet"
    temp_path = path / "_unfinished"
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(path / name)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table in the model, leaving it empty if no rows are given."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        append_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def _coerce_value(value: object, dtype: str) -> object:
    return (
        Decimal(str(value))
        if dtype.startswith("decimal") and value is not None
        else value
    )
