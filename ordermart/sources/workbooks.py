"""Read Excel workbooks (.xlsx) as rows of cells or as CSV lines.

A workbook is a non-splittable zip archive, so each is parsed by a single task; the format limits
a sheet to about a million rows. Header validation and column mapping are left to Spark.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from io import BytesIO
from itertools import islice
from xml.etree.ElementTree import Element, iterparse
from zipfile import ZipFile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.model import SOURCE_HEADERS
from ordermart.session import ship_module_with_tasks
from ordermart.sources.scratch import materialize

ship_module_with_tasks(__name__)

_SHEET_ROWS_SCHEMA = (
    "file_name string, sheet_row bigint, cells array<string>, number_cells array<int>"
)
_ROWS_PER_BATCH = 10_000
_DATE_HEADERS = (SOURCE_HEADERS["order_date"], SOURCE_HEADERS["ship_date"])
# Excel stores dates as days since one of these epochs, depending on the workbook's date system.
_USUAL_EPOCH = date(1899, 12, 30)
_1904_EPOCH = date(1904, 1, 1)
# Built-in number format IDs for dates.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and binary ``content`` of each file matching a path or glob."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file_name", "content")
    )


def read_sheet_rows(
    workbooks_df: DataFrame,
    sheet: str | None = None,
    date_headers: Collection[str] = (),
) -> DataFrame:
    """Parse one sheet per workbook, by default the first, into rows numbered by ``sheet_row``.

    ``cells`` holds the values as strings, empty for blanks, and ``number_cells`` the indices of
    numeric cells. A number is parsed as a date if it has a date format or its column header is in
    ``date_headers``. A workbook without the sheet yields only row 1, with null ``cells``.
    """
    parse_batches = partial(
        _parse_workbook_batches, sheet=sheet, date_headers=date_headers
    )
    return workbooks_df.select("file_name", "content").mapInPandas(
        parse_batches, _SHEET_ROWS_SCHEMA
    )


def read_workbook_lines(
    spark: SparkSession, path: str, sheet: str | None = None
) -> DataFrame:
    """Read one sheet per workbook, by default the first, in the ``export_csv_lines`` schema.

    A workbook without the sheet gets an empty header, so that a load reports it as rejected.
    """
    rows_df = read_sheet_rows(read_workbooks(spark, path), sheet, _DATE_HEADERS)
    quoted_cells = F.expr(
        """transform(cells, cell -> '"' || replace(cell, '"', '""') || '"')"""
    )
    lines_df = rows_df.select("file_name", "sheet_row", F.concat_ws(",", quoted_cells))
    return materialize(lines_df.toDF("file_name", "line_no", "line_text"))


def _parse_workbook_batches(
    batches: Iterable[pd.DataFrame], sheet: str | None, date_headers: Collection[str]
) -> Iterator[pd.DataFrame]:
    rows = (
        (file_name, *row)
        for batch in batches
        for file_name, content in batch.itertuples(index=False)
        for row in _Workbook(content).rows(sheet, date_headers)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pd.DataFrame(chunk)


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = ZipFile(BytesIO(content))
        self._texts = [
            _cell_text(entry) for entry in self._elements("xl/sharedStrings.xml", "si")
        ]
        date1904_flags = {
            props.get("date1904")
            for props in self._elements("xl/workbook.xml", "workbookPr")
        }
        self._epoch = _1904_EPOCH if date1904_flags & {"1", "true"} else _USUAL_EPOCH
        stylesheets = self._elements("xl/styles.xml", "styleSheet")
        self._date_styles = {
            style for stylesheet in stylesheets for style in _date_styles(stylesheet)
        }

    def rows(self, sheet: str | None, date_headers: Collection[str]) -> Iterator[tuple]:
        """Yield each row's number, cells padded to the header width, and numeric cell indices."""
        part = self._sheet_part(sheet)
        header = []
        row_number = 0
        for row in self._elements(part, "row"):
            row_number = int(row.get("r", row_number + 1))
            values = []
            numeric_indices = []
            for cell in row.iterfind("{*}c"):
                values += [""] * (_column_number(cell.get("r", "")) - 1 - len(values))
                is_date_column = (
                    len(values) < len(header) and header[len(values)] in date_headers
                )
                value = self._value(
                    cell, is_date_column or cell.get("s") in self._date_styles
                )
                if isinstance(value, Decimal):
                    numeric_indices.append(len(values))
                    value = f"{value.normalize():f}"
                values.append(value)
            if row_number == 1:
                header = values
            yield row_number, values + [""] * (
                len(header) - len(values)
            ), numeric_indices
        if row_number == 0:
            yield 1, [] if part else None, []

    def _value(self, cell: Element, is_date: bool) -> str | Decimal:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_cell_text, cell.iterfind("{*}is")))
        if not value or cell_type not in ("s", "n"):
            return value.partition("T")[0] if cell_type == "d" else value
        if cell_type == "s":
            return self._texts[int(value)]
        number = Decimal(value)
        if is_date and 0 <= number <= (date.max - self._epoch).days:
            return (self._epoch + timedelta(int(number))).isoformat()
        return number

    def _sheet_part(self, sheet: str | None) -> str | None:
        rels = self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        parts = {
            rel.get("Id"): "xl/" + rel.get("Target").removeprefix("/xl/")
            for rel in rels
        }
        for entry in self._elements("xl/workbook.xml", "sheet"):
            if sheet in (None, entry.get("name")):
                return next(
                    parts[rel_id]
                    for attr, rel_id in entry.items()
                    if attr.endswith("}id")
                )
        return None

    def _elements(self, part: str | None, tag: str) -> Iterator[Element]:
        """Stream the XML elements with the given tag from a part of the archive."""
        if part in self._archive.namelist():
            with self._archive.open(part) as stream:
                for _, element in iterparse(stream):
                    if element.tag.rpartition("}")[2] == tag:
                        yield element
                        element.clear()


def _date_styles(stylesheet: Element) -> list[str]:
    """Return the IDs of cell styles whose format has a day or year token outside its literals."""
    date_format_ids = _DATE_FORMAT_IDS | {
        fmt.get("numFmtId")
        for fmt in stylesheet.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dyDY]", re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", fmt.get("formatCode", ""))
        )
    }
    styles = enumerate(stylesheet.iterfind("{*}cellXfs/{*}xf"))
    return [
        str(index)
        for index, style in styles
        if style.get("numFmtId") in date_format_ids
    ]


def _cell_text(entry: Element) -> str:
    """Concatenate a cell's text runs and decode escaped control characters such as ``_x000D_``."""
    runs = *entry.iterfind("{*}t"), *entry.iterfind("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    """Return a cell's column number: 1 for ``A7``, 27 for ``AA7``, or 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
