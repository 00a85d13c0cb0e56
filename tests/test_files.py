"""Tests for CSV and Excel ingestion. All files are synthetic; some are deliberately malformed."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pytest

from ordermart import jobs
from ordermart.errors import EmptyStagingError, MissingColumnsError, TooManyRejectsError
from ordermart.model import CSV_LINES, EXPORT
from ordermart.plans.staging.frames import to_staging_schema
from ordermart.plans.star import Star
from ordermart.sources.csv_files import read_csv_lines
from ordermart.sources.workbooks import read_workbook_lines
from tests.building import HEADER, make_csv_rows, to_csv_line, make_line
from tests.comparing import collect_rows

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def text_of(row_id: int, **overrides) -> str:
    return to_csv_line(make_line(row_id, **overrides).values())


def write_workbook(
    path: Path, sheets: dict[str, list[list]], properties: str = ""
) -> None:
    """Write an XLSX file, storing text as shared strings of two runs each and omitting null cells."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        shared_strings.append(
            "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:1], value[1:]))
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    with ZipFile(path, "w") as archive:
        sheets_xml, relationships_xml = "", ""
        for n, (name, rows) in enumerate(sheets.items()):
            rows_xml = "".join(render_row(*entry) for entry in enumerate(rows, 1))
            worksheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/{n}.xml", worksheet_xml)
            sheets_xml += f'<sheet name="{name}" sheetId="{n + 1}" r:id="link{n}"/>'
            relationships_xml += (
                f'<Relationship Id="link{n}" Target="worksheets/{n}.xml"/>'
            )
        workbook_xml = f"<workbookPr {properties}/><sheets>{sheets_xml}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}>{workbook_xml}</workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        formats_xml = '<numFmts><numFmt numFmtId="164" formatCode="d/m/yy"/></numFmts>'
        styles_xml = '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs>'
        archive.writestr(
            "xl/styles.xml",
            f"<styleSheet {_MAIN_XMLNS}>{formats_xml}{styles_xml}</styleSheet>",
        )
        shared_strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>"
        )


def test_preserves_line_numbers_across_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 1_000)
    files = {
        "large.csv": [f"Größe {n}\r" if n % 7 else "" for n in range(900)],
        "small.csv": ["a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    actual = collect_rows(read_csv_lines(spark, str(tmp_path)))
    assert [(Path(name).name, line_no, line) for name, line_no, line in actual] == [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    ]


def test_staging_quarantines_malformed_lines_and_is_idempotent(
    spark, source, warehouse
):
    lines = (
        text_of(1, quantity=" x "),
        "",
        text_of(2) + ',"',
        "x" + text_of(3),
        text_of(1),
    )
    input_dir = source(export_csv_lines=make_csv_rows("a.csv", "any header", *lines))
    for _ in range(2):
        jobs.stage_csv_files(spark, input_dir, warehouse.root)
    snapshot = warehouse.current()
    assert snapshot.rows_written == {EXPORT: 2, "malformed_lines": 3}
    assert collect_rows(snapshot[EXPORT], "line_no", "row_id", "quantity") == [
        (2, 1, " x "),
        (6, 1, "2"),
    ]
    assert collect_rows(
        snapshot["malformed_lines"], "file_name", "line_no", "problem"
    ) == [
        ("a.csv", 3, "wrong_field_count"),
        ("a.csv", 4, "broken_quoting"),
        ("a.csv", 5, "bad_row_id"),
    ]
    assert collect_rows(
        jobs.load_star_schema(spark, warehouse.root), "source_row_id"
    ) == [(1,)]


def test_file_loader_reports_rejected_files_and_rows(spark, source, warehouse, caplog):
    good = make_csv_rows(
        "good.csv", HEADER, text_of(1), text_of(2, order_id="SO-2", profit="n/a")
    )
    bad = make_csv_rows("bad.csv", HEADER.replace("City", "Town"), text_of(3))
    totals_df = jobs.load_star_from_files(
        spark, source(export_csv_lines=good + bad), warehouse.root
    )
    assert collect_rows(totals_df) == [(1, 1, 1, 1, 100, 10, 2, 0.2, 1, 4)]
    assert "bad.csv lacks City" in caplog.text
    assert collect_rows(
        warehouse.current()["rejected_lines"], "row_id", "order_id"
    ) == [(2, "SO-2")]

    with pytest.raises(EmptyStagingError):
        jobs.load_star_from_files(spark, source(export_csv_lines=bad), warehouse.root)
    with pytest.raises(TooManyRejectsError):
        jobs.load_star_from_files(
            spark, source(export_csv_lines=good), warehouse.root, 10
        )
    assert warehouse.current().number == 1


def test_workbooks_load_like_csv_files(spark, tmp_path, warehouse):
    def make_sheet(row_id: int, order_date_serial: float) -> list[list]:
        overrides = {
            "order_date": order_date_serial,
            "sales_amount": 261.95999999999998,
            "profit": 5e-05,
        }
        complete_row = make_line(
            row_id, product_name='Cable, 6" <flat>', quantity=2, **overrides
        )
        row_with_nulls = make_line(-row_id, city=None, profit=None)
        return [
            HEADER.split(","),
            list(complete_row.values()),
            list(row_with_nulls.values()),
        ]

    write_workbook(
        tmp_path / "a.xlsx", {"Notes": [["Hello"]], "Orders": make_sheet(1, 42430.75)}
    )
    write_workbook(
        tmp_path / "b.xlsx", {"Orders": make_sheet(2, 40968)}, 'date1904="1"'
    )
    write_workbook(tmp_path / "c.xlsx", {"Returns": make_sheet(3, 42430)})
    lines_df = read_workbook_lines(spark, f"{tmp_path}/*.xlsx", "Orders")

    totals_df = jobs.load_star_from_files(spark, {CSV_LINES: lines_df}, warehouse.root)
    assert collect_rows(totals_df, "files_accepted", "files_refused") == [(2, 1)]
    loaded_df = Star(spark, warehouse.root).order_lines()
    expected = (
        date(2016, 3, 1),
        'Cable, 6" <flat>',
        Decimal("261.96"),
        Decimal("0.0001"),
    )
    assert (
        collect_rows(loaded_df, "order_date", "product_name", "sales_amount", "profit")
        == [expected] * 2
    )
    assert collect_rows(
        warehouse.current()["rejected_lines"], "row_id", "city", "state"
    ) == [
        (-2, None, "Eastmark"),
        (-1, None, "Eastmark"),
    ]


def test_stages_workbooks_by_header_name_and_cell_type(
    spark, tmp_path, warehouse, caplog
):
    headers = HEADER.split(",")
    date_value = date(2016, 3, 1)
    overrides = {
        "order_date": date_value,
        "ship_date": 42433,
        "city": date_value,
        "state": " a_x000D_",
    }
    rows = [
        headers,
        make_line(1, **overrides, profit=None).values(),
        [None] * 21,
        make_line("2").values(),
    ]
    reordered = [["Remark", *reversed(list(row))] for row in rows]
    write_workbook(tmp_path / "a.xlsx", {"Cover": [["Hello"]], "Orders": reordered})
    write_workbook(
        tmp_path / "b.xlsx", {"Orders": [headers[:-1], list(make_line(3).values())]}
    )
    write_workbook(tmp_path / "c.xlsx", {"Returns": reordered})

    staged_df = jobs.stage_workbooks(spark, f"{tmp_path}/*.xlsx", warehouse.root)
    expected = make_line(
        1, ship_date="42433", city="2016-03-01", state=" a\r", profit=None
    )
    assert collect_rows(staged_df.drop("file_name")) == [
        (2, *expected.values()),
        (4, *make_line(None).values()),
    ]
    file_statuses = collect_rows(
        warehouse.current()["delivered_files"], "file_name", "accepted", "has_sheet"
    )
    assert [status[1:] for status in file_statuses] == [
        (True, True),
        (False, True),
        (False, False),
    ]
    assert "b.xlsx lacks Profit" in caplog.text


def test_reads_first_sheet_by_default(spark, tmp_path):
    write_workbook(
        tmp_path / "a.xlsx", {"Notes": [["Hello", None, 1]], "Orders": [["Row ID"]]}
    )
    lines_df = read_workbook_lines(spark, str(tmp_path))
    assert collect_rows(lines_df, "line_no", "line_text") == [(1, '"Hello","","1"')]


def test_staging_converts_typed_columns_to_parseable_strings(spark):
    typed_values = {
        "order_date": datetime(2016, 3, 1, 9),
        "ship_date": date(2016, 3, 4),
        "quantity": 2.0,
    }
    typed_values |= {
        "row_id": "7",
        "sales_amount": 1e7,
        "discount": Decimal("0.2"),
        "profit": 5e-05,
    }
    source_df = spark.createDataFrame(
        [(*(make_line(0) | typed_values).values(), 1)], [*HEADER.split(","), "X"]
    )
    expected = make_line(7, sales_amount="10000000", discount="0.2000", profit="0.0001")
    assert to_staging_schema(source_df).first().asDict() == expected
    with pytest.raises(MissingColumnsError, match="lacks the columns City, Sales"):
        to_staging_schema(source_df.drop("Sales", "City"))


def test_rejects_export_with_missing_column(spark, awkward, tmp_path):
    export_df = spark.read.parquet(f"{awkward}/{EXPORT}.parquet")
    export_df.drop("segment").write.parquet(f"{tmp_path}/{EXPORT}.parquet")
    with pytest.raises(MissingColumnsError, match="segment"):
        jobs.load_star_schema(spark, str(tmp_path))
