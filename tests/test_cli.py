"""Tests for listing and running jobs through the CLI."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.cli import main
from tests.building import HEADER, to_csv_line, make_line


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)
    assert sorted(jobs.__all__) == [
        name for name in dir(jobs) if not name.startswith("_")
    ]


def test_csv_to_report_end_to_end(spark, tmp_path, target, capsys):
    (tmp_path / "orders.csv").write_text(
        f"{HEADER}\n{to_csv_line(make_line(1).values())}\n"
    )
    load_args = [
        "load_star_from_files",
        f"{tmp_path}/*.csv",
        "--files",
        "csv",
        "--target",
        target,
    ]
    assert main(load_args) == 0
    assert main(["report_customer_summary", target, "--customer-id", "C-1"]) == 0
    assert "Odra Venn" in capsys.readouterr().out
    assert (
        main(["validate_stated_totals", target, "--stated", "Total Sales", "200"]) == 0
    )
    assert "FAIL" in capsys.readouterr().out


def test_output_option_writes_parquet(spark, sample, target):
    assert (
        main(["top_cities_by_sales", sample, "--top-n", "25", "--output", target]) == 0
    )
    assert spark.read.parquet(target).count() == 25


def test_invalid_argument_prints_error_and_exits_nonzero(spark, sample, capsys):
    assert main(["year_summary", sample, "--year", "1999"]) == 1
    assert "no year 1999" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    assert main(["sales_by_year", str(tmp_path)]) == 1
    assert "has no table fact_sales" in capsys.readouterr().err
