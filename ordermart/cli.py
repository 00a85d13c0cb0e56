"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart import jobs
from ordermart.errors import OrderMartError
from ordermart.model import CSV_LINES
from ordermart.session import get_session
from ordermart.sources.csv_files import read_csv_lines
from ordermart.sources.tables import Source
from ordermart.sources.workbooks import read_workbook_lines

# argparse settings for each supported job parameter.
_OPTIONS = {
    "target": {
        "help": "the warehouse to write to (default: a new one in the shared folder)"
    },
    "warehouse": {"help": "the loaded warehouse to compare with"},
    "run_id": {"help": "a name under which a stopped load is taken up again"},
    "max_rejected_pct": {
        "type": float,
        "help": "the greatest share of rejected lines, in percent",
    },
    "database": {"help": "the database in Spark's catalog"},
    "url": {"help": "the JDBC address of the database"},
    "connections": {
        "type": int,
        "help": "the most streams that fill one table of the database",
    },
    "stated": {
        "nargs": 2,
        "action": "append",
        "metavar": ("METRIC", "VALUE"),
        "help": "a control total that the sender has stated; repeat the option for each",
    },
    "cutoffs": {
        "nargs": "*",
        "help": "the ascending times at which a new delivery begins",
    },
    "sheet_name": {"help": "the sheet that holds the order lines"},
    "top_n": {"type": int, "help": "the length of the list"},
    "ranks": {"type": int, "help": "the number of ranks per category"},
    "year": {"type": int, "help": "the order year"},
    "years": {"type": int, "nargs": "+", "help": "the order years"},
    "category": {"help": "the product category"},
    "customer_id": {"help": "the customer's id"},
    "every": {
        "help": "keep running and look for new files at this interval, such as '1 minute'"
    },
    "files_per_batch": {"type": int, "help": "the most input files in one batch"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by ``argv`` and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = get_session()
    try:
        source = _open(
            spark, *(options.pop(name) for name in ("source", "files", "sheet"))
        )
        result_df = job(spark, source, **options)
    except OrderMartError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart",
        description="Load order lines into a star schema, check it, report on it.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _open(
    spark: SparkSession, path: str, file_format: str | None, sheet: str | None
) -> Source:
    if file_format == "csv":
        return {CSV_LINES: read_csv_lines(spark, path)}
    if file_format == "xlsx":
        return {CSV_LINES: read_workbook_lines(spark, path, sheet)}
    return path


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "source", help="a warehouse, or a folder of <table>.parquet tables"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **_OPTIONS[parameter.name],
        )
    parser.add_argument(
        "--files", choices=("csv", "xlsx"), help="the source is delivered files"
    )
    parser.add_argument(
        "--sheet", help="the sheet to read from workbooks (default: the first)"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )
