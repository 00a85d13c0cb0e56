"""Full load: atomically overwrite all six star schema tables from an export."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.concurrency import run_concurrently
from ordermart.errors import EmptyStagingError, TooManyRejectsError
from ordermart.model import APPLIED_FEED, CALENDAR, DIMENSIONS, EXPORT, FACT
from ordermart.plans.load.calendar import calendar_between
from ordermart.plans.load.dimensions import (
    build_conflict_tables,
    build_dimension_tables,
)
from ordermart.plans.load.fact import write_fact
from ordermart.plans.load.screening import (
    REJECTS,
    ParsedExport,
    StagingFigures,
    parse_once,
    screen,
    take_stock,
)
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)


def load_star_schema(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_id: str | None = None,
    max_rejected_pct: float | None = None,
) -> DataFrame:
    """Load the staged export into five dimensions and the fact table, and return the loaded lines.

    Lines that cannot be loaded are written to ``rejected_lines`` with their rejection reasons. The
    load fails if they exceed ``max_rejected_pct`` of the export, and a failed load publishes
    nothing. A retry with the same ``run_id`` and the same input reuses the dimensions completed
    by the previous attempt.
    """
    load = FullLoad(Warehouse(spark, target), run_id)
    report = load.run(open_tables(spark, source)[EXPORT], max_rejected_pct)
    return Star(spark, report.release).order_lines()


@dataclass(frozen=True)
class LoadReport:
    """The published tables with their written row counts, and statistics on the staged lines."""

    release: Release
    figures: StagingFigures


class FullLoad:
    """A single warehouse load. Other tables written to its ``draft`` are published with it.

    An empty export is an error, unless ``may_start_empty`` is set and the warehouse has no fact
    table yet, so no data can be lost. ``in_place`` skips the working copy of the lines. Use it only
    for a stored table that cannot change during the load, such as a table in a release.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        *,
        days_of_valid_lines: bool = False,
        may_start_empty: bool = False,
        in_place: bool = False,
    ):
        self.draft = warehouse.draft(run_id)
        self._spark = warehouse.spark
        self._run_id = run_id
        self._days_of_valid_lines = days_of_valid_lines
        self._in_place = in_place
        self._needs_lines = not may_start_empty or FACT in self.draft

    def run(
        self, staged: DataFrame, max_rejected_pct: float | None = None
    ) -> LoadReport:
        """Run the steps not completed by a previous attempt, then publish."""
        with Scratch(self._spark) as scratch:
            return self.run_parsed(self.parse(staged, scratch), max_rejected_pct)

    def parse(
        self,
        staged: DataFrame,
        scratch: Scratch,
        cleanse: Callable[[DataFrame], DataFrame] | None = None,
    ) -> ParsedExport:
        """Parse the staged lines for use by all steps, applying ``cleanse`` if provided."""
        parsed = parse_once(
            staged, scratch, self._days_of_valid_lines, cleanse, self._in_place
        )
        if self._needs_lines and parsed.figures.staged_lines == 0:
            raise EmptyStagingError
        return parsed

    def run_parsed(
        self, parsed: ParsedExport, max_rejected_pct: float | None = None
    ) -> LoadReport:
        """Like ``run``, but takes already parsed lines so the caller can reuse them."""
        if not self._has_dimensions_for(parsed.figures):
            self.load_dimensions(parsed)
        self.load_fact(parsed)
        if max_rejected_pct is not None:
            _check_reject_threshold(self.draft, parsed.figures, max_rejected_pct)
        release = self.draft.publish()
        _reconcile_row_counts(release, parsed.figures)
        return LoadReport(release, parsed.figures)

    def load_dimensions(self, parsed: ParsedExport) -> None:
        """Write the five dimensions, the conflict tables and the duplicate row IDs."""
        stats = parsed.figures
        with Scratch(self._spark) as scratch:
            versions = take_stock(parsed, self.draft, scratch)
            self.draft.write_all(
                build_dimension_tables(versions, DIMENSIONS)
                | build_conflict_tables(versions, DIMENSIONS)
                | {
                    CALENDAR: calendar_between(
                        self._spark, stats.first_day, stats.last_day
                    )
                }
            )
        self.draft.notes["staging"] = asdict(stats)
        if self._run_id is not None:
            self.draft.save(self._run_id)

    def load_fact(self, parsed: ParsedExport) -> None:
        """Write loadable lines as facts with the new dimension keys, and the rest as rejects."""
        self.draft.forget(APPLIED_FEED)
        with Scratch(self._spark) as scratch:
            result = screen(parsed, self.draft, scratch)
            run_concurrently(
                self._spark,
                lambda: write_fact(self.draft, result.fact),
                lambda: self.draft.write(REJECTS, result.rejects),
            )

    def _has_dimensions_for(self, stats: StagingFigures) -> bool:
        """Return whether a previous attempt already loaded the dimensions for the same export."""
        if "staging" not in self.draft.notes:
            return False
        if asdict(stats) != self.draft.notes["staging"]:
            log.warning(
                "the export has changed since run %s stopped; starting over",
                self._run_id,
            )
            return False
        log.info("run %s resumes after its dimensions", self._run_id)
        return True


def _check_reject_threshold(
    draft: Release, stats: StagingFigures, max_pct: float
) -> None:
    (rejected_count,) = draft[REJECTS].selectExpr("coalesce(sum(copies), 0)").first()
    if 100 * rejected_count > max_pct * stats.staged_lines:
        raise TooManyRejectsError(
            f"{rejected_count} of {stats.staged_lines} lines were rejected, which is over {max_pct} %."
            f" They are listed in {draft.folder_of(REJECTS)}."
        )


def _reconcile_row_counts(release: Release, stats: StagingFigures) -> None:
    if stats.non_positive_quantity or stats.discount_out_of_range:
        log.warning(
            "%d valid lines have a quantity below 1, and %d a discount outside 0 to 1",
            stats.non_positive_quantity,
            stats.discount_out_of_range,
        )
    loaded_count = release.rows_written[FACT]
    if loaded_count == stats.valid_lines:
        log.info("each of the %d valid lines gave one fact row", loaded_count)
    else:
        log.warning(
            "%d valid lines gave %d fact rows; the others are exact copies or stand in %s",
            stats.valid_lines,
            loaded_count,
            REJECTS,
        )
