"""Incrementally maintain the monthly totals table from the change feed.

Sums are updated with the delta between a line's new and old versions. Distinct order counts are
not additive, since an order stays in a group as long as any of its lines does. Only orders with
changed lines can enter or leave a group, so those are recounted without re-aggregating any month.

The table's metadata stores a checksum of the star schema it was built from. This shows whether the
star schema is unchanged, differs by exactly its last upsert, or requires a full recomputation.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.measures import (
    order_count,
    exact_integer_sum,
    total_profit,
    total_quantity,
    total_sales,
)
from ordermart.model import (
    FACT,
    FEED,
    ORDER_DATE_FK,
    PRODUCT,
    TYPED_LINE_SCHEMA,
    VERSION_ORDER,
)
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.reshape import sum_by, union_all
from ordermart.plans.incremental import feed
from ordermart.plans.incremental.feed import LAST_MERGE, LAST_REPLACED
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch
from ordermart.sources.tables import Source, open_tables
from ordermart.sources.warehouse import Draft, Warehouse, empty_table

log = logging.getLogger(__name__)

MONTHLY_PERFORMANCE = "monthly_performance"
CORRECTIONS = "monthly_performance_corrections"
# Partition column: the order month as a yyyyMM integer.
PERIOD = "period"

_CHECKSUM_KEY = "star_checksum"
_GRAIN = ("sales_year", "sales_month", "category", "sub_category")
_MEASURE_COLUMNS = ("quantity", "sales_amount", "profit")
# All order line columns that the totals depend on.
_LINE_COLUMNS = ("row_id", *_GRAIN, "order_id", *_MEASURE_COLUMNS)


def refresh_sales_performance(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the change feed to ``monthly_performance``, overwriting only the affected months.

    Reads the star schema from the source, falling back to the target. The result equals a full
    recomputation from the current star schema plus all messages received since it last changed.
    """
    warehouse = Warehouse(spark, target)
    tables = open_tables(spark, source)
    star = Star(spark, tables if FACT in tables else warehouse.current())
    checksum = _compute_checksum(star, star.fact)
    if MONTHLY_PERFORMANCE not in warehouse.current():
        with warehouse.update() as draft:
            _build_monthly_totals(draft, star, checksum)

    month_columns = {
        "sales_year": F.year("order_date"),
        "sales_month": F.month("order_date"),
    }
    messages = (
        feed.get_usable_messages(tables[FEED])
        .withColumns(month_columns)
        .select(*_LINE_COLUMNS, *VERSION_ORDER)
    )
    with Scratch(spark) as scratch, warehouse.update() as draft:
        _update_monthly_totals(draft, star, checksum, messages, scratch)
    return draft[MONTHLY_PERFORMANCE].drop(PERIOD)


def refresh_monthly_totals(draft: Draft, star: Star, scratch: Scratch) -> None:
    """Sync the draft's monthly totals with the star schema, overwriting only changed months."""
    checksum = _compute_checksum(star, star.fact)
    if MONTHLY_PERFORMANCE in draft:
        _update_monthly_totals(draft, star, checksum, None, scratch)
    else:
        _build_monthly_totals(draft, star, checksum)


def _build_monthly_totals(draft: Draft, star: Star, checksum: int) -> None:
    totals = _aggregate_totals(_with_grain(star, _fact_lines(star.fact)))
    draft.write(MONTHLY_PERFORMANCE, _repartition_by_month(totals), partition_by=PERIOD)
    draft.amend(MONTHLY_PERFORMANCE, notes={_CHECKSUM_KEY: checksum})


def _update_monthly_totals(
    draft: Draft,
    star: Star,
    checksum: int,
    messages: DataFrame | None,
    scratch: Scratch,
) -> None:
    """Apply star schema changes and messages. Prior messages expire when the star data changes."""
    previous_checksum = draft.tables[MONTHLY_PERFORMANCE].notes.get(_CHECKSUM_KEY)
    empty_df = _empty_lines(star)
    is_feed_only = previous_checksum == checksum and messages is not None
    is_star_only = messages is None and CORRECTIONS not in draft
    previous_corrections, new_corrections = draft.get(CORRECTIONS, empty_df), empty_df
    if not is_feed_only:
        draft.forget(CORRECTIONS)
    if messages is not None:
        new_corrections = feed.get_new_versions(
            feed.upsert_latest_versions(draft, CORRECTIONS, messages, scratch)
        )
    after = _LineSnapshot(star, star.fact, draft.get(CORRECTIONS, empty_df), scratch)
    draft.amend(MONTHLY_PERFORMANCE, notes={_CHECKSUM_KEY: checksum})

    fact_changes = _get_fact_changes_since(previous_checksum, checksum, star)
    if fact_changes is None:
        log.info(
            "the star was reloaded or changed several times, so it is summed again"
        )
        _overwrite_changed_partitions(
            draft, scratch.keep(_aggregate_totals(after.all()))
        )
        return
    merged, replaced = fact_changes
    previous_fact = star.fact.join(merged, "sales_key", "left_anti").unionByName(
        replaced
    )
    before = _LineSnapshot(star, previous_fact, previous_corrections, scratch)
    if is_feed_only:
        added = new_corrections
        removed = before.sharing("row_id", new_corrections)
    elif is_star_only:
        added, removed = (_with_grain(star, _fact_lines(df)) for df in fact_changes)
    else:
        row_ids = union_all(
            df.select("row_id")
            for df in (new_corrections, previous_corrections, _fact_lines(merged))
        )
        added = after.sharing("row_id", row_ids)
        removed = before.sharing("row_id", row_ids)
    _apply_deltas(draft, scratch.keep(_diff_lines(added, removed)), before)


def _compute_checksum(star: Star, fact_rows: DataFrame) -> int:
    """Compute an additive checksum of all inputs to the totals, without shuffling the lines."""
    dated_lines = star.lines("year_number", "month_number", of=_fact_lines(fact_rows))
    line_hash = F.xxhash64(
        "row_id", "order_id", "year_number", "month_number", *_MEASURE_COLUMNS
    )
    hash_sums = dated_lines.groupBy(PRODUCT.key).agg(
        exact_integer_sum(F.shiftright(line_hash, 24)).alias("lines")
    )
    weighted_sum = F.sum(F.col("lines") * F.hash("category", "sub_category"))
    return int(
        star.describe(hash_sums, "category", "sub_category")
        .agg(weighted_sum)
        .first()[0]
        or 0
    )


def _get_fact_changes_since(
    previous_checksum: int | None, checksum: int, star: Star
) -> tuple[DataFrame, DataFrame] | None:
    """Return the fact rows added and removed since ``previous_checksum``, or None if unknown."""
    if previous_checksum == checksum:
        return star.fact.limit(0), star.fact.limit(0)
    if LAST_MERGE not in star.tables or LAST_REPLACED not in star.tables:
        return None
    merged = star.tables[LAST_MERGE]
    replaced = star.tables[LAST_REPLACED]
    merged_checksum, replaced_checksum = run_concurrently(
        merged.sparkSession,
        lambda: _compute_checksum(star, merged),
        lambda: _compute_checksum(star, replaced),
    )
    if previous_checksum + merged_checksum - replaced_checksum != checksum:
        return None
    return merged, replaced.select(*star.fact.columns)


def _apply_deltas(draft: Draft, changes: DataFrame, before: _LineSnapshot) -> None:
    if periods := _collect_periods(changes):
        deltas = _compute_deltas(changes, before.sharing("order_id", changes))
        totals = sum_by(
            draft.read(MONTHLY_PERFORMANCE, periods).drop(PERIOD).unionByName(deltas),
            _GRAIN,
        )
        non_empty_totals = _repartition_by_month(totals.filter("order_count > 0"))
        draft.replace_partitions(MONTHLY_PERFORMANCE, non_empty_totals, periods)


def _overwrite_changed_partitions(draft: Draft, totals: DataFrame) -> None:
    combined = totals.unionByName(draft[MONTHLY_PERFORMANCE].drop(PERIOD))
    periods = _collect_periods(
        combined.groupBy(*totals.columns).count().filter("count = 1")
    )
    changed_totals = _repartition_by_month(totals).filter(F.col(PERIOD).isin(periods))
    draft.replace_partitions(MONTHLY_PERFORMANCE, changed_totals, periods)


def _collect_periods(df: DataFrame) -> list[int]:
    """Collect the distinct months to the driver. The result size is bounded by the calendar."""
    (periods,) = df.agg(F.collect_set(_period_expr())).first()
    log.info("%d months change", len(periods))
    return periods


class _LineSnapshot:
    """Point-in-time view of the input lines: corrections plus the uncorrected fact rows."""

    def __init__(
        self, star: Star, fact: DataFrame, corrections: DataFrame, scratch: Scratch
    ):
        self._star = star
        self._stored = _fact_lines(fact)
        self._corrections = corrections.select(*_LINE_COLUMNS)
        self._scratch = scratch

    def all(self) -> DataFrame:
        return self._uncorrected(self._stored).unionByName(self._corrections)

    def sharing(self, join_key: str, other_df: DataFrame) -> DataFrame:
        """Return the lines that match ``other_df`` on ``join_key``, using a left semi join."""
        distinct_keys = self._scratch.keep(other_df.select(join_key).distinct())
        key_filter = Lookup(distinct_keys, [join_key], "left_semi")
        matched_lines = self._scratch.keep(lookup(self._stored, key_filter))
        return self._uncorrected(matched_lines).unionByName(
            lookup(self._corrections, key_filter)
        )

    def _uncorrected(self, fact_lines: DataFrame) -> DataFrame:
        return _with_grain(self._star, fact_lines).join(
            self._corrections, "row_id", "left_anti"
        )


def _fact_lines(fact: DataFrame) -> DataFrame:
    keys = ORDER_DATE_FK.column, PRODUCT.key
    return fact.selectExpr(
        "source_row_id AS row_id", *keys, "order_id", *_MEASURE_COLUMNS
    )


def _empty_lines(star: Star) -> DataFrame:
    schema = {name: TYPED_LINE_SCHEMA.get(name, "int") for name in _LINE_COLUMNS}
    return empty_table(star.fact.sparkSession, schema)


def _aggregate_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_GRAIN).agg(order_count(), *_sum_exprs())


def _with_grain(star: Star, fact_lines: DataFrame) -> DataFrame:
    lines = star.lines(
        "year_number", "month_number", "category", "sub_category", of=fact_lines
    )
    renames = {"year_number": "sales_year", "month_number": "sales_month"}
    return lines.withColumnsRenamed(renames).select(*_LINE_COLUMNS)


def _diff_lines(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return added lines with ``sign`` 1 and removed lines with -1. Identical lines cancel out."""
    signed = new.selectExpr(*_LINE_COLUMNS, "1L AS sign").union(
        old.selectExpr(*_LINE_COLUMNS, "-1L")
    )
    return sum_by(signed, _LINE_COLUMNS).filter("sign <> 0")


def _compute_deltas(changes: DataFrame, previous_order_lines: DataFrame) -> DataFrame:
    """Compute each changed order's deltas per group, given all of its previous lines."""
    line_deltas = changes.selectExpr(
        *_GRAIN,
        "order_id",
        "sign AS lines",
        *(f"sign * {name} AS {name}" for name in _MEASURE_COLUMNS),
    )
    baseline = previous_order_lines.selectExpr(
        *_GRAIN, "order_id", "1 AS lines", "true AS was_counted"
    )
    order_count_delta = F.expr(
        "bigint(sum(lines) > 0) - bigint(count(was_counted) > 0)"
    )
    order_deltas = (
        line_deltas.unionByName(baseline, allowMissingColumns=True)
        .groupBy(*_GRAIN, "order_id")
        .agg(order_count_delta.alias("order_count"), *_sum_exprs())
    )
    # Measures are null for groups in which none of the order's lines changed.
    return order_deltas.filter("total_quantity IS NOT NULL").drop("order_id")


def _sum_exprs() -> list[Column]:
    return [total_quantity(), total_sales(), total_profit()]


def _period_expr() -> Column:
    return (F.col("sales_year") * 100 + F.col("sales_month")).alias(PERIOD)


def _repartition_by_month(totals: DataFrame) -> DataFrame:
    """Repartition by month. A fixed count stops Spark from writing all small files in one task."""
    num_partitions = totals.sparkSession.sparkContext.defaultParallelism
    return totals.select("*", _period_expr()).repartition(num_partitions, PERIOD)
