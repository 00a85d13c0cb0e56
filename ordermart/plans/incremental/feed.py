"""Validate and deduplicate the order line change feed. Messages may be resent or out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ordermart.functions import rules
from ordermart.model import FEED, SCHEMAS, VERSION_ORDER
from ordermart.operators.reshape import latest_per
from ordermart.sources.scratch import Scratch
from ordermart.sources.upserts import UpsertResult, upsert
from ordermart.sources.warehouse import Draft

# Tables holding the fact rows written by the latest batch and the prior versions of replaced rows.
LAST_MERGE = "last_merged_lines"
LAST_REPLACED = "last_replaced_lines"

IS_INCOMPLETE = rules.any_null(SCHEMAS[FEED])
_REJECTION_RULES = {"missing_value": IS_INCOMPLETE, **rules.OUT_OF_RANGE}


def get_usable_messages(feed: DataFrame) -> DataFrame:
    """Return messages that have no nulls and satisfy the fact table's constraints."""
    return feed.filter(f"NOT {rules.any_of(_REJECTION_RULES.values())}")


def get_unusable_messages(feed: DataFrame) -> DataFrame:
    """Return messages that fail validation, with the violated rules in ``reject_reasons``."""
    rejected = feed.filter(rules.any_of(_REJECTION_RULES.values()))
    return rejected.withColumn(
        "reject_reasons", rules.violated_rule_names(_REJECTION_RULES)
    )


def upsert_latest_versions(
    draft: Draft, table: str, messages: DataFrame, scratch: Scratch
) -> UpsertResult:
    """Upsert each line's latest version into ``table`` so later runs never apply a stale one."""
    deduplicate = partial(latest_per, key=["row_id"], order=VERSION_ORDER)
    return upsert(draft, table, messages, "row_id", deduplicate, scratch)


def get_new_versions(upsert_result: UpsertResult) -> DataFrame:
    """Return the order line versions that became the latest in this upsert."""
    return upsert_result.after.join(
        upsert_result.before, ["row_id", "feed_id"], "left_anti"
    )
