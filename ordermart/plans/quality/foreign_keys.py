"""Enforce the fact table's referential integrity on write, since Parquet does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.errors import IntegrityError
from ordermart.model import CALENDAR, FACT, FOREIGN_KEYS, NATURAL_KEYS, Link
from ordermart.operators.reshape import unpivot_entries, union_all
from ordermart.sources.tables import Tables
from ordermart.sources.warehouse import Release

# Metadata entry that caches the fact table's maximum keys to avoid another scan.
MAX_KEYS = "greatest_keys"


def max_key_exprs() -> list[Column]:
    """Build expressions for the maximum of each key in the fact table.

    New surrogate keys start above these, so an orphaned row never matches a new dimension member.
    """
    keys = "sales_key", *(fk.column for fk in FOREIGN_KEYS)
    return [F.coalesce(F.max(key), F.lit(0)).alias(key) for key in keys]


def get_max_keys(release: Release, fact_df: DataFrame) -> dict[str, int]:
    """Return the maximum keys cached in the release metadata, or compute them from ``fact_df``."""
    cached_keys = FACT in release and release.tables[FACT].notes.get(MAX_KEYS)
    return cached_keys or fact_df.agg(*max_key_exprs()).first().asDict()


def require_same_members(fact_df: DataFrame, before: Tables, after: Tables) -> None:
    """Raise ``IntegrityError`` if a foreign key would be orphaned or reference a different member.

    Only dimensions in both ``before`` and ``after`` are compared. Adding a missing calendar date is
    allowed, since the key itself identifies the date.
    """
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.table in before and fk.table in after
    ]
    if not foreign_keys:
        return

    def find_changed_keys(fk: Link) -> DataFrame:
        key_columns = F.col(fk.key).alias("key"), *NATURAL_KEYS[fk.table]
        old_df, new_df = (
            tables[fk.table].select(*key_columns) for tables in (before, after)
        )
        changed_df = old_df.subtract(new_df)
        if fk.table != CALENDAR:
            changed_df = changed_df.union(new_df.subtract(old_df))
        return changed_df.select(F.lit(fk.column).alias("link"), "key")

    keys = unpivot_entries(
        "link", {fk.column: [F.col(fk.column).alias("key")] for fk in foreign_keys}
    )
    key_counts = fact_df.select(keys).groupBy("link", "key").count()
    affected_df = key_counts.join(
        union_all(map(find_changed_keys, foreign_keys)), ["link", "key"], "left_semi"
    )
    if counts := sorted(affected_df.groupBy("link").sum("count").collect()):
        details = ", ".join(f"{row_count} by {column}" for column, row_count in counts)
        raise IntegrityError(
            f"Fact lines would no longer refer to the same members: {details}."
        )
