"""Audit the stored star schema for constraint violations, which Parquet does not prevent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.measures import line_count
from ordermart.functions.parsing import folded
from ordermart.model import FACT, FOREIGN_KEYS, NATURAL_KEYS, SCHEMAS, STAR_TABLES
from ordermart.operators.joins import exists_lookup, lookup
from ordermart.operators.reshape import unpivot_entries, union_all
from ordermart.plans.quality.constraints import column_limits, value_constraints
from ordermart.plans.star import Star
from ordermart.sources.scratch import Scratch, materialize
from ordermart.sources.tables import Source, Tables, open_tables

# The names under which the audit reports each foreign key and each rule.
ORPHAN_CHECKS = {
    "customer_key": "Orphan CustomerKey",
    "product_key": "Orphan ProductKey",
    "location_key": "Orphan LocationKey",
    "ship_mode_key": "Orphan ShipModeKey",
    "order_date_key": "Orphan OrderDateKey",
    "ship_date_key": "Orphan ShipDateKey",
}
ORPHAN_FLAGS = {fk.column: f"orphan_{fk.column}" for fk in FOREIGN_KEYS}
BUSINESS_RULES = {
    "Negative or zero Sales": rules.NON_POSITIVE_SALES,
    "Non-positive Quantity": rules.NON_POSITIVE_QUANTITY,
    "Discount out of [0,1] range": rules.DISCOUNT_OUT_OF_RANGE,
    "Ship Date before Order Date": rules.SHIPPED_BEFORE_ORDERED,
}


def validate_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows with no matching dimension row, per foreign key."""
    check_exprs = {
        ORPHAN_CHECKS[fk.column]: [
            F.expr(f"sum(if(link = {index}, count, 0)) AS violations")
        ]
        for index, fk in enumerate(FOREIGN_KEYS)
    }
    orphans = _find_orphan_keys(open_tables(spark, source))
    return orphans.agg(unpivot_entries("check_name", check_exprs)).fillna(0)


def validate_business_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows that violate each business rule. Unknown dates are not violations."""
    lines = Star(spark, source).lines("order_date", "ship_date", how="left")
    check_exprs = {
        name: [rules.count_violations(rule).alias("violations")]
        for name, rule in BUSINESS_RULES.items()
    }
    return lines.agg(unpivot_entries("check_name", check_exprs))


def faulty_fact_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact rows with orphan keys or rule violations, with their ``failed_checks``."""
    star = Star(spark, source)
    checks = {
        ORPHAN_CHECKS[column]: name for column, name in ORPHAN_FLAGS.items()
    } | BUSINESS_RULES
    failed_checks = rules.violated_rule_names(checks, separator="; ").alias(
        "failed_checks"
    )
    with Scratch(spark) as scratch:
        lines = star.lines("order_date", "ship_date", how="left")
        invalid_df = flag_orphans(lines, star.tables, scratch).filter(
            rules.any_of(checks.values())
        )
        return materialize(invalid_df.select(*SCHEMAS[FACT], failed_checks))


def flag_orphans(lines: DataFrame, tables: Tables, scratch: Scratch) -> DataFrame:
    """Add the ``ORPHAN_FLAGS`` columns to fact rows: true for an orphan key, otherwise null.

    The rows are joined only to the orphan keys, which avoids a shuffle as long as there are few.
    """
    orphans = scratch.keep(_find_orphan_keys(tables))
    flag_lookups = []
    for index, fk in enumerate(FOREIGN_KEYS):
        keys = orphans.filter(F.col("link") == index).withColumnRenamed(
            "key", fk.column
        )
        flag_lookups.append(exists_lookup(keys, [fk.column], ORPHAN_FLAGS[fk.column]))
    return lookup(lines, *flag_lookups, keys_from=tables[FACT])


def audit_fact_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored fact rows that a validated load would reject, per value constraint."""
    return value_constraints(open_tables(spark, source)[FACT], "source_row_id")


def audit_warehouse_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and strings over the maximum length in each column of the six tables."""
    tables = open_tables(spark, source)
    return union_all(
        column_limits(tables[name], SCHEMAS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STAR_TABLES
    )


def audit_warehouse_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check that all primary and natural keys would be unique in a case-insensitive database."""
    tables = open_tables(spark, source)
    counts = union_all(
        _count_keys(tables[name], key).selectExpr(
            f"'{name}' AS table_name", f"'{key_kind}' AS key_kind", "*"
        )
        for name, natural_key in NATURAL_KEYS.items()
        for key_kind, key in (
            ("primary", list(SCHEMAS[name])[:1]),
            ("natural", natural_key),
        )
    )
    duplicate_count = F.col("row_count") - F.col("distinct_keys")
    status = F.when(duplicate_count == 0, "PASS").otherwise("FAIL")
    return counts.withColumns({"surplus_rows": duplicate_count, "status": status})


def _find_orphan_keys(tables: Tables) -> DataFrame:
    """Return each orphan ``key`` with its row ``count``; ``link`` indexes ``FOREIGN_KEYS``.

    One scan counts the rows per value of all six keys; only the counts are joined to the dimensions.
    """
    keys = F.posexplode(F.array(*(fk.column for fk in FOREIGN_KEYS))).alias(
        "link", "key"
    )
    key_counts = tables[FACT].select(keys).groupBy("link", "key").count()
    dimension_keys = union_all(
        tables[fk.table].selectExpr(f"{index} AS link", f"{fk.key} AS key")
        for index, fk in enumerate(FOREIGN_KEYS)
    )
    return key_counts.join(dimension_keys, ["link", "key"], "left_anti")


def _count_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    normalized_key = (
        folded(name) if dtypes[name] == "string" else name for name in key
    )
    return df.agg(
        line_count("row_count"),
        F.count_distinct(*normalized_key).alias("distinct_keys"),
    )
