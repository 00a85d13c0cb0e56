"""Column and value constraint checks shared by staging and warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.measures import line_count
from ordermart.model import MAX_LENGTHS
from ordermart.operators.reshape import unpivot_entries


def column_limits(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count nulls and strings over the maximum length for each column, in a single scan."""
    dtypes = dict(df.dtypes)
    check_exprs = {}
    for name in columns:
        has_limit = dtypes[name] == "string" and name in MAX_LENGTHS
        limit, length = (
            (MAX_LENGTHS[name], f"length({name})") if has_limit else ("NULL", "NULL")
        )
        check_exprs[name] = [
            F.expr(f"int({limit}) AS max_allowed"),
            F.expr(f"count(*) - count({name}) AS null_rows"),
            F.expr(f"count_if({length} > {limit}) AS too_long_rows"),
            F.expr(f"max(int({length})) AS longest"),
        ]
    return df.agg(unpivot_entries("column_name", check_exprs))


def value_constraints(df: DataFrame, id_column: str) -> DataFrame:
    """Return each fact constraint's violation count and lowest violating id, in a single scan."""
    check_exprs = {
        name: [
            line_count("checked_rows"),
            rules.count_violations(rule).alias("violations"),
            F.min(F.when(F.expr(rule), F.col(id_column))).alias("first_row_id"),
        ]
        for name, rule in rules.FACT_CONSTRAINTS.items()
    }
    return df.agg(unpivot_entries("constraint_name", check_exprs))
