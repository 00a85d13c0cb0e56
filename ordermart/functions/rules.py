"""Business rules for order lines. Each rule is a SQL predicate that is true on violation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_POSITIVE_QUANTITY = "quantity <= 0"
DISCOUNT_OUT_OF_RANGE = "(discount < 0 OR discount > 1)"
NEGATIVE_SALES = "sales_amount < 0"
NON_POSITIVE_SALES = "sales_amount <= 0"
SHIPPED_BEFORE_ORDERED = "ship_date < order_date"

# Rows that violate these constraints are rejected from the fact table. Rows with zero sales or a
# ship date before the order date are still loaded, and are only flagged by the audits.
FACT_CONSTRAINTS = {
    "quantity": NON_POSITIVE_QUANTITY,
    "discount": DISCOUNT_OUT_OF_RANGE,
    "sales_amount": NEGATIVE_SALES,
}
# The same constraints, keyed by reject reason.
OUT_OF_RANGE = {f"{name}_out_of_range": rule for name, rule in FACT_CONSTRAINTS.items()}


def any_of(rules: Iterable[str]) -> str:
    """Build a rule that is violated when any of ``rules`` is violated."""
    return "(" + " OR ".join(rules) + ")"


def any_null(columns: Iterable[str]) -> str:
    """Build a rule that is violated when any of the columns is null."""
    return any_of(f"{name} IS NULL" for name in columns)


def count_violations(rule: str) -> Column:
    """Count the rows that violate a rule."""
    return F.count_if(F.expr(rule))


def violated_rule_names(rules: Mapping[str, str], separator: str = ",") -> Column:
    """Return the names of a row's violated rules as a delimited string, empty if there are none."""
    return F.concat_ws(
        separator, *(F.when(F.expr(rule), name) for name, rule in rules.items())
    )
