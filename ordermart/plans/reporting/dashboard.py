"""Build the aggregate table for the KPI dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    profit_margin,
    total_profit,
    total_quantity,
    total_sales,
)
from ordermart.operators.reshape import sum_by, unpivot_entries, union_all
from ordermart.plans.star import Star, get_foreign_key
from ordermart.sources.tables import Source
from ordermart.sources.warehouse import Warehouse

DASHBOARD = "kpi_dashboard"

# Maps each panel, except the total, to the dimension attribute it groups by.
PANELS = {
    "year": "year_number",
    "category": "category",
    "segment": "segment",
    "state": "state",
    "ship_mode": "ship_mode",
}
_PANEL_KEY_COLUMNS = ["panel", "member_name"]


def kpi_dashboard_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``kpi_dashboard`` with the overall KPIs and those of each panel member.

    A fact row with an orphan key is excluded only from the panel for that dimension.
    """
    star = Star(spark, source)
    metrics_df = _count_orders_by_panel(star).join(
        _sum_measures_by_panel(star), _PANEL_KEY_COLUMNS
    )
    return Warehouse(spark, target).replace(
        DASHBOARD, metrics_df.select("*", profit_margin())
    )


def _count_orders_by_panel(star: Star) -> DataFrame:
    """Count distinct orders per panel member.

    Each task shuffles one row per order, holding the small sets of members it saw for that order.
    """
    set_exprs = (
        F.collect_set(F.col(name).cast("string")).alias(name)
        for name in PANELS.values()
    )
    orders = (
        star.lines(*PANELS.values(), how="left").groupBy("order_id").agg(*set_exprs)
    )
    members = {"total": F.lit(["all"])} | {
        panel: F.col(name) for panel, name in PANELS.items()
    }
    panel_exprs = {panel: [names.alias("members")] for panel, names in members.items()}
    unpivoted_df = orders.select(unpivot_entries("panel", panel_exprs))
    exploded_df = unpivoted_df.select(
        "panel", F.explode("members").alias("member_name")
    )
    return exploded_df.groupBy(*_PANEL_KEY_COLUMNS).agg(
        F.count("*").alias("order_count")
    )


def _sum_measures_by_panel(star: Star) -> DataFrame:
    """Sum the measures per panel member.

    The fact table is pre-aggregated by each foreign key in one scan, then joined to the dimensions.
    """
    foreign_keys = {panel: get_foreign_key(name) for panel, name in PANELS.items()}
    key_exprs = {
        panel: [F.col(fk.column).alias("key")] for panel, fk in foreign_keys.items()
    }
    key_exprs["total"] = [F.lit(None).cast("bigint").alias("key")]
    by_key = star.fact.select("*", unpivot_entries("panel", key_exprs)).groupBy(
        "panel", "key"
    )
    members = union_all(
        star.tables[fk.table].selectExpr(
            f"'{panel}' AS panel",
            f"{fk.key} AS key",
            f"string({PANELS[panel]}) AS member_name",
        )
        for panel, fk in foreign_keys.items()
    )
    sums = by_key.agg(total_quantity(), total_sales(), total_profit())
    joined_df = sums.join(members, ["panel", "key"], "left").drop("key")
    member_name = F.expr("if(panel = 'total', 'all', member_name)")
    return sum_by(joined_df.withColumn("member_name", member_name), _PANEL_KEY_COLUMNS)
