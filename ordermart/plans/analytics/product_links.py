"""Product relationships: market basket analysis and identity groups from shared IDs and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.model import FACT, PRODUCT
from ordermart.operators.components import connected_components
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.pairs import find_frequent_pairs
from ordermart.sources.scratch import Scratch, materialize
from ordermart.sources.tables import Source, open_tables


def order_product_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs bought together in at least two orders, with their lift.

    All orders are included, regardless of size. A lift of 1 corresponds to independent purchases.
    """
    fact = open_tables(spark, source)[FACT]
    basket_items = fact.selectExpr("order_id AS basket", "product_key AS item")
    with Scratch(spark) as scratch:
        pairs = find_frequent_pairs(basket_items, scratch).selectExpr(
            "item_a AS product_key_a",
            "item_b AS product_key_b",
            "shared AS pair_orders",
            "baskets_a AS orders_a",
            "baskets_b AS orders_b",
            "double(shared) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
        return materialize(pairs)


def product_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group products that are transitively connected by reused IDs or shared names.

    Joining on a raw ID or name can conflate products within a group. Each group is identified by
    its minimum ``product_key``.
    """
    products = open_tables(spark, source)[PRODUCT.table]
    with Scratch(spark) as scratch:
        # Each product contributes one edge, from the minimum key for its ID to the minimum key for
        # its name. This keeps the edge count linear, not quadratic, when many share a name.
        min_key_lookups = [
            Lookup(
                products.groupBy(column).agg(F.min("product_key").alias(alias)),
                [column],
            )
            for column, alias in (
                ("product_id", "first_of_id"),
                ("product_name", "first_of_name"),
            )
        ]
        edges = lookup(products, *min_key_lookups).select(
            "product_key", "first_of_id", "first_of_name"
        )
        edges = scratch.keep(edges)

        components = connected_components(edges.drop("product_key"), scratch)
        group_lookup = Lookup(
            components.toDF("first_of_id", "group_key"), ["first_of_id"], "left"
        )
        members = lookup(edges, group_lookup)
        members = members.withColumn(
            "group_key", F.coalesce("group_key", "first_of_id")
        )
        members = scratch.keep(members)

        group_stats = members.groupBy("group_key").agg(
            F.count("*").alias("group_size"),
            F.count_if(F.col("product_key") == F.col("first_of_id")).alias("id_count"),
            F.count_if(F.col("product_key") == F.col("first_of_name")).alias(
                "name_count"
            ),
        )
        enriched = lookup(members, Lookup(group_stats, ["group_key"]))
        return materialize(enriched.select("product_key", *group_stats.columns))
