"""Exact frequent pair mining with a minimum support of two baskets, for baskets of any size.

Small baskets are expanded into pairs directly. Large baskets would produce too many pairs, most
of which occur only once. However, if two items share two baskets, at least one of those is not the
largest basket of either item (the prefix filter of Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", ICDE 2006). Each item in a large basket is therefore pruned from
its largest basket. This empties the largest basket overall and reduces the other large baskets to
their overlap with larger ones. Counts are then corrected for the pruning with one lookup per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import Lookup, exists_lookup, lookup
from ordermart.session import shuffle_partitions
from ordermart.sources.scratch import Scratch

# Maximum basket size to collect into an array. Larger baskets are pruned, then paired in blocks
# of about this size.
_BLOCK_ITEMS = 256


def find_frequent_pairs(basket_items: DataFrame, scratch: Scratch) -> DataFrame:
    """Find item pairs that occur together in at least two baskets.

    ``basket_items`` is a materialized DataFrame of ``basket`` and ``item``; duplicates are allowed.

    Returns ``item_a`` < ``item_b``, the co-occurrence count ``shared``, the per-item basket counts
    ``baskets_a`` and ``baskets_b``, and the total basket count ``all_baskets``.
    """
    small_df, large_df = _split_by_size(basket_items, scratch)
    if large_df.isEmpty():
        counts = _count_pairs(_generate_small_basket_pairs(small_df))
    else:
        counts = _count_pairs_with_large_baskets(
            _generate_small_basket_pairs(small_df), large_df, scratch
        )

    items = small_df.select(F.explode("items").alias("item")).union(
        large_df.select("item")
    )
    pairs, item_counts = scratch.keep_all(
        counts.filter("shared >= 2"),
        items.groupBy("item").agg(F.count("*").alias("baskets")),
    )
    basket_count = (
        small_df.agg(F.count("*")).scalar()
        + large_df.agg(F.count_distinct("basket")).scalar()
    )
    return _join_item_columns(pairs, item_counts).select(
        "item_a",
        "item_b",
        "shared",
        "baskets_a",
        "baskets_b",
        basket_count.alias("all_baskets"),
    )


def _split_by_size(basket_items: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Return small baskets as sorted ``items`` arrays, and large-basket rows with their ``size``."""
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes = scratch.keep(sizes.filter(F.col("size") > _BLOCK_ITEMS))
    with_size = lookup(basket_items, Lookup(large_sizes, ["basket"], "left"))
    items = F.sort_array(F.collect_set("item")).alias("items")
    small_df = (
        with_size.filter("size IS NULL").groupBy("basket").agg(items).drop("basket")
    )
    large_df = with_size.filter("size IS NOT NULL").distinct()
    return scratch.keep_all(small_df, large_df)


def _generate_small_basket_pairs(small_df: DataFrame) -> DataFrame:
    exploded = small_df.select("items", F.posexplode("items").alias("place", "item_a"))
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))


def _count_pairs_with_large_baskets(
    small_pairs: DataFrame, large_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return exact counts for the candidate pairs from small baskets and pruned large baskets."""
    sort_key = F.struct("size", "basket")
    largest = scratch.keep(
        large_df.groupBy("item").agg(F.max(sort_key).alias("largest"))
    )
    pruned = lookup(large_df, Lookup(largest, ["item"])).filter(
        "basket <> largest.basket"
    )
    large_pairs = generate_pairs_by_block(scratch.keep(pruned.select("basket", "item")))
    counts = scratch.keep(_count_pairs(small_pairs.union(large_pairs)))

    # Of the two baskets a pair's items were pruned from, only the smaller can contain both items.
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    probes = _join_item_columns(counts, largest).withColumns(
        {
            "basket": F.when(
                a_is_smaller.isNotNull(), F.least("largest_a", "largest_b")["basket"]
            ),
            "item": F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )
    flagged = lookup(probes, exists_lookup(large_df, ["basket", "item"], "holds_both"))
    return flagged.selectExpr(
        "item_a", "item_b", "shared + int(holds_both IS TRUE) AS shared"
    )


def generate_pairs_by_block(basket_items: DataFrame) -> DataFrame:
    """Generate each basket's item pairs with a self-join partitioned by basket and block."""
    counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / _BLOCK_ITEMS).alias("blocks")
    )
    df = lookup(basket_items, Lookup(counts, ["basket"]))
    explode_blocks = "explode(sequence(0, blocks - 1)) AS block"
    left_df = df.selectExpr("basket", explode_blocks, "item AS item_a")
    right_df = df.selectExpr(
        "basket", "pmod(xxhash64(item), blocks) AS block", "item AS item_b"
    )
    # A few rows can fan out into many pairs. An explicit partition count stops Spark from
    # coalescing small partitions.
    num_partitions = shuffle_partitions(basket_items.sparkSession)
    join_keys = ["basket", "block"]
    left_df, right_df = (
        side.repartition(num_partitions, *join_keys) for side in (left_df, right_df)
    )
    pairs = left_df.join(right_df.hint("merge"), join_keys)
    return pairs.filter("item_a < item_b").select("item_a", "item_b")


def _join_item_columns(pairs: DataFrame, item_df: DataFrame) -> DataFrame:
    """Left join ``item_df`` to both items of each pair, with column suffixes ``_a`` and ``_b``."""
    tables = (
        item_df.toDF(*(f"{name}_{suffix}" for name in item_df.columns))
        for suffix in "ab"
    )
    return lookup(
        pairs, *(Lookup(table, table.columns[:1], "left") for table in tables)
    )
