"""Test distributed operators against brute-force implementations, including on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators.components import connected_components
from ordermart.operators.frequent import lookup_hot_keys_first
from ordermart.operators.joins import Lookup, lookup, lookup_sparse
from ordermart.operators.keys import assign_surrogate_keys
from ordermart.operators.pairs import generate_pairs_by_block, find_frequent_pairs
from ordermart.operators.reshape import latest_per
from ordermart.operators.sieve import split_possible_matches
from ordermart.operators.statistics import compute_exact_statistics
from tests.comparing import get_physical_plan, collect_rows


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    sizes = Counter(
        partition for (partition,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def forty_tasks(setting):
    setting("spark.sql.shuffle.partitions", 40)
    setting("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 12_000, numPartitions=40).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, no_broadcast, how):
    actual = lookup(skewed, Lookup(names, ["key"], how))
    assert "_salt" in get_physical_plan(actual)
    assert collect_rows(actual) == collect_rows(skewed.join(names, "key", how))


def test_lookup_distributes_hot_and_null_keys(skewed, names, no_broadcast, forty_tasks):
    assert largest_partition_share(skewed.join(names, "key", "left")) > 1 / 3
    for df in (skewed, skewed.coalesce(1), skewed.select("key")):
        assert (
            largest_partition_share(lookup(df, Lookup(names, ["key"], "left"))) < 0.08
        )


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [
        ("1m", "BroadcastHashJoin"),
        ("4k", "ShuffledHashJoin"),
        ("100b", "SortMergeJoin"),
    ],
)
def test_lookup_selects_join_strategy_by_table_size(
    skewed, names, setting, limit, strategy
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    actual = lookup(skewed, Lookup(names, ["key"], "left"))
    assert strategy in get_physical_plan(actual)
    assert collect_rows(actual) == collect_rows(skewed.join(names, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_broadcast_matches_plain_join(spark, skewed, setting, scratch, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    # Each join key appears twice in the lookup table.
    table = scratch.keep(
        spark.range(8_000).selectExpr("id div 2 * 7 AS key", "md5(string(id)) x")
    )
    actual = lookup_hot_keys_first(skewed, Lookup(table, ["key"], how))
    assert "Union" in get_physical_plan(actual)
    assert collect_rows(actual) == collect_rows(skewed.join(table, "key", how))


def test_sparse_lookup_matches_left_joins(spark, skewed, names, no_broadcast):
    notes = spark.range(0, 12_000, 100).selectExpr("id", "-id AS note")
    actual = lookup_sparse(
        skewed, Lookup(names, ["key"], "left"), Lookup(notes, ["id"], "left")
    )
    expected = skewed.join(names, "key", "left").join(notes, "id", "left")
    assert collect_rows(actual, *expected.columns) == collect_rows(expected)
    with pytest.raises(ValueError, match="left join"):
        lookup_sparse(skewed, Lookup(names, ["key"]))


def test_joining_column_parts_preserves_surrogate_keys(names):
    full_df = names.selectExpr("*", "nullif(key % 3, 0) AS rest")
    parts = [full_df.select("key", "name"), full_df.select("key", "rest")]
    actual = assign_surrogate_keys(
        full_df.select("key"), "number", ["key"], parts=parts
    )
    assert collect_rows(actual) == collect_rows(
        assign_surrogate_keys(full_df, "number", ["key"])
    )


def test_surrogate_keys_are_contiguous_and_assigned_in_parallel(skewed, forty_tasks):
    keyed_df = assign_surrogate_keys(skewed, "number", ["key", "id"], after=100)
    assert collect_rows(keyed_df, "number") == [(n,) for n in range(101, 12_101)]
    assert largest_partition_share(keyed_df.filter("number > 0")) < 0.06


def test_surrogate_keys_are_independent_of_input_order_and_partitioning(names, setting):
    expected = collect_rows(assign_surrogate_keys(names, "number", ["name"]))
    setting("spark.sql.shuffle.partitions", 31)
    reordered = names.orderBy(F.desc("key")).repartition(5)
    assert (
        collect_rows(assign_surrogate_keys(reordered, "number", ["name"])) == expected
    )


def test_latest_per_returns_entire_row_including_nulls(spark):
    versions = [
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (1, 4, 9, "older"),
        (2, 1, 1, "only"),
    ]
    df = spark.createDataFrame(versions, "id int, time int, serial int, text string")
    latest = latest_per(df, ["id"], ["time", "serial"], versions=F.count("*"))
    assert collect_rows(latest) == [(1, 5, 2, None, 3), (2, 1, 1, "only", 1)]


def test_connected_components_on_chain_star_and_random_graphs(
    spark, scratch, no_broadcast
):
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1_500, n) for n in range(1_000, 1_400)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(110)]
    edges += [(5_000, 5_000), *edges[:20]]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )

    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert collect_rows(connected_components(edges_df, scratch)) == expected


@pytest.mark.parametrize("large_sizes", [[], [256, 257, 300, 300, 600]])
def test_frequent_pairs_match_brute_force_counts(
    spark, scratch, no_broadcast, large_sizes
):
    rng = Random(3)
    sizes = [1] * 30 + [2, 3, 5] * 40 + [40, 40, *large_sizes]
    baskets = [
        sorted(rng.sample(range(30 if size < 9 else 900), size)) for size in sizes
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]

    rows = [(f"basket {n}", item) for n, items in enumerate(baskets) for item in items]
    # Duplicate rows must not affect the result, even if they alone make a basket large.
    rows += rows[:50] + rows[32:33] * sum(large_sizes)
    lines = scratch.keep(spark.createDataFrame(rows, "basket string, item bigint"))
    assert collect_rows(find_frequent_pairs(lines, scratch)) == sorted(expected)


def test_oversized_baskets_are_counted_without_generating_all_pairs(spark, scratch):
    first = spark.range(200_000).selectExpr("'first' AS basket", "id AS item")
    second = spark.range(199_998, 300_000).selectExpr(
        "'second' AS basket", "id AS item"
    )
    small = spark.range(10).selectExpr("string(id div 2) AS basket", "id AS item")
    actual = find_frequent_pairs(
        scratch.keep(first.union(second).union(small)), scratch
    )
    assert collect_rows(actual) == [
        (item, item + 1, 2, 2, 2, 7) for item in (0, 2, 4, 6, 8, 199_998)
    ]


def test_exact_statistics_match_numpy(spark):
    rng = Random(8)
    columns = {
        "wide": [rng.randrange(-(2**46), 2**46) for _ in range(1_001)],
        "hot": [rng.choice([0, 0, 65_535, 65_536, -1]) for _ in range(998)],
        "close": [10**12 + rng.randrange(3) for _ in range(50)],
        "two": [-5, 2**40],
    }
    rows = defaultdict(dict)
    for name, values in (columns | {"one": [4]}).items():
        for index, value in enumerate(values):
            rows[index][name] = value
    schema = ", ".join(f"{name} bigint" for name in [*columns, "one", "none"])
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}

    stats_df = compute_exact_statistics(
        spark.createDataFrame(list(rows.values()), schema), quantiles
    )
    actual = {row.name: row for row in stats_df.collect()}
    assert "none" not in actual
    assert (actual["one"].middle, actual["one"].std_dev) == (4, None)
    for name, values in columns.items():
        expected = {
            "value_count": len(values),
            "mean_value": np.mean(values),
            "std_dev": np.std(np.array(values) - min(values), ddof=1),
            **{
                label: np.quantile(values, quantile)
                for label, quantile in quantiles.items()
            },
        }
        assert {key: actual[name][key] for key in expected} == pytest.approx(
            expected, rel=1e-13
        )


def test_large_basket_pairs_are_generated_in_parallel(spark, scratch, setting):
    setting("spark.sql.shuffle.partitions", 40)
    basket = scratch.keep(
        spark.range(4_000).selectExpr("'SO-1' AS basket", "id AS item")
    )
    pairs_per_task = dict(
        collect_rows(
            generate_pairs_by_block(basket).groupBy(F.spark_partition_id()).count()
        )
    )
    assert (
        sum(pairs_per_task.values())
        == 4_000 * 3_999 // 2
        > 3 * max(pairs_per_task.values())
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = split_possible_matches(
        spark.range(100_000), spark.range(0, 100_000, 10)
    )
    assert non_matches.filter("id % 10 = 0").isEmpty()
    assert 100_000 - non_matches.count() == candidates.count() < 10_100
