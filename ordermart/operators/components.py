"""Connected components by alternating large-star and small-star passes.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each pair of
passes roughly halves the length of a path, and no pass increases the edge count.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.operators.joins import Lookup, lookup
from ordermart.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node with the minimum node in its connected component.

    ``edges`` must have two columns of the same type. Returns ``node`` and ``component``, with no
    row for the minimum node of each component.
    """
    endpoints = F.greatest(*edges.columns).alias("child"), F.least(
        *edges.columns
    ).alias("parent")
    links = scratch.keep(edges.select(*endpoints).filter("child <> parent").distinct())
    passes = cycle([_large_star, _small_star])
    stable_passes = 0
    while stable_passes < 2:
        changes = Observation()
        relinked = (
            next(passes)(links)
            .groupBy("child", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        relinked = relinked.observe(changes, F.count_if("moved").alias("moved"))
        links = scratch.keep(relinked.drop("moved"))
        stable_passes = 0 if changes.get["moved"] else stable_passes + 1
    return links.toDF("node", "component")


def _min_parent(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _min_parent(links).withColumnRenamed("child", "parent")
    return lookup(links, Lookup(grandparents, ["parent"], "left")).selectExpr(
        "child", "coalesce(least, parent) AS parent", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and reattach its other parents to that parent."""
    return lookup(links, Lookup(_min_parent(links), ["child"])).selectExpr(
        "if(parent = least, child, parent) AS child",
        "least AS parent",
        "parent <> least AS moved",
    )
