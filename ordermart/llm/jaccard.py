"""Group near-duplicate documents with an exact Jaccard similarity join on word shingle sets.

Sets are compared in tiles. A tile holds bounded blocks of sets from two adjacent size bands, since
sets of very different sizes cannot be similar (length filtering). Within a tile, popcounts of hashed
bitmaps give an upper bound on each overlap, and only pairs that could meet the threshold are
intersected.

Tiling whole bands would be quadratic in corpus size, so they are first bucketed by prefix filtering,
which loses no links: similar sets must share one of their few rarest shingles (their prefix). Each
prefix shingle maps to a bucket (``home``), identified by the smallest set id with that shingle in
its prefix, and tiles are built per bucket. Most sets share no prefix shingle and enter no tile.

Many near duplicates of one text would still skew a band and make its tile count quadratic. However,
sets within half the maximum distance of a common centre are all linked to each other. They form a
clique, whose members only need to be compared with sets outside it.

Shingles are compared as 63-bit hashes, and whole sets by 128-bit fingerprints.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import shingles
from ordermart.llm.columns import nest_rows, unnest_rows
from ordermart.llm.runtime import (
    StepMaterializer,
    repartition_by_keys,
    map_sub_batches,
    make_text_udf,
)
from ordermart.llm.tiles import join_tile
from ordermart.operators.components import connected_components
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.sieve import split_possible_matches
from ordermart.sources.scratch import materialize

# Approximate limits on the sets and shingles per block. A tile contains one or two blocks.
_BLOCK_SETS = 1_024
_BLOCK_SHINGLES = 500_000
# Maximum sets sampled per skewed bucket. Its centre is the shingles found in most of the sample.
_CENTRE_SAMPLE_SIZE = 9
_PROFILE_SCHEMA = (
    "doc_id long, version long, fingerprint binary, size long, sample array<long>"
)
# The version of a document is the hash of its text.
_ROW_KEYS = ["doc_id", "version"]
_BAND_KEYS = ["home", "band"]
_TILE_KEYS = [*_BAND_KEYS, "low_block", "high_block"]
_LINK_SCHEMA = "set_id long, doc_id long, joined_to long, links long"


class _SimilarityJoinConfig:
    def __init__(self, shingle_words: int, threshold: float, block_sets: int):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "A threshold is above 0 and at most 1, and a shingle has words."
            )
        self.shingle_words = shingle_words
        self.block_sets = block_sets
        self.threshold = Fraction(threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = _BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than
    ``shingle_words`` is treated as a single shingle. Two rows are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the row's
    connected component, and ``n_links`` is the number of other rows directly linked to it.

    A null or empty text has no shingles and no links. A row with a null id has no links and a null
    component. Rows with the same id belong to the same component, and duplicate rows are linked to
    each other. Other columns are ignored.
    """
    config = _SimilarityJoinConfig(shingle_words, threshold, block_sets)
    return _compute_groups(docs, config, count_links=True).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = _BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, unchanged.

    Rows with the same id and text are deduplicated. All rows with a null id are kept. Links are not
    counted here, so the members of a large group are not compared once they are connected.
    """
    groups = _compute_groups(
        docs,
        _SimilarityJoinConfig(shingle_words, threshold, block_sets),
        count_links=False,
    )
    rows = nest_rows(docs, "doc_id", F.xxhash64("text").alias("version"))
    key_counts = (
        groups.dropna()
        .groupBy(*_ROW_KEYS, F.expr("doc_id <> component_id AS later"))
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("later OR count > 1"))
    candidates, unmatched = split_possible_matches(
        rows, duplicate_keys.select(*_ROW_KEYS)
    )
    retained = candidates.join(duplicate_keys.filter("later"), _ROW_KEYS, "left_anti")
    # Give rows with a null id a surrogate key so that dropDuplicates keeps all of them.
    keyed = retained.withColumn(
        "apart", F.when(F.isnull("doc_id"), F.monotonically_increasing_id())
    )
    return unnest_rows(
        keyed.dropDuplicates([*_ROW_KEYS, "apart"]).drop("apart").unionByName(unmatched)
    )


def _compute_groups(
    docs: DataFrame, config: _SimilarityJoinConfig, count_links: bool
) -> DataFrame:
    docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    with StepMaterializer(docs.sparkSession) as steps:
        build_profiles = partial(
            shingles.profiles, config.shingle_words, config.threshold
        )
        profiles = steps.keep(map_sub_batches(docs, build_profiles, _PROFILE_SCHEMA))
        sets = steps.keep(_deduplicate_sets(profiles))
        tiled_join = _TiledSimilarityJoin(
            docs, steps.keep(_homes(sets, config.threshold, steps)), config, steps
        )
        matches = (
            tiled_join.all_pairs() if count_links else tiled_join.with_first_blocks()
        )

        link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
        linked_sets = sets.join(link_counts, "set_id", "left").selectExpr(
            "fingerprint",
            "doc_id AS first_copy",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
        linked_sets = Lookup(
            steps.keep(linked_sets.filter("n_links > 0")), ["fingerprint"], "left"
        )
        rows = steps.keep(
            lookup(profiles.drop("sample"), linked_sets).drop("fingerprint")
        )
        edges = rows.select("doc_id", "first_copy").union(
            matches.select("doc_id", "joined_to")
        )
        components = connected_components(edges, steps)
        if (
            not count_links
            and (cross_matches := tiled_join.across(components)) is not None
        ):
            edges = components.union(cross_matches.select("doc_id", "joined_to"))
            components = connected_components(edges, steps)
        groups = _with_component(rows, components).selectExpr(
            *_ROW_KEYS,
            "size AS n_shingles",
            "component_id",
            "nvl2(doc_id, nvl(n_links, 0), 0) AS n_links",
        )
        return materialize(groups if count_links else groups.drop("n_links"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", F.nvl("component_id", "doc_id"))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a ``set_id`` and its lowest-id document's keys."""
    sets = profiles.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint", "size"
    )
    distinct_sets = sets.agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("version", "doc_id").alias("version"),
        F.count("*").alias("copies"),
        F.first("sample").alias("sample"),
    )
    return distinct_sets.withColumn("set_id", F.monotonically_increasing_id())


def _homes(sets: DataFrame, threshold: Fraction, steps: StepMaterializer) -> DataFrame:
    """Return the sets that share a prefix shingle, with their sorted bucket ids in ``homes``.

    Shingles up to the sample hash cutoff sort first, by frequency and hash; the rest follow by hash.
    """
    # Any similar set is missing fewer than this many of the set's shingles.
    prefix_length = F.expr(
        f"size * {(1 - threshold).numerator} div {threshold.denominator} + 1"
    )
    postings = sets.select("set_id", F.explode("sample").alias("shingle"))
    above_cutoff = F.col("shingle") > shingles.sample_hash_cutoff(threshold)
    shared = steps.keep(
        postings.filter(~above_cutoff).groupBy("shingle").count().filter("count > 1")
    )
    uncounted = postings.filter(above_cutoff).withColumn(
        "count", F.lit(shingles.MAX_HASH)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle"))).shingle
    by_set = (
        lookup(postings, Lookup(shared, ["shingle"]))
        .unionByName(uncounted)
        .groupBy("set_id")
    )
    sizes = sets.select("set_id", (prefix_length - F.size("sample")).alias("missing"))
    ranked = by_set.agg(sorted_shingles.alias("ordered")).join(sizes, "set_id")
    # Shingles unique to a set sort before all others and count towards its prefix length.
    remaining_length = F.greatest(F.col("missing") + F.size("ordered"), F.lit(0))
    prefix_postings = steps.keep(
        ranked.select(
            "set_id",
            F.explode(F.slice("ordered", 1, remaining_length)).alias("shingle"),
        )
    )

    buckets = prefix_postings.groupBy("shingle").agg(
        F.min("set_id").alias("home"), F.count("*").alias("n")
    )
    buckets = steps.keep(buckets.filter("n > 1").drop("n"))
    memberships = lookup(prefix_postings, Lookup(buckets, ["shingle"])).groupBy(
        "set_id"
    )
    set_buckets = memberships.agg(F.sort_array(F.collect_set("home")).alias("homes"))
    return set_buckets.join(sets.drop("fingerprint", "sample"), "set_id")


class _TiledSimilarityJoin:
    """Compare bucketed sets in tiles, assigning each set to every band where it could match.

    Comparisons return one row per tile and ``set_id``, with its number of ``links``, its ``doc_id``,
    and the id of the first document it is connected to in that tile (``joined_to``).
    """

    def __init__(
        self,
        docs: DataFrame,
        bucketed_sets: DataFrame,
        config: _SimilarityJoinConfig,
        steps: StepMaterializer,
    ):
        self._docs = docs
        self._homes = bucketed_sets
        self._join = config
        self._steps = steps
        threshold = config.threshold
        # Bands are slightly wider than the maximum size ratio of similar sets, so rounding loses no pair.
        size_band = F.floor(F.log("size") / (0.001 - math.log(threshold)))
        assignments = bucketed_sets.select(
            "set_id", "doc_id", "size", F.explode("homes").alias("home")
        )
        assignments = assignments.withColumn(
            "band", F.explode(F.array(size_band, size_band - 1))
        )
        assignments = assignments.withColumn("guest", F.col("band") < size_band)
        band_stats = assignments.groupBy(*_BAND_KEYS).agg(
            F.when(F.count("*") > 1, self._blocks_for(F.lit(True))).alias("blocks"),
            F.max(F.when(~F.col("guest"), F.col("size"))).alias("host_size"),
        )
        length_filter = (
            F.col("size") * threshold.numerator
            <= F.col("host_size") * threshold.denominator
        )
        self._seats = self._per_band(assignments, band_stats.dropna()).filter(
            length_filter
        )

    def all_pairs(self) -> DataFrame:
        """Count every link once, using member counts within cliques and tile comparisons elsewhere."""
        cliques = self._steps.keep(self._cliques(self._seats.filter("blocks > 1")))
        # A set that is in no clique forms a singleton group with a negative id.
        group_id = F.nvl("clique", F.bitwise_not("set_id"))
        assignments = self._seats.join(
            cliques.select("set_id", "clique"), "set_id", "left"
        )
        multi_block = self._around_largest(
            assignments.filter("blocks > 1").withColumn("party", group_id)
        )
        single_block = _assign_tiles(
            assignments.filter("blocks = 1"), group_id, F.lit(0), F.lit(1)
        )
        return self._compare(multi_block.union(single_block)).union(
            self._links_within(cliques)
        )

    def with_first_blocks(self) -> DataFrame:
        """Compare each block with the first in its band, which connects most near duplicates."""
        block = _hash_to_block("blocks")
        n_paired_blocks = F.when(block == 0, F.col("blocks")).otherwise(1)
        return self._compare(
            _assign_tiles(self._seats, F.col("set_id"), block, n_paired_blocks)
        )

    def across(self, components: DataFrame) -> DataFrame | None:
        """Compare the pairs ``with_first_blocks`` skipped, except those in the same component."""
        skewed = self._seats.filter("blocks > 1")
        if skewed.isEmpty():
            return None
        skewed = _with_component(skewed, components).withColumnRenamed(
            "component_id", "party"
        )
        return self._compare(self._around_largest(skewed))

    def _cliques(self, skewed: DataFrame) -> DataFrame:
        """Return the sets near the centre of their most skewed bucket, with its id as ``clique``.

        Jaccard distance satisfies the triangle inequality, so any centre yields a valid clique.
        Choosing the centre by majority vote only serves to make the clique large.
        """
        largest_bucket = F.max(F.struct("blocks", "home")).home.alias("clique")
        members = (
            skewed.groupBy("set_id")
            .agg(largest_bucket)
            .join(self._homes.drop("homes"), "set_id")
        )
        members = self._steps.keep(members)
        sample_groups = members.groupBy(
            "clique", F.pmod(F.xxhash64("set_id"), F.lit(_CENTRE_SAMPLE_SIZE))
        )
        sampled_sets = sample_groups.agg(
            F.min(F.struct(*_ROW_KEYS)).alias("row")
        ).select("clique", "row.*")
        votes = self._with_shingles(sampled_sets).groupBy("clique")
        votes = votes.agg(F.collect_list("shingles").alias("votes")).selectExpr(
            "clique", "size(votes) AS voters", "explode(flatten(votes)) AS shingle"
        )
        majority_shingles = (
            votes.groupBy(*votes.columns).count().filter("2 * count > voters")
        )
        centres = majority_shingles.groupBy("clique").agg(
            F.collect_list("shingle").alias("centre")
        )
        centres = Lookup(self._steps.keep(centres), ["clique"])

        overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
        total_size = F.col("size") + F.size("centre")
        cutoff = (1 + self._join.threshold) / 2
        is_near_centre = (
            overlap * (cutoff.denominator + cutoff.numerator)
            >= total_size * cutoff.numerator
        )
        with_centres = lookup(self._with_shingles(members), centres, keys_from=members)
        return with_centres.filter(is_near_centre).select(
            "set_id", "doc_id", "copies", "clique"
        )

    def _links_within(self, cliques: DataFrame) -> DataFrame:
        totals = cliques.groupBy("clique").agg(
            F.min("doc_id").alias("joined_to"), F.sum("copies").alias("rows")
        )
        members = lookup(cliques, Lookup(self._steps.keep(totals), ["clique"]))
        return members.selectExpr(
            "set_id", "doc_id", "joined_to", "rows - copies AS links"
        )

    def _around_largest(self, assignments: DataFrame) -> DataFrame:
        """Assign tiles covering all pairs except those within a band's largest group (``party``)."""
        assignments = self._steps.keep(assignments)
        group_sizes = assignments.groupBy(*_BAND_KEYS, "party").count()
        largest = group_sizes.groupBy(*_BAND_KEYS).agg(
            F.max_by("party", "count").alias("largest")
        )
        assignments = self._per_band(assignments, largest)
        outside_largest = F.expr("party <> largest")
        block_counts = assignments.groupBy(*_BAND_KEYS).agg(
            self._blocks_for(outside_largest).alias("open"),
            self._blocks_for(~outside_largest).alias("settled"),
        )
        largest_group_block = F.col("open") + _hash_to_block("settled")
        return _assign_tiles(
            self._per_band(assignments, block_counts.filter("open > 0")),
            F.col("party"),
            F.when(outside_largest, _hash_to_block("open")).otherwise(
                largest_group_block
            ),
            F.col("open") + F.when(outside_largest, F.col("settled")).otherwise(0),
        )

    def _per_band(self, assignments: DataFrame, band_stats: DataFrame) -> DataFrame:
        return lookup(assignments, Lookup(self._steps.keep(band_stats), _BAND_KEYS))

    def _blocks_for(self, condition: Column) -> Column:
        by_shingles = F.sum(F.when(condition, F.col("size"))) / _BLOCK_SHINGLES
        return F.ceil(
            F.greatest(F.count_if(condition) / self._join.block_sets, by_shingles)
        )

    def _with_shingles(self, sets: DataFrame) -> DataFrame:
        texts, _ = split_possible_matches(self._docs, sets.select(*_ROW_KEYS))
        extract_shingles = partial(shingles.shingle_lists, self._join.shingle_words)
        shingles_udf = make_text_udf(
            texts.sparkSession, extract_shingles, "array<long>"
        )
        with_text = texts.join(sets, _ROW_KEYS).dropDuplicates(_ROW_KEYS)
        return with_text.select(*sets.columns, shingles_udf("text").alias("shingles"))

    def _compare(self, assignments: DataFrame) -> DataFrame:
        by_set = assignments.groupBy("set_id").agg(
            F.collect_list("seat").alias("seats")
        )
        rows = (
            self._with_shingles(self._steps.keep(by_set.join(self._homes, "set_id")))
            .select(
                "set_id", "doc_id", "copies", "homes", "shingles", F.inline("seats")
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
            .withColumn("low_block", F.least("block", "other"))
            .withColumn("high_block", F.greatest("block", "other"))
        )
        tiles = repartition_by_keys(rows, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        threshold = self._join.threshold
        return self._steps.keep(
            tiles.applyInArrow(lambda tile: join_tile(tile, threshold), _LINK_SCHEMA)
        )


def _assign_tiles(
    assignments: DataFrame, group_id: Column, block: Column, n_paired_blocks: Column
) -> DataFrame:
    """Assign each row to ``block``, and to a tile with each of the first ``n_paired_blocks`` blocks.

    Sets with the same ``group_id`` are not compared with each other.
    """
    tile_columns = (
        group_id.alias("party"),
        block.alias("block"),
        n_paired_blocks.alias("meets"),
    )
    return assignments.select(
        "set_id", F.struct(*_BAND_KEYS, "guest", *tile_columns).alias("seat")
    )


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(block_count_col))
