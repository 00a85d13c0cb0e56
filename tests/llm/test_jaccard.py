"""Test that the tiled similarity join exactly matches a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermart.llm import jaccard
from ordermart.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from ordermart.llm.queries import near_duplicates
from ordermart.llm.tiles import SortedSets, join_tile
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents,
    apply_edits,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
    normalize_rows,
)


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = corpora.split_on_whitespace(corpora.lower(text))
        return set(
            map(" ".join, corpora.windows(words, min(shingle_size, len(words) or 1)))
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None], 2
    ):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged_group = groups[rows[a][0]] | groups[rows[b][0]]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (doc_id, len(shingle_sets[i]), min(groups[doc_id]), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_similar_texts() -> list[str]:
    rng = random.Random(2)
    base = make_text(203, "base")
    boilerplate = make_text(80, "boilerplate")
    texts = ["One two", "one\tTWO", "one two three", "É", "é", *[base] * 3]
    texts += [apply_edits(base, seed % 7, seed) for seed in range(60)]
    texts += [" ".join(base.split()[:n_words]) for n_words in range(1, 203, 2)]
    texts += [f"{boilerplate} {make_text(seed, seed)}" for seed in range(40)]
    return texts + [
        " ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(60)
    ]


@pytest.mark.parametrize(
    "length, percent, block_sets",
    [(4, 85, 512), (5, 80, 8), (2, 40, 32), (4, 100, 512)],
)
def test_groups_match_brute_force(spark, length, percent, block_sets):
    rows = [
        *enumerate(make_similar_texts()),
        *make_edge_case_rows(),
        (None, make_text(203, "base")),
    ]
    rows.append((900, apply_edits(make_text(30_000, "long"), 300, "copy")))
    result_df = find_near_duplicate_groups(
        make_documents(spark, rows), length, percent / 100, block_sets
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_clusters(rows, length, percent)
    )


def test_counts_near_identical_documents_without_pairwise_comparison(
    spark, monkeypatch, no_broadcast
):
    tile_row_count = spark.sparkContext.accumulator(0)

    def join_tile_spy(tile, threshold):
        tile_row_count.add(len(tile))
        return join_tile(tile, threshold)

    monkeypatch.setattr(jaccard, "join_tile", join_tile_spy)
    base = make_text(200, "base")
    texts = [apply_edits(base, 1, seed) for seed in [*range(400), 0, 0]]
    rows = list(
        enumerate(
            [*texts, apply_edits(base, 3, "further"), apply_edits(base, 4, "furthest")]
        )
    )
    result_df = find_near_duplicate_groups(
        make_documents(spark, rows), 4, 0.85, block_sets=8
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_clusters(rows, 4, 85)
    )
    # Cross-joining all 50 blocks would replicate each set to 50 tiles for each of its buckets.
    assert 0 < tile_row_count.value < 10 * len(rows)


@given(st.lists(st.sets(st.integers(0, 300), min_size=1), min_size=2, max_size=6))
def test_signatures_lower_bound_and_deviations_preserve_symmetric_difference(raw_sets):
    sorted_sets = SortedSets(
        np.concatenate(list(map(sorted, raw_sets))), np.array(list(map(len, raw_sets)))
    )
    signatures = sorted_sets.signatures()
    deviations = sorted_sets.deviations()
    assert np.bitwise_count(signatures[0] ^ signatures[1]).sum() <= len(
        raw_sets[0] ^ raw_sets[1]
    )
    assert set(deviations[0]) ^ set(deviations[1]) == raw_sets[0] ^ raw_sets[1]
    overlaps = sorted_sets.overlaps(0, np.arange(len(raw_sets)))
    assert overlaps.tolist() == [len(raw_sets[0] & other) for other in raw_sets]


def test_keeps_one_row_per_duplicate_group(spark, no_broadcast):
    text = make_text(300, "original")
    docs_df = make_documents(
        spark,
        [(3, text), (2, text), (1, apply_edits(text, 1, 0)), *make_edge_case_rows()],
    )
    expected_df = make_documents(
        spark, {(1, apply_edits(text, 1, 0)), *make_edge_case_rows()}
    )
    assert normalize_rows(drop_near_duplicates(docs_df).collect()) == normalize_rows(
        expected_df.collect()
    )


def test_skipping_connected_pairs_preserves_group_membership(spark):
    rows = list(enumerate(make_similar_texts()))
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows), block_sets=3
    ).collect()
    assert {row.doc_id for row in deduplicated} == {
        group_id for _, _, group_id, _ in brute_force_clusters(rows, 5, 80)
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, sample):
    expected = brute_force_clusters(
        read_stored_rows(sample, "documents", "doc_id", "text"), 4, 85
    )
    assert normalize_rows(near_duplicates(spark, sample).collect()) == normalize_rows(
        expected
    )
