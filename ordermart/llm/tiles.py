"""Set similarity join within one tile: prune pairs with bitmaps, then verify with sorted arrays."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ordermart.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)


class SortedSets:
    """Sets of 64-bit integers, stored as concatenated sorted arrays."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.sizes = sizes.astype(np.int64)
        self._bounds = counts_to_offsets(sizes)

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> SortedSets:
        column = column.combine_chunks()
        return cls(column.flatten().to_numpy(), column.value_lengths().to_numpy())

    def __getitem__(self, one: int) -> np.ndarray:
        return self.values[self._bounds[one] : self._bounds[one + 1]]

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at index ``one`` with each set in ``others``."""
        query_values = self[one]
        sizes = self.sizes[others]
        if not len(query_values):
            return np.zeros(len(others), np.int64)
        other_values = self.values[concat_ranges(self._bounds[others], sizes)]
        is_shared = (
            query_values.take(query_values.searchsorted(other_values), mode="clip")
            == other_values
        )
        return np.diff(counts_to_offsets(is_shared)[counts_to_offsets(sizes)])

    def signatures(self) -> np.ndarray:
        """Return an XOR bitmap for each set, in which every element flips the bit it hashes to.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
        """
        width = 64 * (int(self.sizes.max()) // 64 + 1)
        bit_indices = parent_indices(self.sizes) * width + self.values % width
        flips = np.bincount(bit_indices, minlength=len(self.sizes) * width)
        return np.packbits(flips & 1).view(np.uint64).reshape(len(self.sizes), -1)

    def deviations(self) -> SortedSets:
        """XOR each set with the majority set, which preserves pairwise symmetric differences."""
        distinct, counts = np.unique(self.values, return_counts=True)
        majority_set = distinct[2 * counts > len(self.sizes)]
        deltas = [
            np.setxor1d(self[i], majority_set, True) for i in range(len(self.sizes))
        ]
        return SortedSets(np.concatenate(deltas), np.array(list(map(len, deltas))))


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's link count and its connected component's minimum ``doc_id``."""
    is_guest, party, block, copies, doc_id = (
        tile[name].to_numpy()
        for name in ("guest", "party", "block", "copies", "doc_id")
    )
    bucket, low_block, high_block = (
        tile[name][0].as_py() for name in ("home", "low_block", "high_block")
    )
    pair_mask = np.triu(
        ~np.outer(is_guest, is_guest)
        & (np.add.outer(block, block) == low_block + high_block),
        1,
    )
    pair_mask &= np.not_equal.outer(party, party)
    # Compare each pair only in the first bucket (``home``) that both sets share.
    buckets = SortedSets.of(tile["homes"])
    set_indices = parent_indices(buckets.sizes)
    earlier_buckets, set_counts = np.unique(
        buckets.values[buckets.values < bucket], return_counts=True
    )
    for shared_bucket in earlier_buckets[set_counts > 1]:
        members = set_indices[buckets.values == shared_bucket]
        pair_mask[np.ix_(members, members)] = False

    link_counts = np.zeros(len(tile), np.int64)
    component_ids = doc_id.copy()
    if pair_mask.any():
        for i, matches in find_similar_sets(
            SortedSets.of(tile["shingles"]), pair_mask, threshold
        ):
            link_counts[i] += copies[matches].sum()
            link_counts[matches] += copies[i]
            ids_to_merge = sorted_distinct(
                np.append(component_ids[matches], component_ids[i])
            )
            if len(ids_to_merge) > 1:
                component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge[0]
    columns = {
        "set_id": tile["set_id"],
        "doc_id": doc_id,
        "joined_to": component_ids,
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def find_similar_sets(
    sets: SortedSets, pair_mask: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield set indices with their ``pair_mask`` candidates that meet the Jaccard ``threshold``."""
    signatures, deltas = sets.signatures(), None
    for i in np.flatnonzero(pair_mask.any(axis=1)).tolist():
        candidates = np.flatnonzero(pair_mask[i])
        min_diff = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
            1, dtype=np.int64
        )
        candidates = candidates[
            _meets_threshold(
                sets.sizes[candidates] + sets.sizes[i], min_diff, threshold
            )
        ]
        if len(candidates):
            # Near-duplicates differ little from the majority, so deltas are cheap to intersect.
            deltas = deltas or sets.deviations()
            size_sums = deltas.sizes[candidates] + deltas.sizes[i]
            exact_diff = size_sums - 2 * deltas.overlaps(i, candidates)
            yield i, candidates[
                _meets_threshold(
                    sets.sizes[candidates] + sets.sizes[i], exact_diff, threshold
                )
            ]


def _meets_threshold(
    size_sums: np.ndarray, diff_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    twice_overlap = size_sums - diff_sizes
    twice_union = size_sums + diff_sizes
    return twice_overlap * threshold.denominator >= twice_union * threshold.numerator
