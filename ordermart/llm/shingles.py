"""Convert texts to sorted sets of hashed word shingles."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ordermart.llm.arrays import counts_to_offsets, sorted_distinct
from ordermart.llm.words import NON_WHITESPACE_PATTERN, WordBatch, rolling_hashes

MAX_HASH = (1 << 63) - 1


def sample_hash_cutoff(threshold: Fraction) -> int:
    """Return the largest shingle hash sampled for frequency counting.

    The cutoff samples about twice as many shingles as a set needs for its prefix. The join is exact
    under any fixed shingle order; the counts only make the prefix filter more selective.
    """
    return int(min(2 * (1 - threshold), 1) * MAX_HASH)


def _shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = WordBatch(texts, NON_WHITESPACE_PATTERN)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            doc_shingles = shingles[start : end - shingle_words + 1]
        else:
            doc_shingles = rolling_hashes(hashes[start:end], max(end - start, 1))
        shingle_sets.append(sorted_distinct(doc_shingles & MAX_HASH))
    return shingle_sets


def _to_list_array(shingle_sets: list[np.ndarray]) -> pa.ListArray:
    offsets = counts_to_offsets(
        np.array(list(map(len, shingle_sets)), np.int64)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *shingle_sets])
    )


def shingle_lists(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    return _to_list_array(_shingle_sets(shingle_words, texts))


def profiles(
    shingle_words: int, threshold: Fraction, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the ``fingerprint``, ``size`` and ``sample`` of each document's shingle set.

    The sample contains the shingles up to the hash cutoff, extended to the prefix length if needed.
    """
    hash_cutoff = sample_hash_cutoff(threshold)
    max_distance = 1 - threshold

    def sample_shingles(doc_shingles: np.ndarray) -> np.ndarray:
        prefix_length = (
            len(doc_shingles) * max_distance.numerator // max_distance.denominator + 1
        )
        return doc_shingles[
            : max(doc_shingles.searchsorted(hash_cutoff, "right"), prefix_length)
        ]

    shingle_sets = _shingle_sets(shingle_words, docs["text"])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "version": docs["version"],
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "sample": _to_list_array(list(map(sample_shingles, shingle_sets))),
        }
    )
