"""Tests that packing preserves every token exactly once and reports valid lower bounds."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm.bins import best_fit_decreasing, bin_count_lower_bound
from ordermart.llm.packing import assemble_sequences, pack_documents, pack_pieces
from ordermart.llm.queries import packed_pieces
from ordermart.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    read_stored_rows,
    normalize_rows,
)

TEXT_FRAGMENTS = [
    *"  \n\t'.,!_9é世𝒜\u00a0\u2003\u3000\x85\x1c",
    "'s",
    "ll",
    "The",
    "<|endoftext|>",
]


@cache
def plain_and_fast() -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_str(read_tokenizer()), Encoder(read_tokenizer())


def expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        ids = [*plain_and_fast()[0].encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(np.array(chunk, "<u4"))
            results.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), checksum, chunk)
            )
    return results


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def min_bin_count(sizes: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_sizes: tuple[int, ...]) -> int:
        bins, free = 0, 0
        for size in ordered_sizes:
            bins, free = (
                (bins, free - size) if size <= free else (bins + 1, capacity - size)
            )
        return bins

    return min(map(count_next_fit_bins, permutations(sizes)))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer, encoder = plain_and_fast()
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]
    ] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    config = json.loads(read_tokenizer())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config)).encode(pa.array(["one, two."]))
    assert (
        ids.tolist() == Tokenizer.from_str(json.dumps(config)).encode("one, two.").ids
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_best_fit_respects_capacity_and_lower_bound_is_valid(sizes):
    bins = best_fit_decreasing(np.array(sizes), 30)
    assert np.bincount(bins, sizes).max() <= 30
    assert (
        sum(sizes) / 30
        <= bin_count_lower_bound(np.array(sizes), 30)
        <= min_bin_count(sizes, 30)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.array([35] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 3 + [31] * 4), 100) == 5


def test_best_fit_selects_tightest_bin():
    assert best_fit_decreasing(np.array([14, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


def test_exchanges_reduce_sequence_count_and_keep_bounds_valid(spark):
    lengths = np.random.default_rng(0).integers(15, 50, 1_500)
    chunks_df = spark.createDataFrame(pd.DataFrame({"length": lengths}))
    sequence_counts = []
    for exchanges in (0, 2):
        packed_rows = pack_pieces(
            chunks_df, 100, partition_pieces=100, exchanges=exchanges
        ).collect()
        assert sorted(row.length for row in packed_rows) == sorted(lengths)
        sequence_counts.append(count_gapless_sequences(packed_rows, 100))
        packing_stats = {row[-3:] for row in packed_rows}
        assert sum(count for _, count, _ in packing_stats) == sequence_counts[-1]
        assert all(lower_bound <= count for _, count, lower_bound in packing_stats)
    assert sequence_counts[1] < sequence_counts[0]


def test_packs_edge_case_documents_without_losing_tokens(spark):
    rows = [
        *make_edge_case_rows(),
        *((n_words, " a" * n_words) for n_words in (62, 63, 64, 127)),
    ]
    packed_df = pack_documents(make_documents(spark, rows), capacity=64)
    packed_rows = packed_df.collect()
    assert normalize_rows(row[:6] for row in packed_rows) == normalize_rows(
        expected_chunks(rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_rows
    )


def test_handles_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_sample_packing_overhead_is_within_one_percent(spark, sample):
    expected = expected_chunks(
        read_stored_rows(sample, "documents", "doc_id", "text"), 2048
    )
    packed_rows = packed_pieces(spark, sample).collect()
    assert normalize_rows(row[:5] for row in packed_rows) == normalize_rows(
        row[:5] for row in expected
    )
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
