"""Tests that the sparse suffix array finds the same passages as a brute-force n-gram index."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ordermart.llm.passages import remove_repeated_passages, find_repeated_passages
from ordermart.llm.queries import repeated_passages
from tests.llm.corpora import (
    make_documents,
    apply_edits,
    lower,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
    normalize_rows,
    windows,
)

RESULT_COLUMNS = [
    "doc_id",
    "n_repeated_words",
    "repeated_spans",
    "n_copied_words",
    "copied_spans",
]


def brute_force_passages(rows: list[tuple], length: int) -> list[tuple]:
    words = {
        row: list(re.finditer(r"[^\x20\x09-\x0D]+", lower(row[1]))) for row in rows
    }
    ngram_index = defaultdict(list)
    for row in sorted(words, key=lambda row: (row[0] is None, row[0] or 0)):
        for start, ngram in enumerate(
            windows([word[0] for word in words[row]], length)
        ):
            ngram_index[ngram].append((row, start))
    repeated = defaultdict(set)
    copied = defaultdict(set)
    for occurrences in (
        matches for matches in ngram_index.values() if len(matches) > 1
    ):
        for rank, (row, start) in enumerate(occurrences):
            repeated[row].update(range(start, start + length))
            copied[row].update(range(start, start + length) if rank else ())

    def summarize_spans(row: tuple, positions: set[int]) -> tuple:
        starts = sorted(
            words[row][pos].start() for pos in positions if pos - 1 not in positions
        )
        ends = sorted(
            words[row][pos].end() for pos in positions if pos + 1 not in positions
        )
        return len(positions), list(zip(starts, ends, strict=True))

    return [
        (
            row[0],
            *summarize_spans(row, repeated[row]),
            *summarize_spans(row, copied[row]),
        )
        for row in rows
    ]


@pytest.mark.parametrize("length, part_suffixes", [(50, 4_096), (50, 3), (12, 5)])
def test_repeated_passages_match_brute_force(spark, length, part_suffixes):
    rng = random.Random(1)
    passage = make_text(130, "passage").split()
    texts = [
        "again " * 300,
        " ".join(passage).upper().replace("SS", "ß").replace("É", "é"),
    ]
    for seed in range(60):
        start = rng.randrange(60)
        excerpt = " ".join(
            passage[start : start + rng.choice([length - 1, length, 70])]
        )
        texts.append(
            f"{make_text(seed, seed)}\n{apply_edits(excerpt, seed % 2, seed)}  {make_text(9, -seed)}"
        )
        texts.append(" ".join(rng.choices("ab", k=60)))
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, " ".join(passage))]
    actual_df = find_repeated_passages(
        make_documents(spark, rows), length, part_suffixes
    )
    assert normalize_rows(actual_df.select(RESULT_COLUMNS).collect()) == normalize_rows(
        brute_force_passages(rows, length)
    )


def test_deduplication_keeps_first_occurrence(spark):
    passage = make_text(50, "passage")
    docs = make_documents(
        spark, [(2, f"é {passage} ö"), (1, f"a {passage}"), *make_edge_case_rows()]
    )
    expected_df = make_documents(
        spark, [(2, "é  ö"), (1, f"a {passage}"), *make_edge_case_rows()]
    )
    assert normalize_rows(remove_repeated_passages(docs).collect()) == normalize_rows(
        expected_df.collect()
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_sample_passages_match_brute_force(spark, sample):
    expected = brute_force_passages(
        read_stored_rows(sample, "documents", "doc_id", "text"), 50
    )
    actual_df = repeated_passages(spark, sample).select(RESULT_COLUMNS)
    assert normalize_rows(actual_df.collect()) == normalize_rows(expected)
