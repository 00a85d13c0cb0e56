"""Test array expressions, span expressions and tokenization against plain Python references."""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.llm import columns
from ordermart.llm.words import NON_WHITESPACE_PATTERN, ALPHANUMERIC_PATTERN, WordBatch
from tests.llm.corpora import lower, normalize_rows


def test_prefix_sums_match_reference(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 1000)]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    actual = df.select(columns.prefix_sums(F.col("numbers"))).collect()
    assert [row[0] for row in actual] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_spans_are_merged_counted_and_replaced(spark):
    spans = [(6, 8), (1, 3), (2, 3), (3, 4), (6, 7)]
    rows = [("\ufeff𝒜bcd\ufeffghi", spans), ("text", []), (None, [])]
    result_df = spark.createDataFrame(
        rows, f"text string, spans {columns.SPANS_TYPE}"
    ).select(
        columns.merge_spans(F.col("spans")),
        columns.covered_length(F.col("spans")),
        columns.replace_spans(F.col("text"), F.col("spans"), "_"),
    )
    expected = [
        ([(1, 4), (6, 8)], 5, "\ufeff_d\ufeff_i"),
        ([], 0, "text"),
        ([], 0, None),
    ]
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)


@given(
    st.lists(st.none() | st.text("aB 9.\n\x00é𝒜_", max_size=60)),
    st.sampled_from([NON_WHITESPACE_PATTERN, ALPHANUMERIC_PATTERN]),
)
def test_words_have_correct_offsets_and_distinct_hashes(texts, pattern):
    batch = WordBatch(pa.array(texts, pa.string()), pattern)
    matches = [match for text in texts for match in re.finditer(pattern, lower(text))]
    indices = np.arange(len(matches))
    assert batch.counts.tolist() == [
        len(re.findall(pattern, text or "")) for text in texts
    ]
    assert list(zip(*batch.char_spans(indices, indices + 1))) == [
        match.span() for match in matches
    ]
    encoded_words = [f"{match[0]} ".encode() for match in matches]
    assert batch.phrases(indices, 1).to_pylist() == encoded_words
    assert (
        len(set(zip(encoded_words, batch.hashes())))
        == len(set(encoded_words))
        == len(set(batch.hashes()))
    )
