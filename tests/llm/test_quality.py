"""Tests for quality metrics and their per-language and per-source thresholds."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ordermart.llm import sketches
from ordermart.llm.quality import assess_quality, filter_by_quality, add_quality_metrics
from ordermart.llm.queries import quality_verdicts
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_text,
    split_on_whitespace,
    read_stored_rows,
    normalize_rows,
    windows,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 8))
    starts = [
        start
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_without_python_udfs(spark):
    ngram = make_text(8, "eight")
    texts = [
        "a\n\na\n \n \na\r\n#$",
        "a " * 8,
        "a " * 9,
        "a b " * 20_000,
        f"{ngram} x {ngram}",
    ]
    rows = [
        *enumerate([*texts, make_text(19, 1), make_text(20, 1)]),
        *make_edge_case_rows(),
    ]
    actual_df = add_quality_metrics(make_documents(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert normalize_rows(actual_df.collect()) == normalize_rows(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas", get_physical_plan(actual_df))


def test_merged_sketch_quantiles_are_within_relative_accuracy(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4_000), np.zeros(1_000))
    df = spark.createDataFrame(
        pd.DataFrame({"all": 0, "part": values > 2, "value": values})
    )
    quantiles = {f"q{percent}": percent / 100 for percent in (10, 25, 50, 99)}
    estimates = sketches.estimate_quantiles(
        sketches.build_quantile_sketch(df, ["all", "part"]), ["all"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert estimates[1:] == pytest.approx(exact, rel=sketches.RELATIVE_ACCURACY)


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    def make_table_text(seed: int) -> str:
        return make_text(40, seed).replace(" ", " | ")

    rows = [(doc_id, make_text(40, doc_id), "en", "news") for doc_id in range(100, 200)]
    rows += [
        (doc_id, make_table_text(doc_id), "de", None) for doc_id in range(200, 220)
    ]
    groups = [
        ("en", "news"),
        ("de", None),
        ("de", "rare"),
        ("en", "rare"),
        (None, None),
    ]
    rows += [
        (doc_id, make_table_text(doc_id), *group) for doc_id, group in enumerate(groups)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    results = assess_quality(docs, min_documents=20).orderBy("doc_id").collect()
    assert [row.kept for row in results] == [False, True, True, False, False] + [
        True
    ] * 120
    assert "symbols" in results[0].failed_rules


def test_filter_returns_passing_documents_unchanged(spark, no_broadcast):
    rows = [
        *((doc_id, make_text(50, doc_id)) for doc_id in range(30)),
        (30, make_text(50, 0).upper()),
        *make_edge_case_rows(),
    ]
    docs = make_documents(spark, rows)
    expected = [
        row
        for row in docs.collect()
        if row.doc_id != 30 and not expected_metrics(row.text)[-1]
    ]
    assert normalize_rows(filter_by_quality(docs).collect()) == normalize_rows(expected)


def test_handles_empty_input(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_sample_quality_results_agree_with_labels(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    results = quality_verdicts(spark, sample).collect()
    expected = [(doc_id, *expected_metrics(text)) for doc_id, text in rows]
    assert normalize_rows(row[:7] for row in results) == normalize_rows(expected)
    labels = dict(read_stored_rows(sample, "labels", "doc_id", "quality"))
    eligible_rows = [row for row in results if not row.base_failed]
    assert (
        np.mean([row.kept for row in eligible_rows if labels.get(row.doc_id) == 1])
        > 0.97
    )
    assert (
        np.mean([row.kept for row in eligible_rows if labels.get(row.doc_id) == 0])
        < 0.3
    )
