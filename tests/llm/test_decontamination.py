"""Test exact-match detection of benchmark contamination. All benchmark items are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from ordermart.llm import decontamination
from ordermart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from ordermart.llm.queries import benchmark_contamination
from ordermart.llm.words import rolling_hashes
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    normalized_words,
    make_text,
    read_stored_rows,
    normalize_rows,
    windows,
)

QUESTION = make_text(14, "question")
ITEMS = [
    *[
        (9, QUESTION),
        (9, QUESTION),
        (10, f"Also {QUESTION}"),
        (11, "Short item"),
        (12, "Ünique"),
    ],
    *[(None, "has no id"), (13, None), (14, "?!")],
]
TEXTS = [
    f"𝒜 {QUESTION.replace(' ', ', ')}. End",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:]),
    "SHORT-item, short item; short items",
    "ünique Ünique has no id",
    f"{make_text(20_000, 'before')} {QUESTION}",
]


def make_benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := normalized_words(text):
            for ngram in windows(words, min(len(words), 10)):
                ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(map(str, matched_ids)))
        )
    return results


def assert_matches_reference(spark, **options):
    rows = [*enumerate(TEXTS), *make_edge_case_rows()]
    actual = find_contamination(
        make_documents(spark, rows), make_benchmark(spark), **options
    )
    actual = actual.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert normalize_rows(actual) == normalize_rows(expected_contamination(rows, ITEMS))


@pytest.mark.parametrize("limit", [64 << 20, 700])
def test_matches_reference_regardless_of_broadcast_limit(spark, limit):
    assert_matches_reference(spark, max_broadcast_bytes=limit)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    def compute_colliding_hashes(hashes, length):
        return rolling_hashes(hashes, length) % 7

    monkeypatch.setattr(decontamination, "rolling_hashes", compute_colliding_hashes)
    assert_matches_reference(spark)


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = make_documents(spark, [(1, TEXTS[0]), *make_edge_case_rows()])
    redacted_rows = make_documents(
        spark, [(1, "𝒜 . End"), *make_edge_case_rows()]
    ).collect()
    assert normalize_rows(
        remove_contaminated_spans(docs_df, make_benchmark(spark)).collect()
    ) == normalize_rows(redacted_rows)
    clean_rows = [row for row in redacted_rows if row.doc_id != 1]
    assert normalize_rows(
        drop_contaminated(docs_df, make_benchmark(spark)).collect()
    ) == normalize_rows(clean_rows)


def test_empty_tables(spark):
    assert (
        drop_contaminated(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_sample_is_scanned_once_without_shuffle(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    items = read_stored_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected_contamination(rows, items)
    ]
    result_df = benchmark_contamination(spark, sample)
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("by_slabs(") == 1
    )


def test_handles_repeated_prompt_shared_by_many_items(spark):
    prompt = make_text(12, "prompt")
    items = [(item_id, f"{prompt} {make_text(3, item_id)}") for item_id in range(3_000)]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    docs_df = make_documents(
        spark, [(1, f"{prompt} and " * 5_000), (2, make_text(40, "clean"))]
    )
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "n_hit", "size(item_ids)"
    )
    assert normalize_rows(result_df.collect()) == [(1, 60_000, 3_000), (2, 0, 0)]
