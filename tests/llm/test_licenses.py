"""Test exact matching of license phrases and fuzzy matching of license notices."""

from __future__ import annotations

import pytest

from ordermart.llm import licenses
from ordermart.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.queries import license_findings
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    normalized_words,
    make_text,
    read_stored_rows,
    normalize_rows,
    windows,
)

MIT = next(notice.text for notice in NOTICES if notice.label == "mit")


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    phrases = [
        (tuple(normalized_words(phrase.text)), phrase.label) for phrase in BASE_PHRASES
    ]
    return sorted(
        (start, label)
        for words, label in phrases
        for start, ngram in enumerate(windows(normalized_words(text), len(words)))
        if ngram == words
    )


@pytest.mark.parametrize("broadcast_words", [1_000, 0])
def test_phrase_positions_match_reference(
    spark, monkeypatch, no_broadcast, broadcast_words
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", broadcast_words)
    texts = [
        "cc by nc",
        "CC-BY-NC cc by nc; Under the MIT\nLicense, Apache License, Version 2.0",
        "under the mit and the mit license, under the new mit license, apache license version 20",
        "under the mit licenseé, cc by",
        f"{make_text(20_000, 'before')} under the MIT license",
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[1]), *make_edge_case_rows()]
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(match.first_word, match.label) for match in row.licenses],
        )
        for row in scan_licenses(make_documents(spark, rows), BASE_PHRASES).collect()
    ]
    expected = [
        (doc_id, len(normalized_words(text)), find_phrase_positions(text))
        for doc_id, text in rows
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_notices_match_after_small_edits_but_not_when_reordered_or_split(spark):
    words = normalized_words(MIT)
    texts = [
        f"one two {MIT} three {MIT}",
        " ".join([*words[:15], "added", "words", *words[15:30], *words[33:]]),
        " ".join([*words[25:], *words[:25]]),
        " ".join([*words[:25], make_text(200, "between"), *words[25:]]),
    ]
    results = (
        scan_licenses(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    repeated, edited, reordered, split = (
        [
            (match.label, match.first_word, match.end_word, match.score)
            for match in row.licenses
        ]
        for row in results
    )
    n_words = len(words)
    assert repeated == [
        ("mit", 2, 2 + n_words, 1.0),
        ("mit", 3 + n_words, 3 + 2 * n_words, 1.0),
    ]
    assert edited == [("mit", 0, n_words - 1, (n_words - 3) / n_words)]
    assert reordered == split == []


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("short", "two words")]
        )


def test_sample_findings_match_reference(spark, sample):
    expected = []
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        matches = find_phrase_positions(text)
        position_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(normalized_words(text)),
                len(matches),
                *position_bounds,
                labels,
            )
        )
    findings = license_findings(spark, sample).collect()
    assert normalize_rows(row[:6] for row in findings) == normalize_rows(expected)
    assert any("gpl-3" in row.labels for row in findings)
