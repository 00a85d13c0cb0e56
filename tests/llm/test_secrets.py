"""Tests for pattern-based and randomness-based secret detection. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordermart.llm import randomness
from ordermart.llm.queries import secret_findings
from ordermart.llm.secrets import find_secrets, redact_secrets
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    read_stored_rows,
    normalize_rows,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def find_pattern_matches(text: str | None) -> list[tuple]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def make_random_keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def detect_random_tokens(spark, tokens: list[str]) -> set[str]:
    rows = find_secrets(make_documents(spark, enumerate(tokens))).collect()
    return {
        row.text
        for row in rows
        if any(secret.kind == "random" for secret in row.secrets)
    }


def test_pattern_matches_agree_with_python_regex(spark):
    texts = [
        "é𝒜 PassWord : 'abcdefghijkl' and password=abcdefghijk",
        "token=secret: abcdefghijklmnop",
        'APIKEY":"0123456789abcdef0123" api_key=AKIAAKIA0123456789',
        "AKIA0123456789ABC 0123456789abcde to\u212aen=abcdefghijklmnop",
        "ß 0123456789abcdef " * 5_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    pattern_matches = F.filter("secrets", lambda secret: secret.kind != "random")
    actual_df = find_secrets(make_documents(spark, rows)).select(
        "doc_id", pattern_matches
    )
    assert normalize_rows(actual_df.collect()) == normalize_rows(
        (doc_id, find_pattern_matches(text)) for doc_id, text in rows
    )


def test_flags_random_keys_but_not_long_words(spark):
    random_keys = [
        key
        for alphabet in randomness.ALPHABETS.values()
        for key in make_random_keys(alphabet, 32, 30)
    ]
    non_secrets = [
        "internationalisations",
        "Donaudampfschifffahrtsgesellschaft",
        "MAXIMUM_NUMBER_OF_RETRIES",
        "/usr/share/dictionaries/common",
        "--------------------------------",
        "01010101010101010101010101010101",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    flagged = detect_random_tokens(spark, random_keys + non_secrets)
    assert not flagged & set(non_secrets)
    assert len(flagged) >= 0.98 * len(random_keys)


@pytest.mark.parametrize(
    "encoding, length", [("hex", 20), ("base62", 40), ("base64", 400)]
)
def test_random_token_p_values_are_approximately_uniform(spark, encoding, length):
    tokens_df = make_documents(
        spark,
        enumerate(make_random_keys(randomness.ALPHABETS[encoding], length, 1_000)),
    )
    tests_df = tokens_df.select(
        randomness.run_randomness_tests(F.col("text"), F.lit(encoding)).alias("p")
    )
    p_values = tests_df.select(
        "p.*", randomness.combined_p_value(F.col("p")).alias("all")
    ).toPandas()
    assert (p_values < 0.1).mean().between(0.05, 0.15).all()


def test_rejection_levels_match_benjamini_hochberg(spark):
    strata = {
        "mixed": [0] * 80 + [18, 22, 26, 30] * 5,
        "random": [0, 4, 8, 12],
        "words": [18] * 9,
    }
    rows = [(name, level) for name, levels in strata.items() for level in levels]
    expected = {}
    for name, levels in strata.items():
        for rank, level in enumerate(sorted(levels, reverse=True), 1):
            if 2 ** (-level / 4) <= 0.05 * rank / len(levels):
                expected[name] = level
    tests_df = spark.createDataFrame(rows, "stratum string, level long")
    assert (
        dict(randomness.rejection_levels(tests_df, ["stratum"], 0.05).collect())
        == expected
    )


def test_redaction_changes_only_secrets_and_length_column(spark):
    docs = make_documents(
        spark, [(1, "ä token=0123456789abcdef ö"), *make_edge_case_rows()]
    )
    expected_df = make_documents(spark, [(1, "ä [SECRET] ö"), *make_edge_case_rows()])
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert normalize_rows(redacted_df.collect()) == normalize_rows(
        expected_df.collect()
    )


def test_redaction_preserves_non_numeric_n_chars_column(spark):
    docs = make_documents(spark, [(1, "token=0123456789abcdef")]).withColumn(
        "n_chars", F.lit("many")
    )
    assert redact_secrets(docs).select("text", "n_chars").collect() == [
        ("[SECRET]", "many")
    ]


def test_handles_empty_input(spark):
    assert redact_secrets(make_documents(spark, [])).collect() == []


def test_sample_findings_match_reference_without_python_udfs_or_shuffle(spark, sample):
    expected = []
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        matches = find_pattern_matches(text)
        digest = sha256(
            ",".join(":".join(map(str, match)) for match in matches).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(match[0] == kind for match in matches)
                    for kind in SECRET_PATTERNS
                ),
                digest,
            )
        )
    findings_df = secret_findings(spark, sample)
    assert normalize_rows(row[:5] for row in findings_df.collect()) == normalize_rows(
        expected
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings_df))
