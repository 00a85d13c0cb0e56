"""Detect and redact credentials using known patterns and randomness tests.

Every long token is tested for randomness in its inferred encoding. Tokens such as words, paths and
counters are rejected as non-random, and the rest are flagged as secrets. Rejection thresholds are
computed over the whole corpus, separately for each encoding and power-of-two length bucket, because
statistical power grows with length. The expected fraction of truly random tokens among those
rejected is then at most ``false_discovery_rate``.

Everything runs in Spark SQL, and no text is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import randomness
from ordermart.llm.columns import (
    nest_rows,
    let,
    match_spans,
    replace_spans,
    unnest_rows,
    unnest_with_text,
)


class SecretPattern(NamedTuple):
    """A regex for a known secret format. ``group`` must capture at least ``min_length`` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``), ordered by start and then kind.

    Kinds come from ``SECRET_PATTERNS``, whose spans cover the full match, plus ``random`` for
    random-looking tokens of at least ``min_length`` characters. Spans of different kinds may
    overlap. Null or empty text has no secrets. All rows are preserved regardless of id, and tokens
    are deduplicated when computing rejection thresholds.
    """
    if min_length < 2:
        raise ValueError("The tests need tokens of at least two characters.")
    token_pattern = f"[A-Za-z0-9+/_-]{{{min_length},}}"
    text = F.nvl(F.col("text"), F.lit(""))
    rejection_levels = _rejection_level_map(docs, token_pattern, false_discovery_rate)

    def looks_random(match: Column) -> Column:
        def passes_tests(score: Column) -> Column:
            is_rejected = score.level >= F.try_element_at(
                rejection_levels, score.stratum
            )
            return score.isNotNull() & ~F.nvl(is_rejected, F.lit(False))

        return let(_score_token_randomness(match.token), body=passes_tests)

    matches_by_kind = {
        pattern.kind: _matches(text, pattern) for pattern in SECRET_PATTERNS
    }
    matches_by_kind[RANDOM_KIND] = F.filter(
        match_spans(text, token_pattern), looks_random
    )
    return unnest_rows(nest_rows(docs, "text"), secrets=_sort_findings(matches_by_kind))


def redact_secrets(
    docs: DataFrame, replacement: str = "[SECRET]", **options
) -> DataFrame:
    """Replace each secret found by ``find_secrets`` with ``replacement``. Null text stays null."""
    annotated_df = find_secrets(nest_rows(docs, "text"), **options)
    return unnest_with_text(
        annotated_df, replace_spans(F.col("text"), F.col("secrets"), replacement)
    )


def _matches(text: Column, secret_pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = F.regexp_extract(
            match.token, secret_pattern.pattern, secret_pattern.group
        )
        return F.length(captured) >= secret_pattern.min_length

    return F.filter(match_spans(text, secret_pattern.pattern), meets_min_length)


def _score_token_randomness(token: Column) -> Column:
    """Return a token's ``stratum`` and p-value ``level``, or null if its encoding is unknown."""

    def compute_score(bound_token: Column, encoding: Column) -> Column:
        stratum = F.concat_ws("/", encoding, F.floor(F.log2(F.length(bound_token))))
        level = randomness.quantize_p_value(
            randomness.combined_p_value(
                randomness.run_randomness_tests(bound_token, encoding)
            )
        )
        score = F.struct(stratum.alias("stratum"), level.alias("level"))
        return F.when(encoding.isNotNull(), score)

    return let(token, randomness.infer_encoding(token), body=compute_score)


def _rejection_level_map(
    docs: DataFrame, token_pattern: str, false_discovery_rate: float
) -> Column:
    """Map each stratum to the minimum level at which its tokens are rejected as non-random."""
    tokens = F.regexp_extract_all("text", F.lit(token_pattern), 0)
    tokens_df = docs.select(F.explode(tokens).alias("token"))
    scores_df = tokens_df.select(
        F.xxhash64("token"), F.inline(F.array(_score_token_randomness(F.col("token"))))
    )
    levels_df = randomness.rejection_levels(
        scores_df.dropna().distinct(), ["stratum"], false_discovery_rate
    )
    # Safe to collect: there is at most one row per encoding and power-of-two length bucket.
    entries = [F.lit(value) for row in levels_df.collect() for value in row]
    return F.create_map(*entries).cast("map<string,long>")


def _sort_findings(matches_by_kind: dict[str, Column]) -> Column:
    def to_sortable_spans(rank: int, kind: str) -> Column:
        return F.transform(
            matches_by_kind[kind],
            lambda match: F.struct(
                match.start.alias("start"),
                F.lit(rank).alias("rank"),
                match.end.alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    spans = F.sort_array(
        F.concat(
            *(
                to_sortable_spans(rank, kind)
                for rank, kind in enumerate(matches_by_kind)
            )
        )
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
