"""Test whether a token could have been drawn at random from its alphabet, using only Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import let

# Alphabets used to encode keys, smallest first. Digits sit between the uppercase and lowercase
# letters so that a single-case word stays within one half of the alphabet.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper-hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + digits + ascii_lowercase,
    "base64": ascii_uppercase + digits + "+/" + ascii_lowercase,
    "base64url": ascii_uppercase + digits + "-_" + ascii_lowercase,
}

# P-values are bucketed on a log scale, where level n means p <= 2 ** (-n / 4).
_LEVELS_PER_HALVING = 4
_MAX_LEVEL = 400


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all the token's characters, or null.

    Single-case alphabets also require a digit, since they would otherwise match ordinary words.
    """
    candidates = []
    for name, alphabet in ALPHABETS.items():
        is_match = token.rlike(rf"\A[{re.escape(alphabet)}]+\z")
        if not ("a" in alphabet and "A" in alphabet):
            is_match &= token.rlike("[0-9]")
        candidates.append(F.when(is_match, name))
    return F.coalesce(*candidates)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` p-values for a token of length >= 2."""

    def run_tests(symbols: Column, alphabet_size: Column) -> Column:
        return F.struct(
            _uniformity_test(symbols, alphabet_size).alias("uniformity"),
            _runs_test(symbols, alphabet_size).alias("runs"),
            _serial_correlation_test(symbols, alphabet_size).alias("serial"),
        )

    def decode_and_test(chars: Column, alphabet: Column) -> Column:
        symbols = F.transform(chars, lambda char: F.position(char, alphabet) - 1)
        return let(symbols, F.length(alphabet), body=run_tests)

    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )
    return let(
        F.split(token, ""), F.try_element_at(alphabets, encoding), body=decode_and_test
    )


def combined_p_value(p_values: Column) -> Column:
    """Combine the three p-values using Fisher's method with Brown's correction.

    The runs and serial tests are highly correlated, so the three count as two independent tests.
    """

    def chi_squared_tail(half_statistic: Column) -> Column:
        return F.exp(-half_statistic) * (1 + half_statistic)

    product = let(
        p_values,
        body=lambda p: F.greatest(p.uniformity * p.runs * p.serial, F.lit(1e-300)),
    )
    return let(-F.log(product) * 2 / 3, body=chi_squared_tail)


def quantize_p_value(p_value: Column) -> Column:
    """Map a p-value to its log-scale level. A higher level indicates a less random token."""
    return F.least(F.floor(-F.log2(p_value) * _LEVELS_PER_HALVING), F.lit(_MAX_LEVEL))


def rejection_levels(
    scores_df: DataFrame, strata: Sequence[str], false_discovery_rate: float
) -> DataFrame:
    """Return the minimum ``level`` rejected by the Benjamini-Hochberg procedure in each stratum.

    Uses per-level counts to avoid sorting individual test results. Strata with no rejections are
    omitted.
    """
    stratum_window = Window.partitionBy(*strata)
    cumulative_count = F.sum("count").over(stratum_window.orderBy(F.desc("level")))
    critical_value = (
        false_discovery_rate * cumulative_count / F.sum("count").over(stratum_window)
    )
    counts_df = (
        scores_df.groupBy(*strata, "level")
        .count()
        .withColumn("allowed", critical_value)
    )
    rejected_df = counts_df.filter(
        F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING) <= F.col("allowed")
    )
    return rejected_df.groupBy(*strata).agg(F.min("level").alias("level"))


def _uniformity_test(symbols: Column, alphabet_size: Column) -> Column:
    """Run Pearson's chi-squared test on alphabet bins sized for an expected count of at least 4."""
    length = F.size(symbols)

    def compute_p_value(num_bins: Column) -> Column:
        def chi_squared_term(low: Column, high: Column) -> Column:
            observed = F.size(
                F.filter(symbols, lambda symbol: (symbol >= low) & (symbol < high))
            )
            expected = length * (high - low) / alphabet_size
            return F.pow(observed - expected, 2) / expected

        def add_bin_term(acc: Column, bin_number: Column) -> Column:
            edges = F.ceil((bin_number - 1) * alphabet_size / num_bins), F.ceil(
                bin_number * alphabet_size / num_bins
            )
            return acc + let(*edges, body=chi_squared_term)

        statistic = F.aggregate(
            F.sequence(F.lit(1), num_bins), F.lit(0.0), add_bin_term
        )
        # Wilson-Hilferty approximation: the cube root of a chi-squared variable is roughly normal.
        variance = 2 / (9 * (num_bins - 1))
        return _upper_tail_p_value(
            (F.cbrt(statistic / (num_bins - 1)) - 1 + variance) / F.sqrt(variance)
        )

    return let(
        F.greatest(F.least((length / 4).cast("int"), alphabet_size), F.lit(2)),
        body=compute_p_value,
    )


def _runs_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the runs test p-value. A random token switches alphabet halves with probability 0.5."""
    num_pairs = F.size(symbols) - 1
    transitions = _sum_over_adjacent_pairs(
        symbols,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast(
            "double"
        ),
    )
    return _two_tailed_p_value((2 * transitions - num_pairs) / F.sqrt(num_pairs))


def _serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value of the lag-1 autocorrelation, centred on the alphabet mean."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = _sum_over_adjacent_pairs(
        symbols, lambda a, b: (a - mean) * (b - mean)
    )
    return _two_tailed_p_value(product_sum / variance / F.sqrt(F.size(symbols) - 1))


def _sum_over_adjacent_pairs(symbols: Column, pair_func) -> Column:
    num_pairs = F.size(symbols) - 1
    terms = F.zip_with(
        F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), pair_func
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _two_tailed_p_value(z: Column) -> Column:
    """Approximate the two-tailed p-value of a z-score, following Börjesson and Sundberg."""

    def compute_p_value(x: Column) -> Column:
        density = F.exp(-x * x / 2) / F.sqrt(2 * F.pi())
        return F.least(
            2 * density / (0.661 * x + 0.339 * F.sqrt(x * x + 5.51)), F.lit(1.0)
        )

    return let(F.abs(z), body=compute_p_value)


def _upper_tail_p_value(z: Column) -> Column:
    return let(
        z, body=lambda x: F.abs((x < 0).cast("double") - _two_tailed_p_value(x) / 2)
    )
