"""Filter documents using quality thresholds fitted per language and source.

Typical word length and uppercase ratio differ between, say, German prose and an English forum. Each
signal therefore gets a quantile sketch per language and source, and a document fails a rule if it
falls far outside its group's interquartile range (IQR). A group with no outliers loses no rows.

The steps are ``add_quality_metrics``, ``sketch_signals``, ``compute_thresholds`` and
``apply_quality_rules``. Sketches from several batches can be stored and unioned before computing
thresholds. Everything runs in Spark SQL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import sketches
from ordermart.llm.columns import nest_rows, covered_length, let, span, unnest_rows
from ordermart.llm.words import NON_WHITESPACE_PATTERN
from ordermart.operators.joins import Lookup, lookup
from ordermart.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


class Signal(NamedTuple):
    """A ratio of two metrics. ``min_spread`` is a floor on the IQR, which may otherwise be zero."""

    part: str
    whole: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.6, low_is_bad=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.08),
}


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules. All are 0 for null or empty text.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals`` counts uppercase letters. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 8-gram. ``base_failed`` flags texts that
    are too short or too repetitive regardless of source.
    """

    def compute_metrics(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    text = F.nvl(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(NON_WHITESPACE_PATTERN), 0)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    metrics = let(text, words, lines, body=compute_metrics)
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    metrics_df = nest_rows(docs, "text").select("row", F.inline(F.array(metrics)))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    metric_cols = {name: F.col(name) for name in metrics_df.columns[1:]}
    return unnest_rows(
        metrics_df,
        **metric_cols,
        base_failed=(F.col("n_words") < MIN_WORDS) | too_repetitive,
    )


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from rows that have words."""
    signals_df = metrics_df.select(
        "lang", "source", *(_value(name).alias(name) for name in SIGNALS)
    )
    unpivoted_df = signals_df.unpivot(
        ["lang", "source"], list(SIGNALS), "signal", "value"
    )
    return sketches.build_quantile_sketch(unpivoted_df, ["lang", "source", "signal"])


def compute_thresholds(
    sketches_df: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute each signal's outlier ``limits`` per ``lang`` and ``source``.

    Limits lie ``iqr_multiplier`` IQRs beyond the quartiles. A source with fewer than
    ``min_documents`` in a language falls back to that language's merged sketches, and a language
    with too few falls back to the whole corpus. Null is treated as an ordinary grouping value.
    """
    corpus_key = _pool_key()
    language_key = _pool_key("lang")
    source_key = _pool_key("lang", "source")
    pooled_df = sketches_df.withColumn(
        "pool", F.explode(F.array(corpus_key, language_key, source_key))
    )
    quartiles_df = sketches.estimate_quantiles(
        pooled_df, ["pool", "signal"], {"first": 0.25, "third": 0.75}
    )

    def get_signal_setting(field: str) -> Column:
        pairs = ((name, getattr(signal, field)) for name, signal in SIGNALS.items())
        return F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
            F.col("signal")
        ]

    margin = iqr_multiplier * F.greatest(
        F.col("third") - F.col("first"), get_signal_setting("min_spread")
    )
    lower_bound = F.when(
        get_signal_setting("low_is_bad"), F.col("first") - margin
    ).otherwise(0.0)
    limit_entry = F.struct(
        "signal",
        F.struct(lower_bound.alias("low"), (F.col("third") + margin).alias("high")),
    )
    limits_by_signal = F.map_from_entries(F.collect_list(limit_entry))
    limits_df = quartiles_df.groupBy("pool").agg(limits_by_signal.alias("limits"))

    doc_count = F.sum("count") / len(SIGNALS)
    language_counts_df = sketches_df.groupBy(language_key.alias("language")).agg(
        doc_count.alias("in_language")
    )
    source_counts_df = sketches_df.groupBy("lang", "source").agg(
        doc_count.alias("in_source")
    )
    pool_key = (
        F.when(F.col("in_source") >= min_documents, source_key)
        .when(F.col("in_language") >= min_documents, language_key)
        .otherwise(corpus_key)
    )
    groups_df = source_counts_df.withColumn("language", language_key).join(
        language_counts_df, "language"
    )
    return (
        groups_df.withColumn("pool", pool_key)
        .join(limits_df, "pool")
        .select("lang", "source", "limits")
    )


def apply_quality_rules(metrics_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rules apply to groups without limits."""
    group_key = F.struct("lang", "source").alias("group")
    signal_cols = [_value(name).alias(name) for name in SIGNALS]
    nested_df = nest_rows(metrics_df, "doc_id", group_key, "base_failed", *signal_cols)
    nested_df = lookup(
        nested_df, Lookup(limits_df.select(group_key, "limits"), ["group"], "left")
    )

    def check_rule(name: str) -> Column:
        bounds = F.try_element_at("limits", F.lit(name))
        return F.when(~F.col(name).between(bounds.low, bounds.high), name)

    failed_rules = F.array_compact(F.array(*map(check_rule, SIGNALS)))
    return unnest_rows(
        nested_df,
        failed_rules=failed_rules,
        kept=~F.col("base_failed") & (F.size(failed_rules) == 0),
    )


def assess_quality(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, quality metrics and rule results.

    Texts are scanned once. Duplicate rows are each counted. ``options`` are passed to
    ``compute_thresholds``.
    """
    metrics_df = materialize(
        add_quality_metrics(docs.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )
    return apply_quality_rules(metrics_df, _fit_thresholds(metrics_df, options))


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged.

    Metrics are recomputed to avoid materializing the texts.
    """
    metrics_df = add_quality_metrics(
        nest_rows(docs, "doc_id", "lang", "source", "text")
    )
    return unnest_rows(
        apply_quality_rules(metrics_df, _fit_thresholds(metrics_df, options)).filter(
            "kept"
        )
    )


def _fit_thresholds(metrics_df: DataFrame, options: dict) -> DataFrame:
    return materialize(
        compute_thresholds(materialize(sketch_signals(metrics_df)), **options)
    )


def _value(name: str) -> Column:
    return F.try_divide(SIGNALS[name].part, SIGNALS[name].whole)


def _pool_key(*keys: str) -> Column:
    return F.array(*(F.col(key).cast("string") for key in keys)).cast("array<string>")


def _count_repeated_words(words: Column) -> Column:
    num_ngrams = F.size(words) - REPEAT_WINDOW + 1
    positions = F.sequence(F.lit(1), num_ngrams)

    def get_ngram(position: Column) -> Column:
        return F.slice(words, position, REPEAT_WINDOW)

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        starts = F.filter(sorted_ngrams, is_repeated).place
        return covered_length(
            F.transform(starts, lambda start: span(start, start + REPEAT_WINDOW))
        )

    def build_ngram_struct(position: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(position)).alias("words"),
            position.alias("place"),
        )

    # Fast path: most texts have no repeats, so skip the sort when all n-gram hashes are distinct.
    hashes = F.transform(positions, lambda position: F.xxhash64(get_ngram(position)))
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            let(
                F.sort_array(F.transform(positions, build_ngram_struct)),
                body=count_covered_words,
            )
        )
    )
