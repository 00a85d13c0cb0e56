"""Detect license statements using n-gram matching and diagonal voting.

Word trigrams from documents and templates are joined on their hash. Each hit votes for a diagonal:
its position in the document minus its position in the template. An exact copy puts all votes on one
diagonal, while inserted or deleted words shift later votes to a nearby one. Neighbouring diagonals
are therefore merged into bands, and the span each band covers is verified against the actual words.
Only hits are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.license_templates import TEMPLATES, LicenseTemplate
from ordermart.llm.words import ALPHANUMERIC_PATTERN

NGRAM_WORDS = 3
# Broadcast the templates up to this total word count; above it, use a shuffle join.
MAX_BROADCAST_WORDS = 200_000
# Maximum gap between merged diagonals, further capped by the number of edits the template allows.
_MAX_DRIFT = 8

_DOCUMENT_KEYS = ["doc_id", "version", "n_words"]
_TEMPLATE_KEYS = ["template", "label", "template_words", "min_score"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``licenses`` (in text order) for each row.

    Each match has a zero-based ``first_word``, an exclusive ``end_word``, a ``template`` index, a
    ``label`` and a ``score``: the fraction of words that match in order between template and span.
    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.

    A null or empty text has no words. Duplicate rows and null ids are reported like any other row.
    """
    word_counts = [
        len(re.findall(ALPHANUMERIC_PATTERN, template.text)) for template in templates
    ]
    if not word_counts or min(word_counts) < NGRAM_WORDS:
        raise ValueError(
            f"There must be templates, each of at least {NGRAM_WORDS} words."
        )
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)
    if sum(word_counts) <= MAX_BROADCAST_WORDS:
        template_ngrams = F.broadcast(template_ngrams)

    doc_ngrams = _explode_ngrams(
        docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    )
    hits = doc_ngrams.join(template_ngrams, "gram_hash", "left").filter(
        "template IS NOT NULL OR place < 0"
    )
    bands = _merge_adjacent_diagonals(_collect_diagonal_votes(hits))
    matches_by_doc = bands.withColumn("found", _verify_band()).groupBy(*_DOCUMENT_KEYS)
    scanned = matches_by_doc.agg(
        F.sort_array(F.collect_list("found")).alias("licenses"),
        F.sum("rows").alias("rows"),
    )
    with_duplicates = scanned.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return with_duplicates.select("doc_id", F.col("n_words").cast("long"), "licenses")


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per n-gram, with its position (``place``), hash and ``n_words``.

    Each text also gets a sentinel row at position -1, which never matches and represents the text.
    """
    lowered = F.translate(
        F.nvl(F.col("text"), F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.array_prepend(
        F.regexp_extract_all(lowered, F.lit(ALPHANUMERIC_PATTERN), 0), ""
    )
    other_columns = [name for name in texts.columns if name != "text"]
    ngram_count = F.greatest(F.size("words") - NGRAM_WORDS + 1, F.lit(1))
    ngrams = F.arrays_zip(
        *(F.slice("words", offset + 1, ngram_count) for offset in range(NGRAM_WORDS))
    )
    with_words = texts.withColumn("words", words).withColumn(
        "n_words", F.size("words") - 1
    )
    rows = with_words.select(
        *other_columns, "n_words", F.posexplode(ngrams).alias("place", "gram")
    )
    return rows.withColumns(
        {"place": F.col("place") - 1, "gram_hash": F.xxhash64("gram")}
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    fields = [
        F.lit([getattr(template, name) for template in templates])
        for name in LicenseTemplate._fields
    ]
    template_structs = F.arrays_zip(F.lit(list(range(len(templates)))), *fields)
    rows = spark.range(1, numPartitions=1).select(F.inline(template_structs))
    ngrams = _explode_ngrams(rows.toDF("template", *LicenseTemplate._fields)).filter(
        "place >= 0"
    )
    return ngrams.withColumnsRenamed(
        {
            "n_words": "template_words",
            "place": "template_place",
            "gram": "template_gram",
        }
    )


def _collect_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the ``votes`` for each diagonal. Duplicate rows vote once and are counted in ``rows``."""
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    same_words = (F.col("gram") == F.col("template_gram")).alias("same_words")
    return hits.groupBy(*_DOCUMENT_KEYS, *_TEMPLATE_KEYS, diagonal).agg(
        F.collect_set(F.struct("place", "template_place", same_words)).alias("votes"),
        F.count_if(F.col("place") < 0).alias("rows"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_DOCUMENT_KEYS, "template").orderBy("diagonal")
    max_drift = F.least(
        (1 - F.col("min_score")) * F.col("template_words"), F.lit(_MAX_DRIFT)
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_drift
    flagged = diagonals.repartition(*_DOCUMENT_KEYS).withColumn("apart", is_new_band)
    bands = flagged.withColumn("band", F.count_if("apart").over(window))
    return bands.groupBy(*_DOCUMENT_KEYS, *_TEMPLATE_KEYS, "band").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
        F.sum("rows").alias("rows"),
    )


def _verify_band() -> Column:
    """Return a license match if enough of the band's words match the template in order, else null."""

    def make_alignment(
        start: Column, end: Column, template_end: Column, n_matched: Column
    ) -> Column:
        return F.struct(
            start.alias("first"),
            end.alias("end"),
            template_end.alias("template_end"),
            n_matched.alias("matched"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        end = vote.place + NGRAM_WORDS
        template_end = vote.template_place + NGRAM_WORDS
        n_new_words = F.least(
            end - acc.end, template_end - acc.template_end, F.lit(NGRAM_WORDS)
        )
        start = F.nvl(acc.first, vote.place)
        extended = make_alignment(start, end, template_end, acc.matched + n_new_words)
        return F.when(vote.same_words & (n_new_words > 0), extended).otherwise(acc)

    def finalize_match(alignment: Column) -> Column:
        score = alignment.matched / F.greatest(
            "template_words", alignment.end - alignment.first
        )
        span = alignment.first.alias("first_word"), alignment.end.alias("end_word")
        license_match = F.struct(*span, "template", "label", score.alias("score"))
        return F.when(score >= F.col("min_score"), license_match)

    empty_alignment = make_alignment(
        F.lit(None).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.aggregate("votes", empty_alignment, extend_alignment, finalize_match)
