"""Queries that run each operator on a full corpus table and return a compact result per row.

A corpus folder contains the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``, each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import chat, secrets, toxicity, warc
from ordermart.llm.columns import replace_spans
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.jaccard import find_near_duplicate_groups
from ordermart.llm.license_templates import BASE_PHRASES
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.packing import pack_documents
from ordermart.llm.passages import find_repeated_passages
from ordermart.llm.quality import assess_quality
from ordermart.sources.scratch import new_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind and the spans of all its secrets."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    pattern_matches = F.filter(
        "secrets", lambda secret: secret.kind != secrets.RANDOM_KIND
    )
    return secrets.find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secrets.SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secrets.RANDOM_KIND).alias("n_random"),
    )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` falls in the 20% held-out test split."""
    return F.nvl(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding the texts and labels of held-out documents."""
    return toxicity.fit_on_labels(
        docs.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = _read_documents(spark, folder)
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated passages of at least 50 words and its deduplicated text."""
    return find_repeated_passages(_read_documents(spark, folder), min_words=50).select(
        "doc_id",
        (F.col("n_repeated_words") > 0).alias("has_repeats"),
        "n_repeated_words",
        "n_copied_words",
        "repeated_spans",
        "copied_spans",
        replace_spans(F.col("text"), F.col("copied_spans"), "").alias("text"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count and benchmark items."""
    contamination_df = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of common license phrases."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    base_matches = F.filter(
        "licenses", lambda match: match.template < len(BASE_PHRASES)
    )
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).cast("long").alias("first_word"),
        F.array_max(base_matches.first_word).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.nvl(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its source."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC files in the shared folder, then read back and summarise them."""
    archives = warc.write_warc(
        read_table(spark, folder, "pages"), new_folder(spark, "warc")
    )
    return warc.describe_pages(warc.read_warc_chunks(archives))


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the result."""
    template = chat.INSTRUCTION_TEMPLATE
    parsed_df = chat.format_conversations(turns_df, template).withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss": chat.extract_loss_text(
                F.col("formatted"), F.col("loss_spans"), template
            ),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles, Jaccard threshold 0.85)."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack tokenised documents into 2048-token training sequences and return chunk positions."""
    return pack_documents(_read_documents(spark, folder), capacity=2048, with_ids=False)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
