"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names that may collide with input columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "score",
        "secrets",
        "version",
        "count",
        "start",
        "words",
        "spans",
        "n_words",
        "key",
    ),
    *(
        "size",
        "kept",
        "group",
        "offset",
        "digest",
        "payload",
        "entry",
        "doc",
        "_salt",
        "a.b",
    ),
)
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def make_text(n_words: int, seed: object) -> str:
    """Generate text from random synthetic words, some with non-ASCII characters."""
    rng = random.Random(repr(seed))
    syllables = [a + b for a in "bdfgklmnprstvß" for b in "aeiouyé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(repr(seed))
    words = text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = make_text(1, (seed, i))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with null, empty, long and duplicate texts, and null, negative and duplicate IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "\ufeff𝒜 \u212a İ\u00a0x\x00y ＜"),
        (-5, make_text(30_000, "long")),
        (-6, "x" * 100_000),
        (-7, make_text(60, "twice")),
        (-7, make_text(60, "twice")),
        (-8, make_text(60, "one id")),
        (-8, make_text(60, "two texts")),
        (None, make_text(60, "no id")),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding metadata and conflicting columns."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    metadata = {
        "lang": F.lit("en"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3).withColumns(metadata)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def normalize_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Convert rows to nested tuples and sort them in a deterministic, null-safe order."""

    def to_nested_tuple(value):
        return (
            tuple(map(to_nested_tuple, value))
            if isinstance(value, list | tuple)
            else value
        )

    return sorted(map(to_nested_tuple, rows), key=repr)
