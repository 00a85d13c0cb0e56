"""Detect benchmark contamination in training documents, and remove the matching spans or documents.

Each benchmark item is split into sliding word windows (n-grams), which are broadcast as a hash
index. Tasks look up every window of their documents and verify each match against the actual words,
so hash collisions cause neither false positives nor false negatives. The documents are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    lists,
    concat_ranges,
    run_starts,
    sorted_distinct,
    make_span_array,
    make_struct_array,
)
from ordermart.llm.columns import (
    SPANS_TYPE,
    nest_rows,
    covered_length,
    merge_spans,
    empty_spans,
    replace_spans,
    unnest_rows,
    unnest_with_text,
)
from ordermart.llm.runtime import map_sub_batches, make_text_udf
from ordermart.llm.words import ALPHANUMERIC_PATTERN, WordBatch, rolling_hashes
from ordermart.sources.scratch import Scratch, materialize

WINDOW_WORDS = 10
# Estimated index overhead per window, excluding the phrase itself.
_ENTRY_BYTES = 64
_WINDOW_SCHEMA = "hash long, length int, phrase binary, item_id string"
_MATCH_TYPE = f"struct<words:{SPANS_TYPE},spans:{SPANS_TYPE},item_ids:array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words in a matching window), ``hit_spans`` and ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, compared ignoring ASCII case. An item shorter than ``window_words`` is
    treated as a single window. Null and empty texts have no words. ``item_ids`` holds the distinct
    ids as sorted strings; an item with a null id is matched but not listed. Every document row is
    preserved, regardless of its id.

    An index larger than ``max_broadcast_bytes`` is sharded by hash, with one pass per shard.
    """
    spark = docs.sparkSession
    empty_matches = {
        "words": empty_spans(),
        "spans": empty_spans(),
        "item_ids": F.array(),
    }
    rows = nest_rows(docs, "text").withColumns(empty_matches)
    for shard, index in enumerate(
        _broadcast_window_indexes(benchmark, window_words, max_broadcast_bytes)
    ):
        if shard:
            rows = materialize(rows)
        scan_udf = make_text_udf(
            spark,
            partial(_scan_for_matches, index),
            f"n_words long, found {_MATCH_TYPE}",
        )
        rows = rows.withColumn("scan", scan_udf("text")).select(
            "row",
            "row.text",
            "scan.n_words",
            *(
                F.concat(name, f"scan.found.{name}").alias(name)
                for name in empty_matches
            ),
        )
    return unnest_rows(
        rows,
        n_words=F.col("n_words"),
        n_hit=covered_length(F.col("words")),
        hit_spans=merge_spans(F.col("spans")),
        item_ids=F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, unchanged."""
    return unnest_rows(
        find_contamination(nest_rows(docs, "text"), benchmark, **options).where(
            "n_hit = 0"
        )
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return all rows with the ``find_contamination`` spans removed. Null texts stay null."""
    scanned = find_contamination(nest_rows(docs, "text"), benchmark, **options)
    return unnest_with_text(
        scanned, replace_spans(F.col("text"), F.col("hit_spans"), "")
    )


def _broadcast_window_indexes(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the window index as one or more shards of up to roughly ``max_bytes`` each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    with Scratch(spark) as scratch:
        windows = map_sub_batches(
            items, partial(_extract_item_windows, window_words), _WINDOW_SCHEMA
        )
        windows = scratch.keep(windows.distinct())
        total_bytes = windows.agg(F.sum(F.length("phrase") + _ENTRY_BYTES)).first()[0]
        n_shards = math.ceil((total_bytes or 1) / max_bytes)
        for shard in range(n_shards):
            shard_windows = windows.where(
                F.pmod(F.xxhash64("hash", "item_id"), F.lit(n_shards)) == shard
            )
            yield spark.sparkContext.broadcast(
                _build_window_index(shard_windows.toArrow())
            )


def _build_window_index(windows: pa.Table) -> dict:
    """Build an inverted index from hashes to phrases, and from phrases to item indices.

    A phrase shared by many items, such as a prompt, is stored once, so it is verified once per hit.
    """
    windows = windows.sort_by([("hash", "ascending"), ("phrase", "ascending")])
    phrases = windows["phrase"].combine_chunks().dictionary_encode()
    items = windows["item_id"].combine_chunks().dictionary_encode("encode")
    item_offsets = np.flatnonzero(run_starts(phrases.indices.to_numpy()))
    hashes = windows["hash"].to_numpy()[item_offsets]
    phrase_offsets = np.flatnonzero(run_starts(hashes))
    return {
        "lengths": pc.unique(windows["length"]).to_pylist(),
        "hashes": pd.Index(hashes[phrase_offsets]),
        "phrase_bounds": np.append(phrase_offsets, len(hashes)),
        "phrases": phrases.dictionary,
        "item_bounds": np.append(item_offsets, len(windows)),
        "items": items.indices.to_numpy(),
        "item_ids": items.dictionary,
    }


def _extract_item_windows(window_words: int, items: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(items["text"], ALPHANUMERIC_PATTERN)
    hashes = words.hashes()
    window_lengths = np.minimum(words.counts, window_words)
    batches = []
    for length in range(1, window_words + 1):
        starts = words.windows(length)
        starts = starts[window_lengths[words.text_of[starts]] == length]
        columns = {
            "hash": rolling_hashes(hashes, length)[starts],
            "length": np.full(len(starts), length, np.int32),
            "phrase": words.phrases(starts, length).cast(pa.binary()),
            "item_id": items["item_id"].take(words.text_of[starts]),
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _scan_for_matches(known: Broadcast, texts: pa.Array) -> pa.Array:
    index = known.value
    words = WordBatch(texts, ALPHANUMERIC_PATTERN)
    hashes = words.hashes()
    bounds = index["phrase_bounds"]
    hits = [np.empty((3, 0), np.int64)]
    for length in index["lengths"]:
        starts = words.windows(length)
        hash_idx = index["hashes"].get_indexer(rolling_hashes(hashes, length)[starts])
        starts = starts[hash_idx >= 0]
        hash_idx = hash_idx[hash_idx >= 0]
        n_candidates = bounds[hash_idx + 1] - bounds[hash_idx]
        starts = np.repeat(starts, n_candidates)
        phrase_idx = concat_ranges(bounds[hash_idx], n_candidates)
        is_match = pc.equal(
            words.phrases(starts, length), index["phrases"].take(phrase_idx)
        )
        hits.append(
            np.stack([starts, starts + length, phrase_idx])[
                :, np.asarray(is_match, bool)
            ]
        )

    hits = np.concatenate(hits, axis=1)
    starts, ends, phrase_idx = hits[:, np.argsort(hits[0])]
    text_idx = words.text_of[starts]
    group_by_text = partial(lists, owner=text_idx, count=len(texts))
    matches = make_struct_array(
        words=group_by_text(
            make_span_array(
                starts - words.bounds[text_idx], ends - words.bounds[text_idx]
            )
        ),
        spans=group_by_text(make_span_array(*words.char_spans(starts, ends))),
        item_ids=_lookup_item_ids(index, text_idx, phrase_idx, len(texts)),
    )
    return make_struct_array(n_words=words.counts, found=matches)


def _lookup_item_ids(
    index: dict, text: np.ndarray, phrase: np.ndarray, count: int
) -> pa.ListArray:
    """Return the distinct ids of the matched benchmark items for each of the ``count`` texts."""
    bounds = index["item_bounds"]
    starts = np.flatnonzero(run_starts(text))

    def get_item_indices(phrase_idx: np.ndarray) -> np.ndarray:
        phrase_idx = sorted_distinct(phrase_idx)
        return sorted_distinct(
            index["items"][
                concat_ranges(
                    bounds[phrase_idx], bounds[phrase_idx + 1] - bounds[phrase_idx]
                )
            ]
        )

    # Process one text at a time to bound memory use by the index size. The first split is empty.
    items_per_text = [
        get_item_indices(phrase_idx) for phrase_idx in np.split(phrase, starts)
    ]
    text_idx = np.repeat(
        text[starts], [len(item_idx) for item_idx in items_per_text[1:]]
    )
    return lists(
        index["item_ids"].take(np.concatenate(items_per_text)), text_idx, count
    )
