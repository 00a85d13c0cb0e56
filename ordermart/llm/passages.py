"""Detect and deduplicate repeated passages in a corpus, keeping the first occurrence.

Uses a sparse suffix array. Instead of indexing every word, it indexes only the suffixes that start
at a minimiser (about one word in twenty) and whose leading words occur more than once. Suffixes are
sorted, adjacent ones are compared, and matches are extended in both directions. No match is missed,
because a sufficiently long passage has a minimiser at the same offset in every occurrence.

To handle skew, the suffixes of a very frequent anchor are sorted in several partitions, and the
first occurrences are then compared across partitions. Words are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import suffixes
from ordermart.llm.arrays import lists, run_starts, make_span_array
from ordermart.llm.columns import (
    SPANS_TYPE,
    nest_rows,
    covered_length,
    merge_spans,
    empty_spans,
    replace_spans,
    span,
    unnest_rows,
    unnest_with_text,
)
from ordermart.llm.runtime import (
    StepMaterializer,
    repartition_by_keys,
    map_sub_batches,
    make_text_udf,
)
from ordermart.llm.suffixes import WindowConfig, SortedSuffixes
from ordermart.llm.words import NON_WHITESPACE_PATTERN, WordBatch
from ordermart.operators.joins import Lookup, lookup
from ordermart.operators.sieve import split_possible_matches
from ordermart.sources.scratch import materialize

_DOCUMENT_KEYS = ["doc", "version"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "place"]
_ANCHOR_SCHEMA = (
    "doc long, version long, anchor long, place int, nearest int, furthest int"
)
_SUFFIX_SCHEMA = f"{_ANCHOR_SCHEMA}, part int, left binary, right binary"
_MATCH_SCHEMA = (
    "doc long, version long, start int, end int, is_later boolean, window long"
)
# Sentinel ``part`` value for anchors that are not split across partitions.
_UNSPLIT_PART = -1


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, part_suffixes: int = 4_096
) -> DataFrame:
    """Add ``n_repeated_words``, ``repeated_spans``, ``n_copied_words`` and ``copied_spans``.

    A word is repeated if it belongs to a sequence of ``min_words`` words that also occurs elsewhere
    in any document. It is copied if that other occurrence is earlier, ordered by id and position.
    Words are split on ASCII whitespace and compared ignoring ASCII case. ``part_suffixes`` is the
    target number of suffixes per anchor partition.

    Null, empty and too-short texts have no repeats. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document:
    they get the same result and do not count as copies of each other.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words.")
    spark = docs.sparkSession
    geometry = WindowConfig(min_words, max(min_words // 4, 1))
    doc_key = F.nvl(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
        "doc"
    )
    nested_df = nest_rows(docs, doc_key, F.xxhash64("text").alias("version"))
    texts_df = nested_df.select(*_DOCUMENT_KEYS, "row.text")
    with StepMaterializer(spark) as materializer:
        anchors_df = materializer.keep(
            map_sub_batches(
                texts_df, partial(_extract_anchors, geometry), _ANCHOR_SCHEMA
            )
        )
        repeated_anchors_df = materializer.keep(
            _find_repeated_anchors(anchors_df, part_suffixes, materializer)
        )
        sources_df, _ = split_possible_matches(
            texts_df, repeated_anchors_df.select(*_DOCUMENT_KEYS)
        )
        sources_df = sources_df.join(
            repeated_anchors_df, _DOCUMENT_KEYS
        ).dropDuplicates(_DOCUMENT_KEYS)
        suffixes_df = repartition_by_keys(
            map_sub_batches(
                sources_df, partial(_extract_suffixes, geometry), _SUFFIX_SCHEMA
            ),
            "anchor",
            "part",
        )
        sorted_df = suffixes_df.sortWithinPartitions("anchor", "part", "right")
        matches_df = materializer.keep(
            sorted_df.mapInArrow(
                partial(_match_suffix_batches, geometry), _MATCH_SCHEMA
            )
        )
        spans_df = materialize(_aggregate_word_spans(matches_df))

    candidates_df, unmatched_df = split_possible_matches(
        nested_df, spans_df.select(*_DOCUMENT_KEYS)
    )
    char_spans_udf = make_text_udf(spark, _to_char_spans, SPANS_TYPE)
    result_cols, default_cols = {}, {}
    for kind in ("repeated", "copied"):
        word_spans = F.nvl(F.col(kind), empty_spans())
        result_cols |= {
            f"n_{kind}_words": covered_length(word_spans),
            f"{kind}_spans": char_spans_udf("row.text", word_spans),
        }
        default_cols |= {f"n_{kind}_words": F.lit(0), f"{kind}_spans": empty_spans()}
    joined_df = candidates_df.join(spans_df, _DOCUMENT_KEYS, "left")
    return unnest_rows(joined_df, **result_cols).union(
        unnest_rows(unmatched_df, **default_cols)
    )


def remove_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the copied spans found by ``find_repeated_passages``, preserving rows and nulls."""
    annotated_df = find_repeated_passages(nest_rows(docs, "doc_id", "text"), **options)
    return unnest_with_text(
        annotated_df, replace_spans(F.col("row.text"), F.col("copied_spans"), "")
    )


def _find_repeated_anchors(
    anchors_df: DataFrame, part_suffixes: int, materializer: StepMaterializer
) -> DataFrame:
    """Collect each document's repeated ``anchors``, salting frequent ones across partitions."""
    counts_df = materializer.keep(
        anchors_df.groupBy("anchor").count().filter("count > 1")
    )
    num_partitions = F.ceil(F.col("count") / part_suffixes)
    salt = (
        F.when(num_partitions > 1, F.pmod(F.xxhash64(*_POSITION_KEYS), num_partitions))
        .otherwise(_UNSPLIT_PART)
        .cast("int")
    )
    anchor = F.struct("anchor", "place", "nearest", "furthest", salt.alias("part"))
    by_document = lookup(anchors_df, Lookup(counts_df, ["anchor"])).groupBy(
        *_DOCUMENT_KEYS
    )
    return by_document.agg(F.collect_set(anchor).alias("anchors"))


def _aggregate_word_spans(matches_df: DataFrame) -> DataFrame:
    """Merge matches into ``repeated`` and ``copied`` word spans for each document."""
    # Each word window has at most one row per anchor partition.
    window_spec = Window.partitionBy("window")
    cross_partition_df = matches_df.filter("window IS NOT NULL").withColumns(
        {
            "parts": F.count("*").over(window_spec),
            "is_later": F.row_number().over(
                window_spec.orderBy(*_DOCUMENT_KEYS, "start")
            )
            > 1,
        }
    )
    confirmed_df = matches_df.filter("window IS NULL").union(
        cross_partition_df.filter("parts > 1").drop("parts")
    )
    word_span = span(F.col("start"), F.col("end"))
    return confirmed_df.groupBy(*_DOCUMENT_KEYS).agg(
        merge_spans(F.collect_list(word_span)).alias("repeated"),
        merge_spans(F.collect_list(F.when(F.col("is_later"), word_span))).alias(
            "copied"
        ),
    )


def _extract_anchors(geometry: WindowConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(docs["text"], NON_WHITESPACE_PATTERN)
    word_idx, anchor, nearest, furthest = suffixes.find_minimisers(words, geometry)
    text_idx = words.text_of[word_idx]
    int32_cols = {
        "place": word_idx - words.bounds[text_idx],
        "nearest": nearest,
        "furthest": furthest,
    }
    return pa.record_batch(
        {name: docs[name].take(text_idx) for name in _DOCUMENT_KEYS}
        | {"anchor": anchor}
        | {name: values.astype(np.int32) for name, values in int32_cols.items()}
    )


def _extract_suffixes(geometry: WindowConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(docs["text"], NON_WHITESPACE_PATTERN)
    text_idx = pc.list_parent_indices(docs["anchors"]).to_numpy()
    anchors = docs["anchors"].flatten()
    anchor, position, nearest, furthest, part = (
        field.to_numpy() for field in anchors.flatten()
    )
    contexts = suffixes.extract_contexts(
        words, words.bounds[text_idx] + position, nearest, furthest, geometry
    )
    left, right = (
        pa.array(context.view(f"V{4 * context.shape[1]}").ravel().tolist(), pa.binary())
        for context in contexts
    )
    return pa.record_batch(
        {name: docs[name].take(text_idx) for name in _DOCUMENT_KEYS}
        | {"anchor": anchor}
        | {"place": position, "nearest": nearest, "furthest": furthest, "part": part}
        | {"left": left, "right": right}
    )


def _match_suffix_batches(
    geometry: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match sorted suffixes, buffering the last group of each batch until it is complete."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(_group_starts(batch))[-1]
        if last_group_start:
            yield from _match_suffixes(geometry, batch[:last_group_start])
        pending = batch[last_group_start:]
    if pending is not None:
        yield from _match_suffixes(geometry, pending)


def _group_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(batch["anchor"].to_numpy(), batch["part"].to_numpy())


def _match_suffixes(
    geometry: WindowConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield repeated word spans, plus hashed windows that may match in another partition."""
    doc, version, position, nearest, furthest, part = (
        batch[name].to_numpy()
        for name in (*_POSITION_KEYS, "nearest", "furthest", "part")
    )
    left, right = (
        np.frombuffer(b"".join(batch[side].to_numpy(False)), np.uint32).reshape(
            len(batch), -1
        )
        for side in ("left", "right")
    )
    rank = np.argsort(np.lexsort([position, version, doc]))
    suffix_array = SortedSuffixes(
        np.cumsum(_group_starts(batch)), rank, nearest, furthest, left, right
    )
    is_repeated, is_later = suffixes.extend_matches(suffix_array, geometry)

    def build_match_batch(
        row_idx: np.ndarray,
        max_offset: np.ndarray,
        min_offset: np.ndarray,
        is_copy: bool,
        window_hashes=None,
    ):
        return pa.record_batch(
            {
                "doc": doc[row_idx],
                "version": version[row_idx],
                "start": (position[row_idx] - max_offset).astype(np.int32),
                "end": (position[row_idx] - min_offset + geometry.window_words).astype(
                    np.int32
                ),
                "is_later": np.full(len(row_idx), is_copy),
                "window": (
                    pa.nulls(len(row_idx), pa.int64())
                    if window_hashes is None
                    else window_hashes
                ),
            }
        )

    # Every window of a suffix contains its anchor, so the matched windows form one contiguous span.
    for mask, is_copy in ((is_repeated & ~is_later, False), (is_later, True)):
        row_idx = np.flatnonzero(mask.any(axis=1))
        max_offset = geometry.reach - mask[row_idx, ::-1].argmax(axis=1)
        yield build_match_batch(
            row_idx, max_offset, mask[row_idx].argmax(axis=1), is_copy
        )

    offsets = np.arange(geometry.reach + 1)
    is_first_in_partition = (
        ~is_later & (nearest[:, None] <= offsets) & (offsets <= furthest[:, None])
    )
    salted_idx = np.flatnonzero(
        (part != _UNSPLIT_PART) & is_first_in_partition.any(axis=1)
    )
    row_idx, offsets = np.nonzero(is_first_in_partition[salted_idx])
    hashes = suffixes.window_hashes(suffix_array, salted_idx, geometry)
    yield build_match_batch(
        salted_idx[row_idx], offsets, offsets, False, hashes[row_idx, offsets]
    )


def _to_char_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    words = WordBatch(texts, NON_WHITESPACE_PATTERN)
    text_idx = pc.list_parent_indices(word_spans).to_numpy()
    start, end = (
        words.bounds[text_idx] + field.to_numpy()
        for field in word_spans.flatten().flatten()
    )
    return lists(make_span_array(*words.char_spans(start, end)), text_idx, len(texts))
