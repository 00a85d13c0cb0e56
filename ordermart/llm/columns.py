"""Column expressions for arrays and text spans, all subquadratic in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"

# Prepended to each substring so that decoding does not mistake a leading U+FEFF for a BOM.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(*values: Column, body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value only once per row.

    Otherwise Spark re-evaluates an expression referenced in a lambda for every array element.
    """
    names = [f"value{i}" for i in range(len(values))]
    bindings = F.struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )
    return F.transform(
        F.array(bindings), lambda row: body(*(row[name] for name in names))
    )[0]


def nest_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and nest each full row in a ``row`` struct to avoid name collisions."""
    return df.select(*columns, F.struct("*").alias("row"))


def unnest_rows(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Reverse ``nest_rows`` and add ``new_cols``, overwriting columns of the same name."""
    names = df.schema["row"].dataType.names
    row_cols = [
        new_cols.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *row_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes by doubling the stride on each pass."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, add_shifted)

    return let(numbers, body=scan)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge(starts: Column, ends: Column) -> Column:
        # With both arrays sorted, there is a gap wherever a start exceeds the previous end.
        def has_gap_before(i: Column) -> Column:
            return F.nvl(F.get(starts, i) > F.get(ends, i - 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: has_gap_before(i)),
            F.filter(ends, lambda _, i: has_gap_before(i + 1)),
            span,
        )

    return let(
        spans,
        body=lambda arr: let(
            F.sort_array(arr.start), F.sort_array(arr.end), body=merge
        ),
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""
    return total(F.transform(merge_spans(spans), lambda s: s.end - s.start))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text. Fixed-width UTF-32 avoids scanning from the start for each span."""

    def decode_span(encoded: Column, text_span: Column) -> Column:
        data = F.substring(
            encoded, 4 * text_span.start + 1, 4 * (text_span.end - text_span.start)
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), data), "UTF-32")

    return let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        spans,
        body=lambda encoded, arr: F.transform(arr, lambda s: decode_span(encoded, s)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each with ``replacement``. Text without spans is unchanged."""

    def replace(source: Column, merged: Column) -> Column:
        starts = F.array_prepend(merged.end, 0)
        ends = F.array_append(merged.start, F.length(source))
        gap_texts = extract_span_texts(source, F.zip_with(starts, ends, span))
        return F.when(
            F.size(merged) > 0, F.array_join(gap_texts, replacement)
        ).otherwise(source)

    return let(text, merge_spans(spans), body=replace)


def match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``token`` of each leftmost non-overlapping regex match."""

    def locate_matches(source: Column, tokens: Column) -> Column:
        gaps = F.slice(F.split(source, pattern), 1, F.size(tokens))
        lengths = F.zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        ends = F.when(F.size(tokens) > 0, prefix_sums(lengths)).otherwise(F.array())
        return F.zip_with(
            tokens,
            ends,
            lambda token, end: span(end - F.length(token), end).withField(
                "token", token
            ),
        )

    return let(text, F.regexp_extract_all(text, F.lit(pattern), 0), body=locate_matches)


def unnest_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unnest documents with a new ``text``, updating any integer ``n_chars`` where text changed."""
    df = df.select("row", text.alias("text"))
    new_cols = {"text": F.col("text")}
    if dict(df.select("row.*").dtypes).get("n_chars") in ("int", "bigint"):
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        new_cols["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unnest_rows(df, **new_cols)
