"""Test date, number and CSV parsing against plain Python. All inputs are synthetic."""

from __future__ import annotations

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.csv import field_value, split_fields, split_header
from ordermart.functions.parsing import folded, read_date, parse_number

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
numerals = st.from_regex(r" {0,2}[+-]?[0-9]{0,11}\.?[0-9]{0,7} {0,2}", fullmatch=True)
numeral_like = numerals | st.text("0123456789+-., eE\t", max_size=8)


def evaluate(spark, column_fn, texts: list[str | None]) -> list:
    df = spark.range(1).select(
        F.explode(F.lit(texts).cast("array<string>")).alias("text")
    )
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


def reference_parse_decimal(text: str, whole_digits: int) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=60))
    return value if abs(value) < 10**whole_digits else None


def reference_parse_int(text: str) -> int | None:
    is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", text)
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


def reference_parse_fields(line: str) -> list[str] | None:
    """Return the CSV fields, or None if no choice of field quoting reproduces the line."""
    fields = next(csv.reader([line])) or [""]
    quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    variants = [
        [quoted] if set(field) & set('",') else [quoted, field]
        for field, quoted in zip(fields, quoted_fields, strict=True)
    ]
    return (
        fields if any(",".join(parts) == line for parts in product(*variants)) else None
    )


@pytest.mark.parametrize("whole_digits", [1, 8])
@few_examples
@given(texts=st.lists(numeral_like, min_size=100, max_size=150))
def test_decimal_parsing_matches_reference(spark, whole_digits, texts):
    data_type = f"decimal({whole_digits + 4},4)"
    actual = evaluate(spark, lambda text: parse_number(text, data_type), texts)
    assert actual == [reference_parse_decimal(text, whole_digits) for text in texts]


@few_examples
@given(texts=st.lists(numeral_like, min_size=100, max_size=150))
def test_integer_parsing_matches_reference(spark, texts):
    texts = [
        *texts,
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "٣",
        "1\n",
    ]
    actual = evaluate(spark, lambda text: parse_number(text, "int"), texts)
    assert actual == [reference_parse_int(text) for text in texts]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_very_long_numeric_strings(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    texts = [
        "0" * 60 + "1.5",
        "0." + "0" * 60,
        "1." + "9" * 60,
        "9" * 60,
        "-0.00004" + "9" * 50,
    ]
    actual = evaluate(spark, lambda text: parse_number(text, "decimal(12,4)"), texts)
    assert actual == [Decimal("1.5"), 0, 2, None, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_dates_in_supported_formats(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid_dates = {
        "2016-02-29": date(2016, 2, 29),
        "  2016-02-29 ": date(2016, 2, 29),
        "3/7/2016": date(2016, 3, 7),
        " 03/07/2016 ": date(2016, 3, 7),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "12/31/9999": date(9999, 12, 31),
    }
    invalid_dates = [
        "2015-02-29",
        "1900-02-29",
        "0000-01-01",
        "1/1/0000",
        "13/1/2016",
        "0/1/2016",
    ]
    invalid_formats = [
        None,
        "",
        "2016",
        "2016-2-3",
        "1/1/16",
        "2016-03-04T00:00",
        "\t2016-03-04",
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates + invalid_formats)
    assert evaluate(spark, read_date, list(expected)) == list(expected.values())


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    split_df = spark.createDataFrame(zip(lines), "line string").withColumn(
        "fields", split_fields(F.col("line"))
    )
    values = F.array(*(field_value("fields", index) for index in range(8)))
    actual = split_df.select("line", F.slice(values, 1, F.array_size("fields")))
    for line, fields in actual.collect():
        expected = reference_parse_fields(line)
        assert fields == (expected and [field or None for field in expected]), line


def test_splits_long_line_with_escaped_quotes(spark):
    line = '"' + '""x' * 100_000 + '",end'
    assert evaluate(spark, lambda text: F.size(split_fields(text)), [line]) == [2]


def test_split_header_strips_one_bom_and_one_carriage_return(spark):
    actual = evaluate(spark, split_header, ['﻿"a",b\r', "﻿﻿a\r\r", '"a', None])
    assert actual == [["a", "b"], ["﻿a\r"], [], []]


def test_case_folding_preserves_leading_spaces_and_accents(spark):
    assert evaluate(spark, folded, ["ÄB  ", " Ab", "Ab\t"]) == ["äb", " ab", "ab\t"]
