"""Strict CSV line parsing.

Spark's CSV parser guesses how to repair stray and unclosed quotes, which silently shifts values
into the wrong columns. This parser requires each field to be fully quoted or contain no quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on any input.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED}"|{_UNQUOTED})'
_VALID_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Matches a field and its trailing comma in a valid line, capturing it without enclosing quotes.
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED}|{_UNQUOTED})"?,'

_TRAILING_CARRIAGE_RETURN = r"\r\z"
_BYTE_ORDER_MARK = r"^\x{FEFF}"


def split_fields(line: Column) -> Column:
    """Split a line into fields to read with ``field_value``; null if its quoting is malformed.

    A single trailing carriage return is treated as part of the line ending and stripped.
    """
    text = F.when(
        line.endswith("\r"), F.regexp_replace(line, _TRAILING_CARRIAGE_RETURN, "")
    )
    text = text.otherwise(line)
    return F.when(~line.contains('"'), F.split(text, ",")).when(
        text.rlike(_VALID_LINE),
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_CONTENT)),
    )


def field_value(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index with doubled quotes unescaped, or null if empty."""
    field = F.get(fields, index)
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def split_header(line: Column) -> Column:
    """Split a header into column names; an empty array if it is null or has malformed quoting."""
    return F.coalesce(
        split_fields(F.regexp_replace(line, _BYTE_ORDER_MARK, "")), F.array()
    )
