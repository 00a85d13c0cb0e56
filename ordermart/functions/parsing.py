"""Strictly parse dates and numbers from strings, returning null for invalid input.

``try_cast`` alone is too lenient for financial data: it accepts ``1.2E+02`` as a number and
``2016`` as a date. A regex therefore validates the format, and the cast validates the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats, each allowing leading and trailing spaces. Year 0 is rejected.
_ISO_DATE = r"^ *+(?!0000)\d{4}-\d\d-\d\d *+\z"
_MONTH_FIRST_DATE = r"^ *+(\d\d?)/(\d\d?)/(?!0000)(\d{4}) *+\z"
_INTEGER = r"^ *+[+-]?\d++ *+\z"
_NUMERAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"


def read_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd`` or ``M/d/yyyy`` format."""
    normalized = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return normalized.try_cast("date")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number as SQL type ``data_type``, rounding extra decimals half away from zero."""
    pattern = _NUMERAL if data_type.startswith("decimal") else _INTEGER
    return F.when(text.rlike(pattern), text).try_cast(data_type)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a date or number as SQL type ``data_type``."""
    return read_date(text) if data_type == "date" else parse_number(text, data_type)


def folded(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces to match a case-insensitive database collation."""
    return F.lower(F.rtrim(text))
