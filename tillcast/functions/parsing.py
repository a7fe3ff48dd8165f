"""Strict parsers for string columns. Malformed values become null.

Spark's casts are more lenient: they accept ``2020-07`` as a date and ``1e3`` as a number. Each
parser therefore validates the format first and leaves range checks and rounding to the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

_ISO_DATE_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)\z"
_INTEGER_PATTERN = r"\A-?\d++\z"


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date in the years 1000 to 9999, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal number as ``decimal(10,2)``, rounding half away from zero."""
    return _parse_decimal(text, "decimal(10,2)")


def parse_count(text: Column) -> Column:
    """Parse a plain decimal number as a 32-bit integer, rounding half away from zero."""
    return _parse_decimal(text, "decimal(10,0)").try_cast("int")


def parse_id(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer. Spaces are not allowed."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast(decimal_type))
