"""Parsing and cleaning of sales records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillcast.functions.parsing import parse_count, parse_date, parse_money
from tillcast.functions.reuse import evaluate_once

# The parser for each string column of the raw sales data.
PARSERS = {"sale_date": parse_date, "price": parse_money, "item_count": parse_count}


def parse_sales(raw_sales: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the date, price and count strings into typed columns; other columns pass through.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """
    parse = _parse_column_or_raise if strict else _parse_column
    return raw_sales.withColumns({name: parse(name) for name in PARSERS})


def is_unparseable(name: str) -> Column:
    """Check whether the raw column ``name`` is non-null but parses to null."""
    return col(name).isNotNull() & _parse_column(name).isNull()


def has_invalid_count() -> Column:
    """Check whether a parsed sale has a null or negative count. Zero is valid."""
    return col("item_count").isNull() | (col("item_count") < 0)


def is_clean() -> Column:
    """Check whether a parsed sale has a date, an item id and a valid count. Never null."""
    return (
        col("sale_date").isNotNull() & col("item_id").isNotNull() & ~has_invalid_count()
    )


def filter_clean_sales(parsed_sales: DataFrame) -> DataFrame:
    """Return the clean sales. Duplicates, anomalous prices and items missing from the menu are kept."""
    for name in ("sale_date", "item_count"):
        parsed_sales = parsed_sales.withColumn(name, evaluate_once(name))
    return parsed_sales.filter(is_clean())


def _parse_column(name: str) -> Column:
    return PARSERS[name](col(name))


def _parse_column_or_raise(name: str) -> Column:
    message = concat(lit(f"Unreadable {name}: '"), name, lit("'"))
    return coalesce(
        _parse_column(name), when(col(name).isNotNull(), raise_error(message))
    )
