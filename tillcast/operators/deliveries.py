"""Parsing and versioning of CSV files delivered by restaurants, stored as one row of text per delivery.

The files have no quoting: every comma separates fields, and lines end in LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    split,
    struct,
    substr,
    when,
)

from tillcast.functions.parsing import parse_count, parse_id, parse_money
from tillcast.functions.reuse import evaluate_once
from tillcast.operators.cleaning import filter_clean_sales, parse_sales
from tillcast.operators.demand import monthly_units
from tillcast.operators.ranking import get_last_per_key

# The CSV headers of sales and menu files.
SALES_HEADER = ("date", "item_id", "price", "item_count")
MENU_HEADER = ("id", "store_id", "name", "kcal", "cost")

MENU_ATTRIBUTES = ("store_id", "item_name", "kcal", "unit_cost")

LINES_PER_CHUNK = 5000

# Matches up to LINES_PER_CHUNK lines; the last may be unterminated. Possessive, so it never backtracks.
_LINE_CHUNK_PATTERN = rf"(?:[^\n]*+\n|[^\n]++){{1,{LINES_PER_CHUNK}}}+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_sales_lines(deliveries: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Parse sales files into one row per data line, with ``status`` ``ok``, ``bad_width`` or ``bad_id``.

    The raw sale columns are populated for ``ok`` lines. With ``keep_skipped``, skipped lines and
    empty deliveries also produce rows, with null ``line`` and ``status``.
    """
    item_id = parse_id(_get_field(1))
    status = (
        when(array_size("fields") != len(SALES_HEADER), "bad_width")
        .when(_get_field(1).isNotNull() & item_id.isNull(), "bad_id")
        .when(col("line").isNotNull(), "ok")
    )
    sale_fields = {
        "sale_date": _get_field(0),
        "item_id": item_id,
        "price": _get_field(2),
        "item_count": _get_field(3),
    }
    return _with_fields(
        _split_into_lines(deliveries, SALES_HEADER, keep_skipped), status, sale_fields
    )


def parse_menu_lines(deliveries: DataFrame) -> DataFrame:
    """Parse menu files into one row per data line, with a ``status`` and, if ``ok``, the item columns."""
    item_id = parse_id(_get_field(0))
    status = (
        when(array_size("fields") != len(MENU_HEADER), "bad_width")
        .when(item_id.isNull(), "bad_id")
        .otherwise("ok")
    )
    item_fields = {
        "item_id": item_id,
        "store_id": parse_id(_get_field(1)),
        "item_name": _get_field(2),
        "kcal": parse_count(_get_field(3)),
        "unit_cost": parse_money(_get_field(4)),
    }
    return _with_fields(_split_into_lines(deliveries, MENU_HEADER), status, item_fields)


def is_valid_line() -> Column:
    """Check whether a line has the expected number of fields and an acceptable id."""
    return col("status") == "ok"


def filter_non_empty(deliveries: DataFrame) -> DataFrame:
    """Return the name, id and timestamp of non-empty deliveries. An empty delivery counts as failed."""
    return deliveries.filter(col("csv_text") != "").drop("csv_text")


def aggregate_units_per_file(deliveries: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the clean lines of each sales delivery into monthly units."""
    clean_sales = filter_clean_sales(
        parse_sales(parse_sales_lines(deliveries).filter(is_valid_line()))
    )
    return monthly_units(clean_sales, items, by=["file_id"])


def aggregate_current_units(deliveries: DataFrame, items: DataFrame) -> DataFrame:
    """Return :func:`aggregate_units_per_file` without superseded deliveries or the ``file_id`` column."""
    current = current_deliveries(filter_non_empty(deliveries))
    return (
        aggregate_units_per_file(deliveries, items)
        .join(current, "file_id", "left_semi")
        .drop("file_id")
    )


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name; ties go to the higher file id."""
    return get_last_per_key(deliveries, ["file_name"], ["received_at", "file_id"])


def filter_newer_deliveries(deliveries: DataFrame, current: DataFrame) -> DataFrame:
    """Return the deliveries that have a new file name or supersede the ``current`` one of that name."""
    version = struct("received_at", "file_id")
    joined = deliveries.join(
        current.select("file_name", version.alias("in_force")), "file_name", "left"
    )
    return joined.filter(col("in_force").isNull() | (version > col("in_force"))).select(
        *deliveries.columns
    )


def get_current_menu(versions: DataFrame) -> DataFrame:
    """Return the latest version of each item. A version that is not from a delivery counts as oldest."""
    return get_last_per_key(
        versions, ["item_id"], ["received_at", "file_id", "line_no"]
    )


def diff_deliveries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the file ids added (``sign`` 1) or removed (-1) between two sets of current deliveries."""
    signed = after.select("file_id", lit(1).alias("sign")).union(
        before.select("file_id", lit(-1))
    )
    return (
        signed.groupBy("file_id")
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def classify_menu_changes(menu: DataFrame, original_menu: DataFrame) -> DataFrame:
    """Label each item of ``menu`` with an ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    attributes = struct(*MENU_ATTRIBUTES)
    before = col("before")
    outcome = (
        when(before.isNull(), "inserted")
        .when(before.eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    joined = menu.join(
        original_menu.select("item_id", attributes.alias("before")), "item_id", "left"
    )
    return joined.select("item_id", *MENU_ATTRIBUTES, outcome.alias("outcome"))


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Split each file into chunks of lines and repartition, so a large file is processed in parallel."""
    text = col("csv_text")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    chunks = regexp_extract_all(text, lit(_LINE_CHUNK_PATTERN), 0)
    exploded = deliveries.select(
        "*", posexplode_outer(chunks).alias("piece_no", "piece")
    )
    return exploded.drop("csv_text").repartition("file_id", "piece_no")


def _split_into_lines(
    deliveries: DataFrame, header: tuple[str, ...], keep_skipped: bool = False
) -> DataFrame:
    """Split files into lines numbered from 1, then skip empty lines and every occurrence of the header."""
    lines = (
        _split_into_chunks(deliveries)
        .select(
            "*", posexplode_outer(split("piece", r"\r?\n")).alias("position", "line")
        )
        .withColumn("line_no", col("piece_no") * LINES_PER_CHUNK + col("position") + 1)
        .withColumn("line", when(~col("line").isin("", ",".join(header)), col("line")))
        .drop("piece", "piece_no", "position")
    )
    if not keep_skipped:
        lines = lines.filter(col("line").isNotNull())
    return lines.withColumn("fields", evaluate_once(split("line", ",")))


def _with_fields(
    lines: DataFrame, status: Column, fields: dict[str, Column]
) -> DataFrame:
    with_status = lines.withColumn("status", evaluate_once(status))
    valid_fields = {
        name: when(is_valid_line(), value) for name, value in fields.items()
    }
    return with_status.withColumns(valid_fields).drop("fields")


def _get_field(index: int) -> Column:
    return nullif(get("fields", index), lit(""))
