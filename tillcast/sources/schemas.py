"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

RAW_SALES = (
    StructType()
    .add("sale_date", StringType())
    .add("item_id", LongType())
    .add("price", StringType())
    .add("item_count", StringType())
    .add("loaded_at", TimestampNTZType())
)

MENU_ITEMS = (
    StructType()
    .add("item_id", LongType())
    .add("store_id", LongType())
    .add("item_name", StringType())
    .add("kcal", IntegerType())
    .add("unit_cost", DecimalType(10, 2))
)

RESTAURANTS = StructType().add("store_id", LongType()).add("store_name", StringType())

DELIVERIES = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("received_at", TimestampNTZType())
    .add("csv_text", StringType())
)

INPUT_SCHEMAS = {
    "raw_sales": RAW_SALES,
    "menu_items": MENU_ITEMS,
    "restaurants": RESTAURANTS,
    "sales_files": DELIVERIES,
    "menu_files": DELIVERIES,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"Table {table}: {'; '.join(mismatches)}")
