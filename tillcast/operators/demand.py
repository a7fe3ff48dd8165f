"""Aggregation of clean sales into units per item and month.

*Monthly units* use the internal schema: ``item_id, store_id, month_start, units`` with 64-bit sums.
The *demand table* uses the published schema: ``year, month, item_id, store_id, monthly_units_sold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    grouping,
    inline,
    lag,
    lit,
    month,
    raise_error,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tillcast.functions.months import month_from_parts, month_index, month_of
from tillcast.operators.partitioning import join_dimension
from tillcast.timeline import MONTHS_PER_YEAR

DEMAND_COLUMNS = ("year", "month", "item_id", "store_id", "monthly_units_sold")
GRAINS = ("month", "quarter", "year")


def with_year_and_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add the ``year`` and ``month`` of ``date_col``."""
    return df.withColumns({"year": year(date_col), "month": month(date_col)})


def with_store(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Add the item's ``store_id`` to each sale. Sales of items that are not on the menu are dropped."""
    return join_dimension(sales, items.select("item_id", "store_id"), "item_id")


def with_store_name(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``store_name``, which is null where the store is null or unknown."""
    return join_dimension(
        df, stores.select("store_id", "store_name"), "store_id", "left"
    )


def aggregate_monthly(
    clean_sales: DataFrame,
    measures: Sequence[Column] = (),
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Sum the units of each item id per calendar month. Months without sales are omitted.

    ``measures`` are additional aggregates, and ``by`` lists additional grouping columns.
    """
    grouped = clean_sales.groupBy(
        "item_id", month_of("sale_date").alias("month_start"), *by
    )
    return grouped.agg(F.sum("item_count").alias("units"), *measures)


def monthly_units(
    clean_sales: DataFrame,
    items: DataFrame,
    measures: Sequence[Column] = (),
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the :func:`aggregate_monthly` totals of menu items, with their ``store_id``.

    Aggregating before the join avoids skew: even a best seller is reduced to one row per month.
    """
    return aggregate_monthly(clean_sales, measures, by).join(
        items.select("item_id", "store_id"), "item_id"
    )


def to_demand_table(monthly: DataFrame, narrow: bool = True) -> DataFrame:
    """Convert monthly units to the published schema.

    If ``narrow``, units are cast to 32 bits, and overflow fails the job regardless of ANSI mode.
    """
    units = col("units")
    if narrow:
        overflow_message = format_string(
            "Item %d sold %d units in the month of %s, which exceeds 32 bits",
            "item_id",
            units,
            col("month_start").cast("string"),
        )
        units = coalesce(units.try_cast("int"), raise_error(overflow_message))
    with_date_parts = with_year_and_month(monthly, "month_start")
    return with_date_parts.withColumn("monthly_units_sold", units).select(
        *DEMAND_COLUMNS
    )


def from_demand_table(demand: DataFrame) -> DataFrame:
    """Convert a demand table to the internal schema."""
    return with_month_start(demand).select(
        "item_id",
        "store_id",
        "month_start",
        col("monthly_units_sold").cast("long").alias("units"),
    )


def with_month_start(demand: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of each row's ``year`` and ``month``."""
    return demand.withColumn("month_start", month_from_parts("year", "month"))


def with_month_index(demand: DataFrame) -> DataFrame:
    """Add ``month_start`` and ``row_no``, which numbers each item's observed months from 1."""
    item_window = Window.partitionBy("item_id").orderBy("month_start")
    return with_month_start(demand).withColumn("row_no", row_number().over(item_window))


def count_months_per_item(monthly: DataFrame) -> DataFrame:
    """Count the observed months of each item."""
    return monthly.groupBy("item_id").agg(count("*").alias("months_observed"))


def growth(current_col: str, previous_col: str) -> Column:
    """Compute the relative change; null if the previous value is null or 0."""
    return try_divide(col(current_col) - col(previous_col), col(previous_col))


def roll_up(monthly: DataFrame) -> DataFrame:
    """Roll up units and item counts to store and chain level by month, quarter and year, with YoY growth."""
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"),
                trunc("month_start", grain).alias("period_start"),
            )
            for grain in GRAINS
        )
    )
    # Each item belongs to one store, so counting only its first month in a period gives a distinct count.
    previous_month = lag("month_start").over(
        Window.partitionBy("item_id").orderBy("month_start")
    )
    is_first_in_period = col("previous").isNull() | (
        col("previous") < col("period_start")
    )
    period_cols = ["grain", "period_start"]
    totals = (
        monthly.withColumn("previous", previous_month)
        .select("store_id", "units", "previous", inline(periods))
        .withColumn("opens_period", is_first_in_period)
        .groupingSets(
            [["store_id", *period_cols], period_cols], "store_id", *period_cols
        )
        .agg(
            when(grouping("store_id") == 0, "store").otherwise("chain").alias("scope"),
            F.sum("units").alias("units"),
            count_if("opens_period").alias("n_items"),
        )
    )
    year_ago_window = (
        Window.partitionBy("scope", "store_id", "grain")
        .orderBy(month_index("period_start"))
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    return totals.select(
        "scope",
        "store_id",
        *period_cols,
        "units",
        "n_items",
        F.max("units").over(year_ago_window).alias("units_year_ago"),
    ).withColumn("growth", growth("units", "units_year_ago"))
