"""Approximate clean-sales aggregates using mergeable sketches: one scan, and only sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
    year,
)

from tillcast.functions.months import month_of

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_yearly_quantiles(
    sales_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate yearly price and item count quantiles, with relative rank error at most ``rank_error``."""
    columns = ("price", "item_count")

    def summarize_column(name: str) -> Column:
        estimates = percentile_approx(
            name, list(QUANTILES.values()), math.ceil(1 / rank_error)
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            F.min(name).alias("min_value"),
            *(estimates[index].alias(label) for index, label in enumerate(QUANTILES)),
            F.max(name).alias("max_value"),
        )

    return (
        sales_df.select(
            year("sale_date").alias("year"), *(col(c).cast("double") for c in columns)
        )
        .groupBy("year")
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select("year", inline("summaries"))
        .filter(col("n") > 0)
    )


def active_items(sales_df: DataFrame) -> DataFrame:
    """Estimate distinct items and item-days with a sale per month, then merge the sketches per year."""
    sketch_inputs = {
        "active_items": col("item_id"),
        "active_item_days": xxhash64("item_id", "sale_date"),
    }
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"), trunc("month", grain).alias("period_start")
            )
            for grain in ("month", "year")
        )
    )
    return (
        sales_df.filter(col("item_count") > 0)
        .groupBy(month_of("sale_date").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .select("*", inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                _estimate_cardinality(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def find_frequent_items(sales_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return every item with at least ``min_support`` of a year's rows, and none with under half of that.

    The frequent-items sketch is sized to keep its error well under a quarter of ``min_support``,
    and the filter threshold is the midpoint of the two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(100 / min_support)
    return (
        sales_df.groupBy(year("sale_date").alias("year"))
        .agg(
            count("*").alias("year_rows"),
            expr(f"approx_top_k(item_id, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
        .select("year", "year_rows", inline("leaders").alias("item_id", "est_rows"))
        .filter(col("est_rows") >= 0.75 * min_support * col("year_rows"))
        .select("year", "item_id", "year_rows", "est_rows")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality from the HLL registers only.

    A sketch also holds state that depends on insertion order; a union with itself discards that state.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
