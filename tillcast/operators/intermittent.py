"""Demand pattern classification and Croston's method for intermittent demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    col,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from tillcast.functions.arrays import indices, square, total
from tillcast.functions.reuse import expand_struct_once

# Demand is intermittent above an average demand interval of 1.32 months, and erratic above a squared
# coefficient of variation of 0.49 in demand size (Syntetos, Boylan and Croston, 2005).
INTERMITTENT_PERCENT = 132
ERRATIC_PERCENT = 49


def with_demand_pattern(series: DataFrame) -> DataFrame:
    """Add ``pattern``: ``smooth``, ``erratic``, ``intermittent``, ``lumpy`` (both) or ``unsold``.

    Classification uses ``months_per_sale`` and ``cv2``, the squared coefficient of variation of nonzero demand.
    """
    n_positive = col("n_positive")
    units = total(col("ys"))
    scaled_variance = n_positive * total(col("ys"), square) - square(units)
    is_erratic = 100 * scaled_variance > ERRATIC_PERCENT * square(units)
    pattern = (
        when(n_positive == 0, "unsold")
        .when(_is_intermittent(), when(is_erratic, "lumpy").otherwise("intermittent"))
        .otherwise(when(is_erratic, "erratic").otherwise("smooth"))
    )
    return series.withColumn(
        "n_positive", array_size(F.filter("ys", lambda y: y > 0))
    ).withColumns(
        {
            "months_per_sale": try_divide("n", n_positive),
            "cv2": try_divide(greatest(scaled_variance, lit(0.0)), square(units)),
            "pattern": pattern,
        }
    )


def fit_croston(series: DataFrame, horizon: int, alpha: float = 0.1) -> DataFrame:
    """Fit Croston's method to the intermittent series, smoothing demand size and interval separately.

    Adds ``n_positive``, ``mean_size``, ``mean_interval`` and ``yhat_path``, a flat forecast of size / interval.
    """

    def build_state(
        n_positive: Column, last_sale: Column, size: Column, interval: Column
    ) -> Column:
        return struct(
            n_positive.alias("n_positive"),
            last_sale.alias("last_sale"),
            size.alias("mean_size"),
            interval.alias("mean_interval"),
        )

    def update_state(state: Column, t: Column) -> Column:
        def smooth(field: str, value: Column) -> Column:
            return state[field] + when(state["n_positive"] == 0, 1).otherwise(alpha) * (
                value - state[field]
            )

        y, month = col("ys")[t], t + 1
        updated_state = build_state(
            state["n_positive"] + 1,
            month,
            smooth("mean_size", y),
            smooth("mean_interval", month - state["last_sale"]),
        )
        return when(y > 0, updated_state).otherwise(state)

    initial_state = build_state(lit(0), lit(0), lit(0.0), lit(0.0))
    demand_rate = try_divide("mean_size", "mean_interval")
    return (
        series.select(
            "*",
            expand_struct_once(
                aggregate(indices(col("n")), initial_state, update_state)
            ),
        )
        .filter(_is_intermittent())
        .withColumn("yhat_path", array_repeat(demand_rate, horizon))
    )


def _is_intermittent() -> Column:
    n_positive = col("n_positive")
    return (n_positive >= 1) & (100 * col("n") > INTERMITTENT_PERCENT * n_positive)
