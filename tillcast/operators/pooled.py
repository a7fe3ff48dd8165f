"""A pooled regression trained on all series, as a challenger to the per-series models.

Its features are baseline forecasts: a trailing mean, and the target month of prior years scaled by
the ratio of that trailing mean to its value in those years. The regression learns their blend weights.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)

from tillcast.functions.arrays import total
from tillcast.operators.series import unpack
from tillcast.timeline import MONTHS_PER_YEAR

# Trailing window lengths in months, one per feature pair, and seasonal lags in years.
WINDOWS = (1, 6, 12)
YEAR_LAGS = (1, 2, 3, 4)
N_FEATURES = 2 * len(WINDOWS)

# A prior year is used only if the series had this many months of history at the same point of that year.
_MIN_PRIOR_MONTHS = 3
_MAX_GROWTH = 3.0


def build_features(series: DataFrame, horizon: int) -> DataFrame:
    """Build one row per series, origin month and ``horizon``, with the ``inputs`` known at that origin.

    Every month is a forecast origin, and ``is_last`` marks the final one. ``target`` is null past the end of
    the series. Features are looked up within the packed row, which avoids a sort and a shuffle.
    """
    position = col("position")
    months_ahead = col("horizon")
    n_prior_years = floor((position + 1 - _MIN_PRIOR_MONTHS) / MONTHS_PER_YEAR)

    def compute_trailing_means(window: int) -> Column:
        def compute_window_mean(_: Column, month: Column) -> Column:
            length = least(month + 1, lit(window))
            return total(F.slice("ys", month + 2 - length, length)) / length

        return transform("ys", compute_window_mean).alias(f"means{window}")

    def average_prior_years(array_column: str, month: Column) -> Column:
        lagged_values = (
            when(
                n_prior_years >= lag, get(array_column, month - MONTHS_PER_YEAR * lag)
            ).otherwise(0)
            for lag in YEAR_LAGS
        )
        return when(
            n_prior_years >= 1,
            sum(lagged_values) / least(n_prior_years, lit(len(YEAR_LAGS))),
        )

    def build_window_features(window: int) -> tuple[Column, Column]:
        current_mean = get(f"means{window}", position)
        prior_mean = average_prior_years(f"means{window}", position)
        season = col("season")
        smoothing = 0.1 * (season + 1)
        return current_mean, coalesce(
            season
            * least(
                (current_mean + smoothing) / (prior_mean + smoothing), lit(_MAX_GROWTH)
            ),
            current_mean,
        )

    seasonal_mean = average_prior_years(
        "ys", position + (months_ahead - 1) % MONTHS_PER_YEAR + 1
    )
    # Ignore past seasonality for items with no sales in the trailing year.
    is_active = get(f"means{MONTHS_PER_YEAR}", position) > 0
    return (
        unpack(series.select("*", *map(compute_trailing_means, WINDOWS)))
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .withColumn("season", when(is_active, seasonal_mean))
        .withColumns(
            {
                "month_start": add_months("month_start", months_ahead),
                "is_last": position == col("n") - 1,
                "target": get("ys", position + months_ahead),
                "inputs": array(
                    *(
                        feature
                        for window in WINDOWS
                        for feature in build_window_features(window)
                    )
                ),
            }
        )
    )


def fit_blend_weights(examples: DataFrame) -> list[float]:
    """Fit the blend weights that predict ``target`` from ``inputs`` by weighted least squares.

    Examples are weighted by the inverse of their scale, so high-volume items contribute linearly in
    their units rather than quadratically. Spark aggregates the normal equations in a single pass.
    """
    features = [col("inputs")[index] for index in range(N_FEATURES)]
    weighted = examples.withColumn("weight", 1 / (1 + array_max("inputs")))
    cross_products = [
        F.sum(col("weight") * a * b)
        for a in features
        for b in (*features, col("target"))
    ]
    equations = np.nan_to_num(
        np.array(weighted.agg(*cross_products).first(), dtype=float)
    ).reshape(N_FEATURES, -1)
    # A small ridge penalty towards equal weights keeps the system solvable when there are few examples.
    gram = equations[:, :-1] + np.eye(N_FEATURES)
    moments = equations[:, -1] + 1 / N_FEATURES
    # Rounding removes floating-point noise from the task summation order, so the weights are reproducible.
    return np.linalg.solve(gram, moments).round(6).tolist()


def blended_forecast(weights: Sequence[float]) -> Column:
    """Return the weighted forecast for a row of :func:`build_features`, clipped below at 0."""
    return greatest(
        sum(weight * col("inputs")[index] for index, weight in enumerate(weights)),
        lit(0.0),
    )
