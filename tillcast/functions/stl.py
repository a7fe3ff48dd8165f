"""Periodic seasonal-trend decomposition using loess (STL; Cleveland et al., 1990) for monthly series.

A loess fit over equally spaced months is a weighted sum of the observations, and the weights depend
only on the target month's position in its window. They are precomputed and then applied in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from tillcast.functions.arrays import deviations, indices, mean, subtract, total
from tillcast.functions.reuse import let
from tillcast.timeline import MONTHS_PER_YEAR

# The decomposition needs more than two full years.
MIN_MONTHS = 2 * MONTHS_PER_YEAR + 1
TREND_SPAN = 19
NUM_ITERATIONS = 2


def stl(values: Column) -> Column:
    """Decompose a series into a struct of ``pattern`` (12 seasonal values from its first month) and ``trend``."""
    weights = lit(_loess_weights().ravel())

    def make_components(seasonal: Column, trend: Column) -> Column:
        return struct(seasonal.alias("pattern"), trend.alias("trend"))

    def decompose(series: Column) -> Column:
        def update_components(previous: Column, _: Column) -> Column:
            return let(
                let(subtract(series, previous["trend"]), _seasonal_pattern),
                lambda seasonal: make_components(
                    seasonal,
                    let(
                        deseasonalise(series, seasonal),
                        lambda adjusted: _loess(adjusted, weights),
                    ),
                ),
            )

        zeros = array_repeat(lit(0.0), array_size(series))
        return aggregate(
            indices(NUM_ITERATIONS), make_components(zeros, zeros), update_components
        )

    return let(values, decompose)


def deseasonalise(values: Column, seasonal: Column) -> Column:
    """Subtract the seasonal component from the values."""
    return transform(values, lambda value, t: value - seasonal[t % MONTHS_PER_YEAR])


def _seasonal_pattern(values: Column) -> Column:
    def compute_month_mean(month_offset: Column) -> Column:
        positions = sequence(month_offset, array_size(values) - 1, lit(MONTHS_PER_YEAR))
        return mean(positions, lambda t: values[t])

    return let(transform(indices(MONTHS_PER_YEAR), compute_month_mean), deviations)


def _loess(values: Column, weights: Column) -> Column:
    """Fit loess at every second month and at the last month, and linearly interpolate the rest."""
    size = array_size(values)

    def fit(t: Column) -> Column:
        def apply_weights(window_start: Column) -> Column:
            row_offset = (t - window_start) * TREND_SPAN
            return total(
                indices(TREND_SPAN),
                lambda j: weights[row_offset + j] * values[window_start + j],
            )

        centred_start = greatest(t - TREND_SPAN // 2, lit(0))
        return let(least(centred_start, size - TREND_SPAN), apply_weights)

    def interpolate(fits: Column) -> Column:
        return transform(
            fits, lambda value, t: coalesce(value, (fits[t - 1] + fits[t + 1]) / 2)
        )

    sparse_fits = transform(
        indices(size), lambda t: when((t % 2 == 0) | (t == size - 1), fit(t))
    )
    return let(sparse_fits, interpolate)


def _loess_weights() -> np.ndarray:
    """Return the smoother matrix, whose row ``i`` evaluates the tricube-weighted linear fit at window position ``i``."""
    months = np.arange(TREND_SPAN)
    distance = months - months[:, None]
    bandwidth = np.abs(distance).max(axis=1, keepdims=True)
    tricube = (1 - (np.abs(distance) / bandwidth) ** 3) ** 3
    s0, s1, s2 = (
        (tricube * distance**power).sum(axis=1, keepdims=True) for power in range(3)
    )
    return tricube * (s2 - s1 * distance) / (s0 * s2 - s1**2)
