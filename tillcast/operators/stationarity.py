"""Differencing order selection and autocorrelation analysis for packed series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    col,
    least,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tillcast.functions.arrays import (
    indices,
    lag_differences,
    squared_deviations,
    subtract,
    tail,
)
from tillcast.functions.reuse import let, evaluate_once
from tillcast.functions.statistics import (
    VARIATION_TOLERANCE,
    autocorrelations,
    kpss_statistic,
    partial_autocorrelations,
)
from tillcast.operators.decomposition import with_components
from tillcast.timeline import MONTHS_PER_YEAR

# The strength above which a series is seasonally differenced, and the KPSS test's 5% critical value.
SEASONAL_STRENGTH_THRESHOLD = 0.64
KPSS_CRITICAL_VALUE = 0.463

# Shorter series are not tested.
MIN_MONTHS = 5


def with_seasonal_order(series: DataFrame) -> DataFrame:
    """Add ``strength``, the fraction of detrended variance explained by seasonality, and ``seasonal_d``."""
    remainder_ss = squared_deviations(col("remainders"))
    strength = let(
        let(subtract(col("ys"), col("trends")), squared_deviations),
        lambda total_ss: when(
            total_ss / (col("n") - 1) >= VARIATION_TOLERANCE,
            1 - remainder_ss / total_ss,
        ),
    )
    strength_df = with_components(series).select(
        *series.columns, evaluate_once(strength).alias("strength")
    )
    return strength_df.withColumns(
        {
            "strength": when(col("strength") < 0, 0.0).otherwise(col("strength")),
            "seasonal_d": when(
                col("strength") > SEASONAL_STRENGTH_THRESHOLD, 1
            ).otherwise(0),
        }
    )


def with_differencing(series: DataFrame) -> DataFrame:
    """Add the seasonal order, the first ``kpss`` statistic, ``d`` and the ``differenced`` values."""
    seasonal_order_df = with_seasonal_order(series)
    seasonal_diffs = lag_differences(col("ys"), MONTHS_PER_YEAR)
    deseasonalized = when(col("seasonal_d") == 1, seasonal_diffs).otherwise(col("ys"))
    values = col("differenced")
    kpss_stats = transform(array(values, lag_differences(values)), kpss_statistic)
    nonstationary_d0, nonstationary_d1 = (
        col("tests")[d] > KPSS_CRITICAL_VALUE for d in (0, 1)
    )
    d = (
        when(nonstationary_d0 & nonstationary_d1, 2)
        .when(nonstationary_d0, 1)
        .otherwise(0)
    )
    stationary = aggregate(indices(d), values, lambda acc, _: lag_differences(acc))
    return (
        seasonal_order_df.withColumn("differenced", deseasonalized)
        .withColumn("tests", evaluate_once(kpss_stats))
        .withColumns(
            {"kpss": col("tests")[0], "d": d, "differenced": evaluate_once(stationary)}
        )
        .drop("tests")
    )


def invert_differencing(diffs: Column, history: Column) -> Column:
    """Reconstruct the values after ``history`` from ``diffs`` of orders ``d`` and ``seasonal_d``."""
    d, seasonal_d = col("d"), col("seasonal_d")

    def integrate_step(acc: Column, diff: Column) -> Column:
        def value_at_lag(lag: int) -> Column:
            return zeroifnull(try_element_at(acc, lit(-lag)))

        def seasonal_diff_at_lag(lag: int) -> Column:
            return value_at_lag(lag) - seasonal_d * value_at_lag(lag + MONTHS_PER_YEAR)

        lag_terms = d * seasonal_diff_at_lag(1) - when(
            d == 2, seasonal_diff_at_lag(2)
        ).otherwise(0)
        return array_append(
            acc, diff + lag_terms + seasonal_d * value_at_lag(MONTHS_PER_YEAR)
        )

    initial_values = history.cast("array<double>")
    return aggregate(
        diffs, initial_values, integrate_step, lambda acc: tail(acc, array_size(diffs))
    )


def compute_correlogram(
    series: DataFrame, keys: Sequence[str], max_lag: int = 24
) -> DataFrame:
    """Compute the ACF and PACF per series and lag. Both are undefined for constant series."""
    n_lags = least(lit(max_lag), col("n") - 1)
    correlations = let(
        autocorrelations(col("ys"), n_lags),
        lambda acf: zip_with(
            acf,
            partial_autocorrelations(acf),
            lambda r, p: struct(r.alias("acf"), p.alias("pacf")),
        ),
    )
    return series.select(
        *keys, "n", posexplode(correlations).alias("position", "pair")
    ).select(*keys, (col("position") + 1).alias("lag_months"), "n", "pair.*")
