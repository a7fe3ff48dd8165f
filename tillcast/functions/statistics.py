"""Autocorrelation, stationarity and white-noise statistics for time series stored as arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    exp,
    floor,
    lit,
    reverse,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillcast.functions.arrays import deviations, indices, is_constant, square, total
from tillcast.functions.reuse import let

# A sum of squares below this threshold is treated as floating-point error (zero variance).
VARIATION_TOLERANCE = 1e-9

_ERFC_TERMS = 40
_ERFC_SERIES_LIMIT = 2.5


def _sum_lagged_products(centred: Column, lag: Column) -> Column:
    positions = indices(array_size(centred) - lag)
    return total(positions, lambda t: centred[t] * centred[t + lag])


def autocorrelations(values: Column, max_lag: Column | int) -> Column:
    """Return the autocorrelations at lags ``1 .. max_lag``, or null for a zero-variance series."""

    def compute_acf(centred: Column) -> Column:
        return let(
            total(centred, square),
            lambda sum_squares: when(
                sum_squares >= VARIATION_TOLERANCE,
                transform(
                    indices(max_lag),
                    lambda k: _sum_lagged_products(centred, k + 1) / sum_squares,
                ),
            ),
        )

    return let(deviations(values), compute_acf)


def partial_autocorrelations(acf: Column) -> Column:
    """Compute the partial autocorrelations from ``acf`` using the Durbin-Levinson recursion."""

    def make_state(weights: Column, variance: Column, pacf: Column) -> Column:
        return struct(
            weights.alias("weights"), variance.alias("variance"), pacf.alias("partials")
        )

    def add_lag(state: Column, order: Column) -> Column:
        weights = state["weights"]
        variance = state["variance"]
        predicted_acf = total(indices(order), lambda j: weights[j] * acf[order - 1 - j])

        def update_state(partial_corr: Column) -> Column:
            updated_weights = zip_with(
                weights, reverse(weights), lambda a, b: a - partial_corr * b
            )
            return make_state(
                array_append(updated_weights, partial_corr),
                variance * (1 - square(partial_corr)),
                array_append(state["partials"], partial_corr),
            )

        return let(try_divide(acf[order] - predicted_acf, variance), update_state)

    empty_array = array().cast("array<double>")
    initial_state = make_state(empty_array, lit(1.0), empty_array)
    return aggregate(
        indices(array_size(acf)),
        initial_state,
        add_lag,
        lambda state: state["partials"],
    )


def kpss_statistic(values: Column) -> Column:
    """Return the KPSS statistic for level stationarity, or null for a constant series.

    The long-run variance uses Bartlett weights over ``floor(3 * sqrt(n) / 13)`` lags.
    """

    def accumulate(acc: Column, value: Column) -> Column:
        running_sum = acc["running"] + value
        return struct(
            running_sum.alias("running"),
            (acc["squares"] + square(running_sum)).alias("squares"),
        )

    def compute_kpss(centred: Column) -> Column:
        size = array_size(centred)
        lags = floor(3 * sqrt(size) / 13).cast("int")
        scaled_long_run_variance = total(centred, square) + 2 * total(
            indices(lags),
            lambda k: (1 - (k + 1) / (lags + 1)) * _sum_lagged_products(centred, k + 1),
        )
        initial_state = struct(lit(0.0).alias("running"), lit(0.0).alias("squares"))
        return try_divide(
            aggregate(centred, initial_state, accumulate)["squares"],
            size * scaled_long_run_variance,
        )

    return let(
        values, lambda xs: when(~is_constant(xs), let(deviations(xs), compute_kpss))
    )


def ljung_box_statistic(values: Column, max_lag: Column | int) -> Column:
    """Return the Ljung-Box Q statistic over lags ``1 .. max_lag``, or null for a zero-variance series."""
    size = array_size(values).cast("double")
    terms = transform(
        autocorrelations(values, max_lag),
        lambda r, k: try_divide(square(r), size - k - 1),
    )
    return size * (size + 2) * total(terms)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square survival function at ``statistic`` for integer degrees of freedom ``dof``.

    The tail probability is a finite Poisson-like sum, plus the complementary error function for odd ``dof``.
    """

    def compute_sf(x: Column) -> Column:
        is_odd = dof % 2 == 1
        offset = when(is_odd, 0.5).otherwise(0.0)
        series_sum = aggregate(
            reverse(indices(floor(dof / 2).cast("int"))),
            lit(0.0),
            lambda acc, j: 1 + acc * x / (j + offset + 1),
        )
        odd_sf = _erfc(sqrt(x)) + exp(-x) * 2 * sqrt(x / math.pi) * series_sum
        return when(is_odd, odd_sf).otherwise(exp(-x) * series_sum)

    return let(statistic / 2, compute_sf)


def _erfc(z: Column) -> Column:
    """Compute ``erfc(z)`` for ``z >= 0``, using a power series for small ``z`` and a continued fraction otherwise."""
    descending_indices = sequence(lit(_ERFC_TERMS), lit(1))
    density = exp(-square(z)) / math.sqrt(math.pi)
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, k: 1 + acc * square(z) / (k + 0.5)
    )
    fraction = aggregate(descending_indices, z, lambda acc, k: z + k / (2 * acc))
    return when(z < _ERFC_SERIES_LIMIT, 1 - 2 * z * density * series).otherwise(
        density / fraction
    )
