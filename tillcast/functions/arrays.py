"""Arithmetic on ``array<double>`` columns, which store one complete time series per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    ceil,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from tillcast.functions.reuse import let

Term = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


def square(value: Column) -> Column:
    return value * value


def indices(count: Column | int) -> Column:
    """Return ``0 .. count - 1``. Unlike ``sequence``, the result is empty, not descending, if ``count < 1``."""
    count = greatest(lit(count), lit(0))
    return F.slice(sequence(lit(0), count), 1, count)


def total(values: Column, term: Term = _identity) -> Column:
    """Return the sum of ``term`` over the values, or null if any term is null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def mean(values: Column, term: Term = _identity) -> Column:
    """Return the mean of ``term`` over the values, or null if any term is null or the array is empty."""
    return try_divide(total(values, term), array_size(values))


def root_mean_square(values: Column) -> Column:
    return sqrt(mean(values, square))


def subtract(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def deviations(values: Column) -> Column:
    """Subtract the mean from each value."""
    return let(
        mean(values),
        lambda mean_value: transform(values, lambda value: value - mean_value),
    )


def squared_deviations(values: Column) -> Column:
    """Return the sum of squared deviations from the mean."""
    return total(deviations(values), square)


def is_constant(values: Column) -> Column:
    return array_min(values) == array_max(values)


def tail(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` values."""
    return F.slice(values, array_size(values) - count + 1, count)


def lag_differences(values: Column, lag: int = 1) -> Column:
    """Return ``values[t] - values[t - lag]`` as an array ``lag`` elements shorter than the input."""
    return transform(
        indices(array_size(values) - lag), lambda t: values[t + lag] - values[t]
    )


def quantile(sorted_values: Column, probability: float) -> Column:
    """Return a quantile of an array sorted in ascending order, using linear interpolation."""
    position = (array_size(sorted_values) - 1) * probability
    lower, upper = (
        sorted_values[round_fn(position).cast("int")] for round_fn in (floor, ceil)
    )
    return lower + (position - floor(position)) * (upper - lower)
