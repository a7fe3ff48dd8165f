"""STL decomposition of packed series, with outlier and level shift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillcast.functions.arrays import quantile, square, subtract
from tillcast.functions.reuse import expand_struct_once, let
from tillcast.functions.stl import MIN_MONTHS, stl, deseasonalise
from tillcast.operators.ranking import get_last_per_key
from tillcast.operators.series import unpack
from tillcast.timeline import MONTHS_PER_YEAR

COMPONENTS = ("seasonal", "trend", "remainder")

# The variance introduced by rounding to whole units.
_ROUNDING_VARIANCE = 1 / 12


def with_components(series: DataFrame) -> DataFrame:
    """Add the arrays ``pattern``, ``trends`` and ``remainders``; null if the series is too short."""
    components = when(col("n") >= MIN_MONTHS, stl(col("ys")))
    decomposed = series.select(
        "*", expand_struct_once(components).alias("pattern", "trends")
    )
    adjusted = deseasonalise(col("ys"), col("pattern"))
    return decomposed.withColumn("remainders", subtract(adjusted, col("trends")))


def filter_decomposable(series: DataFrame) -> DataFrame:
    """Return the series that are long enough to decompose."""
    return series.filter(col("n") >= MIN_MONTHS)


def too_short(series: DataFrame) -> DataFrame:
    """Return the series that are too short to decompose."""
    return series.filter(col("n") < MIN_MONTHS)


def decompose(series: DataFrame) -> DataFrame:
    """Return one row per month with ``seasonal``, ``trend`` and ``remainder``, which sum to ``y``."""
    return _unpack_components(with_components(series))


def stack_components(decomposed: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the output of :func:`decompose` into ``component`` and ``value`` columns for plotting."""
    renamed = decomposed.select(*id_cols, col("y").alias("data"), *COMPONENTS)
    return renamed.unpivot(list(id_cols), ["data", *COMPONENTS], "component", "value")


def detect_outliers(
    series: DataFrame, iqr_multiplier: float = 3.0, min_margin: float = 1.0
) -> DataFrame:
    """Return the months whose remainder is more than ``iqr_multiplier`` IQRs outside the quartiles.

    The margin is at least ``min_margin`` units, so that rounding noise is never an outlier.
    """

    def compute_fences(sorted_values: Column) -> Column:
        q1 = quantile(sorted_values, 0.25)
        q3 = quantile(sorted_values, 0.75)
        margin = greatest(iqr_multiplier * (q3 - q1), lit(min_margin))
        return struct(
            (q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence")
        )

    decomposed = with_components(filter_decomposable(series))
    with_fences = decomposed.select(
        "*", expand_struct_once(let(sort_array("remainders"), compute_fences))
    )
    remainder = col("remainder")
    direction = when(remainder < col("low_fence"), "low").when(
        remainder > col("high_fence"), "high"
    )
    return (
        _unpack_components(with_fences, is_filled="filled")
        .withColumns(
            {"expected": col("seasonal") + col("trend"), "direction": direction}
        )
        .filter(col("direction").isNotNull())
    )


def detect_level_shifts(
    series: DataFrame, keys: Sequence[str], min_months: int = 6
) -> DataFrame:
    """Find the best-fitting persistent level shift in each seasonally adjusted, linearly detrended series.

    ``month_start`` is the first month at the new level, with at least ``min_months`` on either side.
    ``shift`` is the least-squares step size, and ``score`` is that size in standard errors. A series is
    omitted if a cubic fits it better than the step, or if its level ever jumps in the opposite direction
    by at least half as much, since the step then marks the start or end of a temporary change.
    """
    series_window = Window.partitionBy(*keys)
    t = col("position")
    n = col("n")
    adjusted = col("adjusted")
    linear_trend = (
        regr_intercept(adjusted, t).over(series_window)
        + regr_slope(adjusted, t).over(series_window) * t
    )
    detrended = col("off_line")
    # The sum of squares of a unit step starting at month t, after regressing out the linear trend.
    step_ss = t * (n - t) / n
    detrended_step_ss = step_ss * (1 - 3 * step_ss * n / (n * n - 1))
    shift = try_divide(
        F.sum(detrended).over(series_window.orderBy(t.desc())), detrended_step_ss
    )
    explained_ss = square(col("shift")) * detrended_step_ss
    # Trend, step and seasonality use 14 degrees of freedom. The floor avoids spurious scores for exact fits.
    residual_variance = greatest(
        (col("spread") - explained_ss) / (n - 14), lit(_ROUNDING_VARIANCE)
    )
    # These polynomials are orthogonal to the trend and to each other, so their sums of squares are additive.
    centred = t - (n - 1) / 2
    squared_length = square(n.cast("double"))
    polynomials = [
        centred**2 - (squared_length - 1) / 12,
        centred**3 - centred * (3 * squared_length - 7) / 20,
    ]
    cubic_ss = sum(
        square(F.sum(detrended * poly).over(series_window))
        / F.sum(square(poly)).over(series_window)
        for poly in polynomials
    )
    has_min_months = t.between(min_months, n - min_months)
    jump = col("jump")
    mean_after = avg(adjusted).over(
        series_window.orderBy(t).rowsBetween(0, min_months - 1)
    )
    mean_before = avg(adjusted).over(
        series_window.orderBy(t).rowsBetween(-min_months, -1)
    )
    opposite_jump = when(col("shift") > 0, F.min(jump).over(series_window)).otherwise(
        F.max(jump).over(series_window)
    )
    # The median jump estimates the trend's contribution to every jump.
    is_persistent = 2 * F.abs(opposite_jump - median(jump).over(series_window)) < F.abs(
        "shift"
    )
    candidates = (
        decompose(filter_decomposable(series))
        .select(
            *keys,
            "month_start",
            "position",
            "n",
            (col("y") - col("seasonal")).alias("adjusted"),
        )
        .withColumns(
            {
                "off_line": adjusted - linear_trend,
                "jump": when(has_min_months, mean_after - mean_before),
            }
        )
        .withColumns(
            {"shift": shift, "spread": F.sum(square(detrended)).over(series_window)}
        )
        .withColumn("is_step", is_persistent & (explained_ss > cubic_ss))
        .filter(has_min_months)
        .select(
            *keys,
            "month_start",
            "shift",
            sqrt(explained_ss / residual_variance).alias("score"),
            "is_step",
        )
    )
    return (
        get_last_per_key(candidates, keys, ["score", "month_start"])
        .filter("is_step")
        .drop("is_step")
    )


def _unpack_components(decomposed: DataFrame, **array_cols: str) -> DataFrame:
    months = unpack(decomposed, trend="trends", remainder="remainders", **array_cols)
    return months.withColumn(
        "seasonal", col("pattern")[col("position") % MONTHS_PER_YEAR]
    )
