"""Forecast and prediction interval helpers shared by all models.

A *fit* is the row of a packed series with a model's columns added, including the arrays
``yhat_path`` and ``se_path``: point forecasts and their standard errors for the months after ``ys``.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, when, zip_with

from tillcast.functions.reuse import posexplode_once

CONFIDENCE_LEVELS = (80, 95)
BOUND_COLUMNS = ("lo80", "hi80", "lo95", "hi95")


def status(min_months: Column | int) -> Column:
    """Return ``ok`` if the series is long enough for the model, else ``too_short``."""
    return when(col("n") >= min_months, "ok").otherwise("too_short")


def is_fitted() -> Column:
    """Check whether the series of a fit was long enough for its model."""
    return col("status") == "ok"


def explode_point_forecasts(fits: DataFrame) -> DataFrame:
    """Explode fits into one row per forecast month, with ``month_start``, 1-based ``horizon`` and ``yhat``."""
    step = col("step")
    time_cols = {
        "month_start": add_months("first_month", col("n") + step),
        "horizon": step + 1,
    }
    return fits.select(
        "*", posexplode_once("yhat_path").alias("step", "yhat")
    ).withColumns(time_cols)


def explode_forecasts(
    fits: DataFrame, levels: Sequence[int] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Explode point forecasts and add ``se`` and the normal bounds ``lo<level>`` and ``hi<level>``."""
    forecasts = explode_point_forecasts(fits).withColumn(
        "se", col("se_path")[col("step")]
    )
    for level in levels:
        forecasts = forecasts.withColumns(interval_bounds(level, z_score(level)))
    return forecasts


def z_score(level: int) -> float:
    """Return the two-sided normal critical value for a confidence ``level`` in percent."""
    return round(NormalDist().inv_cdf(0.5 + level / 200), 10)


def interval_bounds(level: int, multiplier: Column | float) -> dict[str, Column]:
    """Return the prediction interval bounds, ``multiplier`` standard errors on either side of ``yhat``."""
    yhat = col("yhat")
    margin = multiplier * col("se")
    return {f"lo{level}": yhat - margin, f"hi{level}": yhat + margin}


def interval_bound_arrays(levels: Sequence[int] = CONFIDENCE_LEVELS) -> list[Column]:
    """Return the normal prediction intervals of a fit as the arrays ``lo<level>`` and ``hi<level>``."""

    def compute_bound(multiplier: float) -> Column:
        return zip_with("yhat_path", "se_path", lambda yhat, se: yhat + multiplier * se)

    sides = {"lo": -1, "hi": 1}.items()
    return [
        compute_bound(sign * z_score(level)).alias(f"{side}{level}")
        for level in levels
        for side, sign in sides
    ]


def horizon_columns(array_col: str, prefix: str, horizon: int) -> list[Column]:
    """Expand an array into the columns ``<prefix>_1`` to ``<prefix>_<horizon>``."""
    return [
        col(array_col)[step].alias(f"{prefix}_{step + 1}") for step in range(horizon)
    ]
