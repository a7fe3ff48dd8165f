"""Per-item exponential smoothing forecasts for the holdout months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, when

from tillcast.operators import smoothing
from tillcast.operators.forecasts import (
    BOUND_COLUMNS,
    is_fitted,
    explode_point_forecasts,
)
from tillcast.operators.series import ITEM_KEYS, unpack
from tillcast.plans.stages import Stages
from tillcast.timeline import DEFAULT_TIMELINE, Timeline

_FORECAST_COLUMNS = ("item_id", "month_start", "horizon", "n", "status")


def ses_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast with simple exponential smoothing (SES), estimating alpha and the initial level."""
    return _forecast_classic_model(
        Stages(spark, data_dir, timeline), smoothing.SES, "alpha", "level0"
    )


def holt_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast with Holt's undamped linear trend, estimating smoothing parameters and initial states."""
    param_columns = ("alpha", "beta", "level0", "trend0")
    return _forecast_classic_model(
        Stages(spark, data_dir, timeline), smoothing.HOLT, *param_columns
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast with additive Holt-Winters, estimating smoothing parameters and initial states."""
    param_columns = ("alpha", "beta", "gamma", "level0", "trend0", "season0")
    return _forecast_classic_model(
        Stages(spark, data_dir, timeline), smoothing.HOLT_WINTERS, *param_columns
    )


def auto_ets_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast with the best of up to 15 ETS state space models, selected by AICc."""
    fits = smoothing.select_ets(
        Stages(spark, data_dir, timeline).training(), ITEM_KEYS, timeline.horizon
    )
    return explode_point_forecasts(fits).select(
        *_FORECAST_COLUMNS, *_ets_summary_columns(), "yhat"
    )


def ma_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    order: int = 3,
) -> DataFrame:
    """Smooth each series with a centred moving average, then forecast it with the best ETS model."""
    training = Stages(spark, data_dir, timeline).training()
    fits = smoothing.smooth_then_select_ets(
        training, ITEM_KEYS, timeline.horizon, order
    )
    last_smoothed = when(is_fitted(), element_at("smoothed", -1)).alias("last_smoothed")
    return explode_point_forecasts(fits).select(
        *_FORECAST_COLUMNS, last_smoothed, *_ets_summary_columns(), "yhat"
    )


def smoothing_grid_fit(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Fit SES, Holt and Holt-Winters by grid search, giving cheap, reproducible fits for routine use."""
    fits = Stages(spark, data_dir, timeline).grid_fits()
    return fits.select(
        "item_id", "model", "n", "alpha", "beta", "gamma", "sse", "sigma2"
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return forecasts from the grid search fits with 80% and 95% prediction intervals."""
    forecasts = Stages(spark, data_dir, timeline).grid_forecasts()
    return forecasts.select(
        "item_id", "model", "month_start", "horizon", "yhat", "se", *BOUND_COLUMNS
    )


def model_residuals(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return one-step-ahead fitted values and residuals of the grid search fits for the training months."""
    residuals = unpack(
        Stages(spark, data_dir, timeline).grid_fits(), residual="residuals"
    )
    fitted = (col("y") - col("residual")).alias("fitted")
    return residuals.select("item_id", "model", "month_start", "y", fitted, "residual")


def _forecast_classic_model(
    stages: Stages, model: smoothing.SmoothingModel, *param_columns: str
) -> DataFrame:
    fits = smoothing.fit_least_squares(
        smoothing.with_models(stages.training(), [model]), stages.timeline.horizon
    )
    return explode_point_forecasts(fits).select(
        *_FORECAST_COLUMNS, *param_columns, "sse", "yhat"
    )


def _ets_summary_columns() -> list[Column]:
    return [*smoothing.model_summary_columns(is_fitted()), col("aicc")]
