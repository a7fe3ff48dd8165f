"""Evaluation of the grid-searched smoothing models, per item and across the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit

from tillcast.operators import evaluation, planning, smoothing
from tillcast.operators.forecasts import BOUND_COLUMNS, horizon_columns
from tillcast.operators.series import ITEM_KEYS
from tillcast.plans.stages import Stages
from tillcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline

_FIT_KEYS = ("item_id", "model")


def ljung_box(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Run Ljung-Box tests on each fit's residuals at lag 1 and, if the series is long enough, lag 12.

    The lag-12 test subtracts one degree of freedom for each tuned smoothing parameter.
    """
    max_lag = col("max_lag")
    fits_by_lag = (
        Stages(spark, data_dir, timeline)
        .grid_fits()
        .withColumn("max_lag", explode(lit([1, MONTHS_PER_YEAR])))
        .filter(col("n") > max_lag)
        .withColumn("df", greatest(max_lag - smoothing.n_smoothing_params(), lit(1)))
    )
    results = evaluation.with_ljung_box_test(fits_by_lag, max_lag, col("df"))
    return results.select(
        *_FIT_KEYS, "max_lag", "n", "df", *evaluation.LJUNG_BOX_COLUMNS
    )


def align_actuals(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Join each forecast to the actual demand for its month."""
    return _get_forecasts_with_actuals(Stages(spark, data_dir, timeline)).select(
        *_FIT_KEYS,
        "month_start",
        "horizon",
        "actual",
        "is_filled",
        "yhat",
        "error",
        "pct_error",
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute eight accuracy metrics for each fit on its training and holdout periods."""
    return evaluation.compute_accuracy(
        Stages(spark, data_dir, timeline).grid_fits(), _FIT_KEYS
    )


def select_baseline(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """For each item, select the simplest model whose holdout error is close to the best."""
    model_selection = planning.choose_models(
        Stages(spark, data_dir, timeline).training(), ITEM_KEYS, timeline.horizon
    )
    return model_selection.filter("is_baseline").select(
        "item_id",
        "n_models",
        "model",
        "rmse",
        "best_rmse",
        *horizon_columns("yhat_path", "yhat", timeline.horizon),
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Score the models, their ensemble mean and two naive baselines on the same items and months."""
    fits = Stages(spark, data_dir, timeline).grid_fits()
    return evaluation.build_leaderboard(fits, ITEM_KEYS, len(smoothing.CLASSIC_MODELS))


def interval_coverage(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the holdout coverage of the 80% and 95% prediction intervals."""
    return evaluation.coverage(
        _get_forecasts_with_actuals(Stages(spark, data_dir, timeline))
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    origins: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Aggregate errors per horizon over multiple cutoffs, so scores do not depend on a single quarter."""
    series = Stages(spark, data_dir, timeline).series()
    return evaluation.aggregate_errors_by_horizon(
        planning.backtest_fits(series, timeline.horizon, origins), _FIT_KEYS
    )


def calibrated_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    reach: int = 1,
) -> DataFrame:
    """Return holdout forecasts with empirical intervals calibrated on backtests in the training period.

    Error magnitude varies by season, so the backtests forecast the same months of the
    previous year, plus up to ``reach`` months on either side.
    """
    stages = Stages(spark, data_dir, timeline)
    horizon = timeline.horizon
    origin_offset = -(horizon + reach) % MONTHS_PER_YEAR
    backtest_fits = planning.backtest_fits(
        stages.training(), horizon, 2 * reach + 1, origin_offset
    )
    backtest_fits = smoothing.with_standard_errors(backtest_fits)
    calibrated_df = evaluation.with_calibrated_bounds(
        stages.grid_forecasts(), backtest_fits
    )
    return calibrated_df.select(
        *_FIT_KEYS, "month_start", "horizon", "yhat", "se", "z80", "z95", *BOUND_COLUMNS
    )


def _get_forecasts_with_actuals(stages: Stages) -> DataFrame:
    holdout_df = stages.history().filter(col("month_start") > stages.timeline.train_end)
    return evaluation.join_actuals(stages.grid_forecasts(), holdout_df, ITEM_KEYS)
