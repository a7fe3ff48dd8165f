"""Training series diagnostics: train/test split, smoothing, differencing and stationarity tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators import series, stationarity
from tillcast.operators.series import ITEM_KEYS
from tillcast.plans.stages import Stages
from tillcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline


def train_test_split(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Label every month of each series as training or holdout."""
    split_df = series.with_split(
        Stages(spark, data_dir, timeline).history(), timeline.train_end
    )
    return split_df.select("item_id", "month_start", "y", "split", "horizon")


def split_lengths(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the total, training and test length of each series, for validation before fitting."""
    return series.compute_lengths(
        Stages(spark, data_dir, timeline).series(), ITEM_KEYS, timeline.horizon
    )


def moving_average(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute centred 3-month and 12-month moving averages of each training series."""
    averages = {
        f"ma{order}": series.centred_moving_average(ITEM_KEYS, order)
        for order in (3, MONTHS_PER_YEAR)
    }
    return _unpack_training_series(Stages(spark, data_dir, timeline)).withColumns(
        averages
    )


def series_differences(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute first, second, seasonal and seasonal-then-first differences of each training series."""
    first_diffs = {
        "diff1": series.difference("y", ITEM_KEYS),
        "diff12": series.difference("y", ITEM_KEYS, MONTHS_PER_YEAR),
    }
    second_diffs = {
        "diff2": series.difference("diff1", ITEM_KEYS),
        "diff12_1": series.difference("diff12", ITEM_KEYS),
    }
    monthly_df = _unpack_training_series(Stages(spark, data_dir, timeline))
    differenced_df = monthly_df.withColumns(first_diffs).withColumns(second_diffs)
    return differenced_df.select(
        *monthly_df.columns, "diff1", "diff2", "diff12", "diff12_1"
    )


def seasonal_diff_order(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the seasonal strength and seasonal differencing order of each training series."""
    seasonal_order_df = stationarity.with_seasonal_order(
        Stages(spark, data_dir, timeline).training()
    )
    return seasonal_order_df.select("item_id", "n", "strength", "seasonal_d")


def kpss_diff_order(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Select the non-seasonal differencing order of each training series using repeated KPSS tests."""
    results = stationarity.with_differencing(
        _get_testable_series(Stages(spark, data_dir, timeline))
    )
    return results.select("item_id", "n", "seasonal_d", "kpss", "d")


def series_autocorrelation(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute autocorrelations and partial autocorrelations to identify seasonality and ARIMA orders."""
    return stationarity.compute_correlogram(
        _get_testable_series(Stages(spark, data_dir, timeline)), ITEM_KEYS
    )


def _unpack_training_series(stages: Stages) -> DataFrame:
    return series.unpack(stages.training()).select("item_id", "month_start", "y")


def _get_testable_series(stages: Stages) -> DataFrame:
    return stages.training().filter(col("n") >= stationarity.MIN_MONTHS)
