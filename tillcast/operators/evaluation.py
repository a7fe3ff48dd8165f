"""Accuracy metrics, residual diagnostics and baseline selection for fitted models.

A fit with a holdout period stores its residuals, forecasts and actuals in one row, so most of
these metrics need neither a join nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillcast.functions.arrays import (
    Term,
    indices,
    lag_differences,
    mean,
    root_mean_square,
    square,
    subtract,
    tail,
    total,
)
from tillcast.functions.reuse import evaluate_once
from tillcast.functions.statistics import (
    autocorrelations,
    chi_square_tail,
    ljung_box_statistic,
)
from tillcast.operators.forecasts import CONFIDENCE_LEVELS, interval_bounds, z_score
from tillcast.timeline import MONTHS_PER_YEAR

ACCURACY_METRICS = ("me", "rmse", "mae", "mpe", "mape", "mase", "acf1", "theil_u")
LJUNG_BOX_COLUMNS = ("q_stat", "p_value", "white_noise")

SIGNIFICANCE = 0.05
# Differences in units below this are rounding noise.
NEGLIGIBLE_UNITS = 1e-6
_TIE_TOLERANCE = 1e-9


def holdout_errors() -> Column:
    """Compute actual minus forecast for each holdout month of a fit."""
    return subtract(col("actuals"), col("yhat_path"))


def error_metrics(errors: Column, prefix: str = "") -> list[Column]:
    """Compute the mean error, RMSE and MAE of an array of errors."""
    return [
        mean(errors).alias(f"{prefix}me"),
        root_mean_square(errors).alias(f"{prefix}rmse"),
        mean(errors, F.abs).alias(f"{prefix}mae"),
    ]


def compute_accuracy(
    fits: DataFrame, id_cols: Sequence[str], target_col: str = "ys"
) -> DataFrame:
    """Compute :data:`ACCURACY_METRICS` per fit, with one row each for the ``train`` and ``test`` splits.

    The residuals align with the end of the array ``target_col``. A metric that would divide
    by zero in any month is null; such months are not skipped.
    """
    errors, ys = col("errors"), col("observed")

    def build_split(name: str, split_errors: Column, observed: Column) -> Column:
        return struct(
            lit(name).alias("split"),
            split_errors.alias("errors"),
            observed.alias("observed"),
        )

    def sum_relative_squares(change_fn: Term) -> Column:
        months = indices(array_size(ys) - 1)
        return total(months, lambda t: square(try_divide(change_fn(t), ys[t])))

    splits = array(
        build_split(
            "train", col("residuals"), tail(col(target_col), array_size("residuals"))
        ),
        build_split("test", holdout_errors(), col("actuals")),
    )
    seasonal_naive_mae = mean(col("yearly_changes"), F.abs)
    pct_errors = zip_with(errors, ys, lambda error, y: try_divide(100 * error, y))
    theil_u_squared = try_divide(
        sum_relative_squares(lambda t: errors[t + 1]),
        sum_relative_squares(lambda t: ys[t + 1] - ys[t]),
    )
    return (
        fits.withColumn("yearly_changes", lag_differences(col("ys"), MONTHS_PER_YEAR))
        .withColumn("scale", seasonal_naive_mae)
        .select(*id_cols, "scale", inline(splits))
        .withColumn("percentages", pct_errors)
        .select(
            *id_cols,
            "split",
            array_size(errors).alias("n"),
            *error_metrics(errors),
            mean(col("percentages")).alias("mpe"),
            mean(col("percentages"), F.abs).alias("mape"),
            try_divide(mean(errors, F.abs), "scale").alias("mase"),
            autocorrelations(errors, 1)[0].alias("acf1"),
            when(col("split") == "test", sqrt(theil_u_squared)).alias("theil_u"),
        )
    )


def with_ljung_box_test(
    fits: DataFrame, max_lag: Column | int = 1, dof: Column | int = 1
) -> DataFrame:
    """Add :data:`LJUNG_BOX_COLUMNS`, the Ljung-Box test of ``residuals``; null if they are constant."""
    return (
        fits.withColumn(
            "q_stat", evaluate_once(ljung_box_statistic(col("residuals"), max_lag))
        )
        .withColumn("p_value", chi_square_tail(col("q_stat"), lit(dof)))
        .withColumn("white_noise", col("p_value") > SIGNIFICANCE)
    )


def with_tracking_signal(
    fits: DataFrame, lookback_months: int, threshold: float
) -> DataFrame:
    """Add the ``bias`` (mean) and tracking ``signal`` (sum divided by MAE) of the latest one-step errors.

    If the signal's magnitude exceeds ``threshold``, the forecast ``verdict`` is ``too_low`` or ``too_high``.
    """
    recent_errors = col("recent")
    signal = col("signal")
    mae = mean(recent_errors, F.abs)
    verdict = (
        when(signal > threshold, "too_low")
        .when(signal < -threshold, "too_high")
        .otherwise("on_track")
    )
    return (
        fits.withColumn(
            "recent",
            tail(
                col("residuals"), least(array_size("residuals"), lit(lookback_months))
            ),
        )
        .withColumns(
            {
                "bias": mean(recent_errors),
                "signal": when(mae > NEGLIGIBLE_UNITS, total(recent_errors) / mae),
            }
        )
        .withColumn("verdict", verdict)
    )


def mark_baseline(
    fits: DataFrame,
    keys: Sequence[str],
    models_by_complexity: Sequence[str],
    metric: Literal["rmse", "mae"] = "rmse",
    tolerance: float = 0.05,
) -> DataFrame:
    """Flag, per series, the simplest model whose holdout error is within ``tolerance`` of the best.

    ``models_by_complexity`` lists the models simplest first.
    Adds the holdout ``me``, ``rmse`` and ``mae``, ``n_models``, ``best_<metric>`` and ``is_baseline``.
    """
    series_window = Window.partitionBy(*keys)
    best_col = f"best_{metric}"
    complexity = array_position(lit(list(models_by_complexity)), col("model"))
    is_within_tolerance = (
        col(metric) <= (1 + tolerance) * col(best_col) + _TIE_TOLERANCE
    )
    baseline_complexity = F.min(when(is_within_tolerance, complexity)).over(
        series_window
    )
    return (
        fits.withColumn("errors", holdout_errors())
        .select(*fits.columns, *error_metrics(col("errors")))
        .withColumns(
            {
                "n_models": count(metric).over(series_window).cast("int"),
                best_col: F.min(metric).over(series_window),
            }
        )
        .withColumn("is_baseline", complexity.eqNullSafe(baseline_complexity))
    )


def join_actuals(
    forecasts: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join forecasts to the long-format ``history`` on series and month, and add their errors."""
    actual = col("actual")
    error = col("actual") - col("yhat")
    actuals = history.select(
        *keys, "month_start", col("y").alias("actual"), "is_filled"
    )
    return forecasts.join(actuals, [*keys, "month_start"]).withColumns(
        {"error": error, "pct_error": try_divide(100 * error, actual)}
    )


def coverage(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute the empirical coverage of the 80% and 95% prediction intervals per model and horizon."""

    def is_below(level: int) -> Column:
        return col("actual") < col(f"lo{level}") - NEGLIGIBLE_UNITS

    def is_above(level: int) -> Column:
        return col("actual") > col(f"hi{level}") + NEGLIGIBLE_UNITS

    def coverage_rate(level: int) -> Column:
        return avg((~is_below(level) & ~is_above(level)).cast("double")).alias(
            f"coverage{level}"
        )

    return forecasts_with_actuals.groupBy("model", "horizon").agg(
        count("*").alias("n_items"),
        coverage_rate(80),
        coverage_rate(95),
        count_if(is_below(95)).alias("n_below95"),
        count_if(is_above(95)).alias("n_above95"),
        avg(col("hi95") - col("lo95")).alias("mean_width95"),
    )


def with_calibrated_bounds(forecasts: DataFrame, past_fits: DataFrame) -> DataFrame:
    """Replace the normal prediction intervals with empirical ones calibrated on ``past_fits``.

    ``z80`` and ``z95`` are the 80th and 95th percentiles of past absolute holdout errors, in standard
    errors, per model and horizon. Falls back to the normal intervals if there are no such errors.
    """
    scaled_errors = zip_with(
        holdout_errors(),
        "se_path",
        lambda error, se: when(se > NEGLIGIBLE_UNITS, F.abs(error) / se),
    )
    multipliers = (
        past_fits.select("model", posexplode(scaled_errors).alias("step", "score"))
        .groupBy("model", "step")
        .agg(
            percentile_approx(
                "score", [level / 100 for level in CONFIDENCE_LEVELS]
            ).alias("multiples")
        )
    )
    calibrated = forecasts.join(broadcast(multipliers), ["model", "step"], "left")
    for index, level in enumerate(CONFIDENCE_LEVELS):
        multiplier = coalesce(col("multiples")[index], lit(z_score(level)))
        calibrated = calibrated.withColumns(
            {f"z{level}": multiplier, **interval_bounds(level, multiplier)}
        )
    return calibrated


def aggregate_errors_by_horizon(fits: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Aggregate holdout errors by ``id_cols`` and horizon, for example across several cutoffs."""
    error = col("error")
    return (
        fits.select(*id_cols, posexplode(holdout_errors()).alias("step", "error"))
        .groupBy(*id_cols, (col("step") + 1).alias("horizon"))
        .agg(
            count("*").cast("int").alias("n_origins"),
            avg(error).alias("me"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(square(error))).alias("rmse"),
        )
    )


def build_leaderboard(fits: DataFrame, keys: Sequence[str], n_models: int) -> DataFrame:
    """Score the models, their mean ensemble and two naive benchmarks on series with all ``n_models`` fits."""
    ys = col("ys")
    paths = col("entries")["yhat_path"]
    steps = indices(array_size("actuals"))

    def build_entry(model: Column, path: Column) -> Column:
        return struct(model.alias("model"), path.alias("yhat_path"))

    def build_benchmark(name: str, forecast_fn: Term) -> Column:
        return build_entry(lit(name), transform(steps, forecast_fn))

    benchmarks = array(
        build_benchmark("combined", lambda step: mean(paths, lambda path: path[step])),
        build_benchmark("naive", lambda _: element_at(ys, -1)),
        build_benchmark(
            "seasonal_naive",
            lambda step: element_at(ys, step % MONTHS_PER_YEAR - MONTHS_PER_YEAR),
        ),
    )
    errors = holdout_errors()
    per_series = (
        fits.groupBy(*keys, "ys", "actuals")
        .agg(
            sort_array(collect_list(build_entry(col("model"), col("yhat_path")))).alias(
                "entries"
            )
        )
        .filter(array_size("entries") == n_models)
        .select(
            "actuals",
            element_at(ys, -1).alias("last"),
            inline(concat("entries", benchmarks)),
        )
        .select(
            "model",
            array_size("actuals").alias("months"),
            total(col("actuals")).alias("units"),
            total(errors).alias("signed"),
            total(errors, F.abs).alias("absolute"),
            total(errors, square).alias("squared"),
            total(col("actuals"), lambda y: F.abs(y - col("last"))).alias("naive"),
        )
    )
    total_months = F.sum("months")
    total_abs_error = F.sum("absolute")
    return per_series.groupBy("model").agg(
        count("*").alias("n_items"),
        (F.sum("signed") / total_months).alias("me"),
        (total_abs_error / total_months).alias("mae"),
        sqrt(F.sum("squared") / total_months).alias("rmse"),
        try_divide(total_abs_error, F.sum("units")).alias("wape"),
        try_divide(total_abs_error, F.sum("naive")).alias("relative_mae"),
        count_if(col("absolute") < col("naive") - NEGLIGIBLE_UNITS).alias("n_better"),
    )
