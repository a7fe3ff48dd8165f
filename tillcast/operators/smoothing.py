"""Exponential smoothing of packed series: fitting, model selection, forecasts and state updates.

A smoothing fit has the parameters ``alpha``, ``beta``, ``gamma`` and ``phi``, the initial states
``level0``, ``trend0`` and ``season0``, and the final states ``level``, ``trend`` and ``season``, where
``season`` starts at the next month. Unused components are null, or empty for the seasonal arrays. A
series that is too short keeps its row, with ``status`` set to ``too_short`` and null fit columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillcast.functions.arrays import indices, square, total
from tillcast.functions.reuse import expand_struct_once, let, evaluate_once
from tillcast.kernels import smoothing as kernel
from tillcast.kernels.batches import apply_kernel
from tillcast.operators.forecasts import is_fitted, status
from tillcast.operators.search import best_candidate, corrected_aic
from tillcast.timeline import MONTHS_PER_YEAR


@dataclass(frozen=True)
class SmoothingModel:
    """A classic smoothing model: its output name, ETS specification and minimum series length."""

    name: str
    spec: str
    min_months: int


SES = SmoothingModel("ses", kernel.SES, 3)
HOLT = SmoothingModel("holt", kernel.HOLT, 5)
HOLT_WINTERS = SmoothingModel("holt_winters", kernel.HOLT_WINTERS, 2 * MONTHS_PER_YEAR)
CLASSIC_MODELS = (SES, HOLT, HOLT_WINTERS)

# Candidates for automatic model selection, simplest first. Models with additive errors and
# multiplicative seasonality are excluded because their forecast variance is infinite.
ETS_SPECS = [
    f"{error},{trend},{season}"
    for season in ("N", "A", "M")
    for trend in ("N", "A", "Ad")
    for error in ("A", "M")
    if (error, season) != ("A", "M")
]
ETS_MIN_MONTHS = 5
PERFECT_FIT_TOLERANCE = 1e-9


def with_models(
    series: DataFrame, models: Sequence[SmoothingModel] = CLASSIC_MODELS
) -> DataFrame:
    """Explode each series into one row per ``model``."""
    return series.withColumn("model", explode(lit([model.name for model in models])))


def with_feasible_models(
    series: DataFrame, models: Sequence[SmoothingModel] = CLASSIC_MODELS
) -> DataFrame:
    """Explode each series into one row per ``model`` whose minimum length it meets."""
    return with_models(series, models).filter(
        col("n") >= _model_attribute("min_months")
    )


def fit_grid_search(
    series: DataFrame, horizon: int, grids: kernel.Grids | None = None
) -> DataFrame:
    """Fit each row's classic ``model`` by grid search over its parameters, with fixed initial states.

    Unlike :func:`fit_least_squares`, this does not depend on an optimiser, and it is much cheaper.
    ``grids`` maps model names to ``(alpha, beta, gamma)`` points that override the default grid, with 0
    for a parameter that the model does not use. Pass a single point to fix the parameters.
    """
    grids_by_spec = {
        m.spec: (grids or {}).get(m.name, kernel.GRIDS[m.spec]) for m in CLASSIC_MODELS
    }
    fit_fn = update_wrapper(
        partial(kernel.fit_on_grid, grids=grids_by_spec), kernel.fit_on_grid
    )
    return with_forecast(_fit(_with_spec(series), fit_fn, "ys"), horizon)


def fit_least_squares(series: DataFrame, horizon: int) -> DataFrame:
    """Fit each row's classic ``model`` by least squares over smoothing parameters and initial states."""
    return with_forecast(
        _fit(_with_spec(series), kernel.fit_by_likelihood, "ys"), horizon
    )


def select_ets(series: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Fit every eligible ETS model to each series and keep the one with the lowest ``aicc``."""
    best_fits = _select_best_ets(
        series.withColumn("status", status(ETS_MIN_MONTHS)), keys, "ys"
    )
    return with_forecast(best_fits, horizon)


def smooth_then_select_ets(
    series: DataFrame, keys: Sequence[str], horizon: int, order: int = 3
) -> DataFrame:
    """Fit the moving-average model: :func:`select_ets` on the centred average, added as ``smoothed``.

    The moving average ends ``order // 2`` months early. Those months are also forecast and then dropped,
    so that the model is evaluated on the same months as all other models.
    """
    half_window, ys = order // 2, col("ys")

    def centred_average(start: Column) -> Column:
        window_sum = total(F.slice(ys, start + 1, 2 * half_window + 1))
        return (
            window_sum
            if order % 2
            else window_sum - (ys[start] + ys[start + order]) / 2
        ) / order

    smoothed = series.withColumn(
        "status", status(ETS_MIN_MONTHS + 2 * half_window)
    ).withColumn(
        "smoothed",
        evaluate_once(transform(indices(col("n") - 2 * half_window), centred_average)),
    )
    return with_forecast(
        _select_best_ets(smoothed, keys, "smoothed"), horizon, skipped=half_window
    )


def with_forecast(fits: DataFrame, horizon: int, skipped: int = 0) -> DataFrame:
    """Add point forecasts as ``yhat_path``, omitting the first ``skipped`` months after the final states.

    The ``steps`` array holds the number of months ahead for each forecast.
    """
    steps = sequence(lit(skipped + 1), lit(skipped + horizon))
    yhat_path = transform(
        steps, lambda step: _additive_part(step) * _seasonal_factor(step)
    )
    return fits.withColumns({"steps": steps, "yhat_path": yhat_path})


def with_standard_errors(fits: DataFrame) -> DataFrame:
    """Add ``se_path``. With multiplicative seasonality, entries beyond twelve months are approximate."""

    def append_step(acc: Column, step: Column) -> Column:
        """Append this step's shock variance and total forecast error variance."""

        def append_variances(propagated_var: Column) -> Column:
            is_multiplicative = col("spec").startswith("M")
            scale = when(
                is_multiplicative, square(_additive_part(step)) + propagated_var
            ).otherwise(1)
            shock_var = col("sigma2") * scale
            return array_append(
                acc,
                struct(
                    shock_var.alias("shock"),
                    (shock_var + propagated_var).alias("error"),
                ),
            )

        propagated_terms = transform(
            acc, lambda x, j: x["shock"] * square(shock_weight(step - j - 1))
        )
        return let(total(propagated_terms), append_variances)

    def to_standard_errors(acc: Column) -> Column:
        variances = acc["error"]
        return transform(
            "steps",
            lambda step: sqrt(variances[step - 1]) * F.abs(_seasonal_factor(step)),
        )

    all_steps = sequence(lit(1), array_max("steps"))
    initial_state = array().cast("array<struct<shock: double, error: double>>")
    return fits.withColumn(
        "se_path", aggregate(all_steps, initial_state, append_step, to_standard_errors)
    )


def shock_weight(lag: Column) -> Column:
    """Return the weight of one month's error in the forecast ``lag`` months later."""
    seasonal = when(lag % MONTHS_PER_YEAR == 0, zeroifnull("gamma")).otherwise(0)
    return col("alpha") + zeroifnull("beta") * _trend_multiplier(lag) + seasonal


def smooth_level(series: DataFrame, alpha: float) -> DataFrame:
    """Add the final ``level`` and ``sse`` of simple exponential smoothing with a fixed ``alpha``.

    The level is initialised to ``ys[0]``.
    """

    def update_state(state: Column, y: Column) -> Column:
        error = y - state["level"]
        level = state["level"] + alpha * error
        sse = state["sse"] + square(error)
        return struct(level.alias("level"), sse.alias("sse"))

    initial_state = struct(col("ys")[0].alias("level"), lit(0.0).alias("sse"))
    return series.select(
        "*", expand_struct_once(aggregate("ys", initial_state, update_state))
    )


def update_states(fits: DataFrame, y: Column) -> DataFrame:
    """Update the states of classic fits with one new observation, keeping their parameters fixed."""
    projected_level = col("level") + zeroifnull("trend")
    season = get("season", 0)
    error = y - projected_level - zeroifnull(season)
    rotated_season = array_append(
        F.slice("season", 2, MONTHS_PER_YEAR - 1), season + col("gamma") * error
    )
    return fits.withColumns(
        {
            "n": col("n") + 1,
            "level": projected_level + col("alpha") * error,
            "trend": col("trend") + col("beta") * error,
            "season": when(season.isNull(), col("season")).otherwise(rotated_season),
        }
    )


def model_summary_columns(is_smoothing_fit: Column) -> list[Column]:
    """Return a fit's ``spec``, ``params`` and ``state0`` columns, with nulls for unused components."""
    seasonal_states = transform(
        indices(MONTHS_PER_YEAR), lambda month: get("season0", month)
    )
    columns = {
        "spec": col("spec"),
        "params": array("alpha", "beta", "gamma", "phi"),
        "state0": concat(array("level0", "trend0"), seasonal_states),
    }
    return [
        when(is_smoothing_fit, column).alias(name) for name, column in columns.items()
    ]


def n_smoothing_params() -> Column:
    """Count the smoothing and damping parameters of a fit."""
    return (
        1
        + _has_trend().cast("int")
        + _is_damped().cast("int")
        + _has_season().cast("int")
    )


def _n_estimated_params() -> Column:
    """Count parameters and initial states. The twelfth seasonal state is determined by the other eleven."""
    n_initial_states = (
        1 + _has_trend().cast("int") + (MONTHS_PER_YEAR - 1) * _has_season().cast("int")
    )
    return n_smoothing_params() + n_initial_states


def _has_trend() -> Column:
    return ~col("spec").contains(",N,")


def _is_damped() -> Column:
    return col("spec").contains(",Ad,")


def _has_season() -> Column:
    return ~col("spec").endswith("N")


def _trend_multiplier(steps: Column) -> Column:
    """Return the cumulative trend multiplier over ``steps`` months, including any damping."""
    phi = col("phi")
    return coalesce(phi * (1 - F.pow(phi, steps)) / (1 - phi), steps)


def _seasonal_state(step: Column) -> Column:
    return zeroifnull(get("season", (step - 1) % MONTHS_PER_YEAR))


def _additive_part(step: Column) -> Column:
    projected_level = col("level") + _trend_multiplier(step) * zeroifnull("trend")
    return projected_level + when(
        col("spec").endswith("A"), _seasonal_state(step)
    ).otherwise(0)


def _seasonal_factor(step: Column) -> Column:
    return when(col("spec").endswith("M"), _seasonal_state(step)).otherwise(1)


def _model_attribute(attribute: str) -> Column:
    """Look up an attribute of each row's classic ``model``, returning null for any other model."""
    entries = (
        lit(value)
        for model in CLASSIC_MODELS
        for value in (model.name, getattr(model, attribute))
    )
    return create_map(*entries)[col("model")]


def _with_spec(series: DataFrame) -> DataFrame:
    return series.withColumns(
        {
            "spec": _model_attribute("spec"),
            "status": status(_model_attribute("min_months")),
        }
    )


def _fit(series: DataFrame, fit_fn: Callable, values_col: str) -> DataFrame:
    fit = apply_kernel(
        fit_fn, kernel.FIT_SCHEMA, when(is_fitted(), col(values_col)), "spec"
    )
    sigma2 = try_divide("sse", array_size(values_col) - _n_estimated_params())
    return series.select("*", expand_struct_once(fit)).withColumn("sigma2", sigma2)


def _select_best_ets(
    series: DataFrame, keys: Sequence[str], values_col: str
) -> DataFrame:
    n_obs = array_size(values_col)
    n_parameters = _n_estimated_params() + 1
    is_eligible = (
        (n_obs > n_parameters + 1)
        & (~_has_season() | (n_obs >= HOLT_WINTERS.min_months))
        & (~col("spec").contains("M") | (array_min(values_col) > 0))
    )
    is_perfect_fit = col("sse") < PERFECT_FIT_TOLERANCE
    aicc = when(~is_perfect_fit, corrected_aic(col("deviance"), n_parameters, n_obs))

    def fit_candidates(candidates: DataFrame) -> DataFrame:
        eligible_df = candidates.withColumn("spec", col("candidate")).filter(
            ~is_fitted() | is_eligible
        )
        return _fit(eligible_df, kernel.fit_by_likelihood, values_col).withColumn(
            "aicc", aicc
        )

    score = when(is_perfect_fit, float("-inf")).otherwise(col("aicc"))
    batch_keys = (substring("candidate", -1, 1), "candidate", n_obs)
    return best_candidate(
        series,
        keys,
        when(is_fitted(), lit(ETS_SPECS)),
        fit_candidates,
        score,
        batch_keys,
    )
