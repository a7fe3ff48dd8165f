"""Test that smoothing fits are reproducible from their reported parameters and no worse than simple baselines."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force, odd_tables
from tests.support import close, group_forecasts_by_item, create_packed_series
from tillcast.operators import smoothing as operators
from tillcast.plans import smoothing

CLASSIC_FORECASTERS = {
    "ses": smoothing.ses_forecast,
    "holt": smoothing.holt_forecast,
    "holt_winters": smoothing.holt_winters_forecast,
}
WEIGHT_GRID = [0.0001, *(step / 10 for step in range(1, 10))]


def assert_weights_in_bounds(alpha, beta=None, gamma=None, phi=None):
    assert 0.0001 <= alpha <= 0.9999
    assert beta is None or 0.0001 <= beta <= alpha
    assert gamma is None or 0.0001 <= gamma <= 1 - alpha
    assert phi is None or 0.8 <= phi <= 0.98


def iter_validated_fits(result, training, min_months):
    """Validate items, series lengths and statuses, and yield each successful fit with its forecasts and series."""
    fits = group_forecasts_by_item(result)
    assert fits.keys() == training.keys()
    for item, (fit, paths) in fits.items():
        assert fit["n"] == len(training[item])
        assert fit["status"] == ("ok" if fit["n"] >= min_months else "too_short")
        if fit["status"] == "ok":
            yield fit, paths["yhat"], training[item]
        else:
            assert all(fit[name] is None for name in result.columns[5:])


@pytest.mark.parametrize("model", CLASSIC_FORECASTERS)
def test_classic_model(spark, data_dir, training, model):
    result = CLASSIC_FORECASTERS[model](spark, data_dir)
    for fit, yhat, y in iter_validated_fits(
        result, training, brute_force.MIN_MONTHS[model]
    ):
        weights = [fit[name] for name in ("alpha", "beta", "gamma") if name in fit]
        assert_weights_in_bounds(*weights)
        initial_states = fit["level0"], fit.get("trend0"), fit.get("season0")
        fitted, forecasts = brute_force.smooth(y, weights, *initial_states)
        assert fit["sse"] == close(((y - fitted) ** 2).sum())
        assert yhat == close(forecasts)
        assert sum(fit.get("season0", [])) == close(0)

        alphas = (
            np.linspace(0.0001, 0.9999, 150).tolist() if model == "ses" else WEIGHT_GRID
        )
        min_weights = [0.0001] * (len(weights) - 1)
        baseline_sses = [
            brute_force.min_sse_over_initial_states(y, (alpha, *min_weights), model)
            for alpha in alphas
        ]
        assert (
            fit["sse"]
            <= 1.001 * min(*baseline_sses, brute_force.grid_fits(y)[model].sse) + 1e-6
        )


def aicc(n, deviance, k):
    return deviance + 2 * k * n / (n - k - 1)


def check_ets_fit(fit, y, horizon):
    """Validate an automatically selected ETS fit and return its recomputed forecasts."""
    error, trend, season = fit["spec"].split(",")
    assert (error, season) != ("A", "M")
    assert "M" not in fit["spec"] or y.min() > 0
    assert season == "N" or len(y) >= 24
    param_mask = [
        True,
        trend != "N",
        season != "N",
        trend == "Ad",
        True,
        trend != "N",
        *[season != "N"] * 12,
    ]
    assert [value is not None for value in fit["params"] + fit["state0"]] == param_mask
    assert_weights_in_bounds(*fit["params"])

    level, slope, *seasons = fit["state0"]
    fitted, forecasts = brute_force.smooth(
        y, fit["params"], level, slope, seasons, season == "M", horizon
    )
    scale = fitted if error == "M" else np.ones(len(y))
    sse = (((y - fitted) / scale) ** 2).sum()
    n = len(y)
    k = sum(param_mask) - (season != "N") + 1
    assert n > k + 1
    if sse < 1e-9:
        assert fit["aicc"] is None
        return forecasts
    assert fit["aicc"] == close(
        aicc(n, n * math.log(sse) + 2 * np.log(abs(scale)).sum(), k)
    )
    for model, baseline in brute_force.grid_fits(y).items():
        if n > (baseline_k := brute_force.N_ESTIMATES[model] + 1) + 1:
            assert fit["aicc"] <= aicc(n, n * math.log(baseline.sse), baseline_k) + 1e-6
    return forecasts


def test_auto_ets_model_selection(spark, data_dir, training):
    fits = list(
        iter_validated_fits(smoothing.auto_ets_forecast(spark, data_dir), training, 5)
    )
    for fit, yhat, y in fits:
        assert yhat == close(check_ets_fit(fit, y, 3))
    assert {fit["spec"][-1] for fit, _, _ in fits} == {"N", "A", "M"}


def test_moving_average_forecast_skips_month_lost_to_centering(
    spark, data_dir, training
):
    for fit, yhat, y in iter_validated_fits(
        smoothing.ma_forecast(spark, data_dir), training, 7
    ):
        assert fit["last_smoothed"] == close(y[-3:].mean())
        assert yhat == close(check_ets_fit(fit, (y[:-2] + y[1:-1] + y[2:]) / 3, 4)[1:])


@pytest.mark.parametrize(
    ("job", "items"),
    [
        (smoothing.ses_forecast, []),
        (smoothing.ma_forecast, [odd_tables.LINE]),
        (smoothing.holt_forecast, [odd_tables.LINE]),
        (smoothing.holt_winters_forecast, [odd_tables.LINE, odd_tables.SEASONAL]),
        (smoothing.auto_ets_forecast, [odd_tables.LINE, odd_tables.SEASONAL]),
    ],
)
def test_extrapolates_noiseless_series(spark, odd_dir, job, items):
    fits = group_forecasts_by_item(job(spark, odd_dir))
    for item in (odd_tables.CONSTANT, odd_tables.ZEROS, *items):
        assert fits[item][1]["yhat"] == close(odd_tables.SERIES[item][-3:])


@pytest.mark.parametrize("spec", ["A,Ad,A", "M,N,N", "M,A,A", "M,Ad,M"])
def test_standard_errors_match_monte_carlo_simulation(spark, spec):
    error, trend, season = spec.split(",")
    alpha = 0.4
    beta = 0.1 * (trend != "N")
    gamma = 0.3 * (season != "N")
    phi = 0.9 if trend == "Ad" else 1.0
    sigma = 0.1 if error == "M" else 5.0
    horizon = 12 if season == "M" else 15
    pattern = {
        "N": np.zeros(12),
        "A": odd_tables.SEASON * 1.0,
        "M": 1 + odd_tables.SEASON / 100,
    }[season]
    fit = spark.createDataFrame(
        [
            (
                spec,
                alpha,
                beta,
                gamma,
                phi % 1 or None,
                100.0,
                20 * beta,
                pattern.tolist(),
                sigma**2,
            )
        ],
        "spec string, alpha double, beta double, gamma double, phi double, "
        "level double, trend double, season array<double>, sigma2 double",
    )
    result = operators.with_standard_errors(
        operators.with_forecast(fit, horizon)
    ).first()

    level = 100.0
    slope = 20 * beta
    seasons = list(pattern)
    simulations = []
    for t, noise in enumerate(
        np.random.default_rng(1).normal(0, sigma, (horizon, 200_000))
    ):
        base, s = level + phi * slope, seasons[t % 12]
        expected = base * s if season == "M" else base + s
        shock = noise * (expected if error == "M" else 1)
        simulations.append(expected + shock)
        level = base + alpha * shock / (s if season == "M" else 1)
        slope = phi * slope + beta * shock / (s if season == "M" else 1)
        seasons[t % 12] = s + gamma * shock / (base if season == "M" else 1)
    assert result["yhat_path"] == pytest.approx(np.mean(simulations, axis=1), rel=0.01)
    assert result["se_path"] == pytest.approx(np.std(simulations, axis=1), rel=0.01)


def test_even_order_moving_average_halves_endpoint_weights(spark):
    y = np.random.default_rng(2).poisson(50, 20)
    fits = operators.smooth_then_select_ets(
        create_packed_series(spark, {1: y}), ["item_id"], 2, order=4
    )
    fit = operators.with_standard_errors(fits).first()
    assert fit["smoothed"] == close(np.convolve(y, [1, 2, 2, 2, 1], "valid") / 8)
    assert len(fit["yhat_path"]) == len(fit["se_path"]) == 2


def test_fit_is_independent_of_other_series_in_batch(spark):
    series = create_packed_series(
        spark, {item: odd_tables.SERIES[item] for item in (7, 14, 15, 25, 124, 139)}
    )
    batch_fits = operators.select_ets(series.coalesce(1), ["item_id"], 3).collect()
    for item in (15, 124):
        single_fit = operators.select_ets(
            series.filter(col("item_id") == item), ["item_id"], 3
        )
        assert single_fit.first() in batch_fits
