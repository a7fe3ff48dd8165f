"""Unoptimized single-series reference implementations of the statistics, sharing no code with the library."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import cache

import numpy as np

MIN_MONTHS = {"ses": 3, "holt": 5, "holt_winters": 24}
N_ESTIMATES = {"ses": 2, "holt": 4, "holt_winters": 16}
Z80, Z95 = 1.2815515655, 1.9599639845


def rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def stl(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the seasonal and trend components of the STL decomposition."""
    t, trend = np.arange(len(y)), np.zeros(len(y))
    knots = sorted({*t[::2], t[-1]})
    for _ in range(2):
        means = np.array([(y - trend)[month::12].mean() for month in range(12)])
        seasonal = (means - means.mean())[t % 12]
        fits = []
        for knot in knots:
            neighbors = np.argsort(abs(t - knot))[:19]
            weights = (
                1 - (abs(neighbors - knot) / abs(neighbors - knot).max()) ** 3
            ) ** 3
            fits.append(
                np.polyfit(
                    neighbors - knot,
                    (y - seasonal - y[0])[neighbors],
                    1,
                    w=weights**0.5,
                )[1]
            )
        trend = y[0] + np.interp(t, knots, fits)
    return seasonal, trend


def compute_seasonal_strength(y: np.ndarray) -> float | None:
    if len(y) < 25:
        return None
    seasonal, trend = stl(y)
    detrended_var = np.var(y - trend, ddof=1)
    return (
        max(0.0, 1 - np.var(y - trend - seasonal, ddof=1) / detrended_var)
        if detrended_var >= 1e-9
        else None
    )


def kpss(x: np.ndarray) -> float | None:
    if x.min() == x.max():
        return None
    e = x - x.mean()
    lags = int(3 * math.sqrt(len(x)) / 13)
    variance = e @ e + 2 * sum(
        (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1)
    )
    return (e.cumsum() ** 2).sum() / (len(x) * variance)


def difference(y: np.ndarray, d: int, seasonal_d: int) -> np.ndarray:
    return np.diff(y[12:] - y[:-12] if seasonal_d else y, d)


def acf(x: np.ndarray, max_lag: int) -> np.ndarray | None:
    e = x - x.mean()
    return (
        np.array([e[k:] @ e[:-k] / (e @ e) for k in range(1, max_lag + 1)])
        if e @ e >= 1e-9
        else None
    )


def toeplitz(first_row: np.ndarray) -> np.ndarray:
    t = np.arange(len(first_row))
    return first_row[abs(t - t[:, None])]


def chi_square_sf(x: float, df: int) -> float:
    tail = math.erfc(math.sqrt(x / 2)) if df % 2 else 0.0
    shapes = np.arange(df % 2 / 2, df / 2)
    return tail + sum(
        (x / 2) ** a * math.exp(-x / 2) / math.gamma(a + 1) for a in shapes
    )


def ljung_box(residuals: np.ndarray, max_lag: int, df: int) -> tuple:
    """Return the Ljung-Box statistic, its p-value, and whether the residuals pass as white noise (p > 0.05)."""
    r, n = acf(residuals, max_lag), len(residuals)
    if r is None:
        return None, None, None
    q = n * (n + 2) * (r**2 / (n - np.arange(1, max_lag + 1))).sum()
    return q, chi_square_sf(q, df), bool(chi_square_sf(q, df) > 0.05)


def smooth(y, params, level, trend=0.0, season=None, multiplicative=False, horizon=3):
    """Return one-step fitted values and forecasts of an ETS model. Unused smoothing parameters may be ``None``."""
    alpha, beta, gamma, phi = [*params, None, None, None][:4]
    beta = beta or 0
    gamma = gamma or 0
    phi = phi or 1
    trend = trend or 0
    season, fitted = [
        value or 0 for value in ([0] * 12 if season is None else season)
    ], []
    for t, actual in enumerate([*map(float, y), *[None] * horizon]):
        base, s = level + phi * trend, season[t % 12]
        fitted.append(base * s if multiplicative else base + s)
        error = 0 if actual is None else actual - fitted[-1]
        level = base + alpha * error / (s if multiplicative else 1)
        trend = phi * trend + beta * error / (s if multiplicative else 1)
        season[t % 12] = s + gamma * error / (base if multiplicative else 1)
    return np.array(fitted[: len(y)]), np.array(fitted[len(y) :])


def min_sse_over_initial_states(y: np.ndarray, params: tuple, model: str) -> float:
    """Return the minimum SSE over all initial states. Fitted values are linear in them, so least squares applies."""

    def compute_fitted(values, initial_states):
        return smooth(
            values,
            params,
            initial_states[0],
            initial_states[1],
            list(initial_states[2:]),
        )[0]

    n_states = {"ses": 1, "holt": 2, "holt_winters": 14}[model]
    design_matrix = np.array(
        [compute_fitted(0 * y, unit) for unit in np.eye(14)[:n_states].tolist()]
    ).T
    errors = y - compute_fitted(y, [0.0] * 14)
    return (
        (
            errors
            - design_matrix @ np.linalg.lstsq(design_matrix, errors, rcond=1e-10)[0]
        )
        ** 2
    ).sum()


@dataclass
class GridFit:
    weights: tuple
    residuals: np.ndarray
    yhat: np.ndarray
    sse: float
    sigma2: float

    @property
    def carried(self) -> np.ndarray:
        """Error propagation (psi) weights at lags of 0, 1 and 2 months."""
        return np.r_[1, self.weights[0] + np.array([1, 2]) * (self.weights[1] or 0)]

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(self.sigma2 * np.cumsum(self.carried**2))


def grid_fits(y: np.ndarray) -> dict[str, GridFit]:
    """Return the grid search fit of every model that the series is long enough for, simplest model first."""
    return {
        name: _grid_fit(tuple(y.tolist()), name)
        for name, n in MIN_MONTHS.items()
        if len(y) >= n
    }


@cache
def _grid_fit(y: tuple, model: str) -> GridFit:
    pairs = [
        (a, b) for a in (0.1, 0.3, 0.5, 0.7, 0.9) for b in (0.01, 0.1, 0.3) if b <= a
    ]
    if model == "ses":
        grid = [(a / 100, None, None) for a in range(1, 100)]
        initial_states = (y[0],)
    elif model == "holt":
        grid = [(a, b, None) for a, b in pairs]
        initial_states = (2 * y[0] - y[1], y[1] - y[0])
    else:
        grid = [(a, b, g) for a, b in pairs for g in (0.05, 0.25, 0.45) if g < 1 - a]
        trend = (sum(y[12:24]) - sum(y[:12])) / 144
        level = sum(y[:12]) / 12 - 6.5 * trend
        initial_states = (
            level,
            trend,
            [y[i] - level - (i + 1) * trend for i in range(12)],
        )
    fits = []
    for params in grid:
        fitted, yhat = smooth(y, params, *initial_states)
        sse = ((y - fitted) ** 2).sum()
        fits.append(
            GridFit(params, y - fitted, yhat, sse, sse / (len(y) - N_ESTIMATES[model]))
        )
    min_sse = min(fit.sse for fit in fits)
    return next(fit for fit in fits if fit.sse <= min_sse + 1e-9 * (1 + min_sse))


def plan(y: np.ndarray) -> tuple[str, np.ndarray, GridFit | None]:
    """Select a model on a three-month holdout, refit on the full series, and return its name, forecasts and fit."""
    scores = {name: rms(y[-3:] - fit.yhat) for name, fit in grid_fits(y[:-3]).items()}
    if not scores:
        return "naive", np.repeat(y[-1], 3), None
    model = next(
        name
        for name, score in scores.items()
        if score <= 1.05 * min(scores.values()) + 1e-9
    )
    return model, grid_fits(y)[model].yhat, grid_fits(y)[model]


def sum_series(series) -> np.ndarray:
    """Return the monthly sum of series that end in the same month."""
    return np.array(
        [*map(sum, itertools.zip_longest(*(ys[::-1] for ys in series), fillvalue=0))]
    )[::-1]


@dataclass
class Arma:
    """A seasonal ARMA model, evaluated using its full covariance matrix."""

    ar: list = ()
    ma: list = ()
    sar: list = ()
    sma: list = ()

    def polynomials(self) -> list[np.ndarray]:
        def expand(nonseasonal, seasonal, sign):
            seasonal_poly = np.zeros(12 * len(seasonal) + 1)
            seasonal_poly[::12] = [1, *(sign * value for value in seasonal)]
            return np.convolve(
                [1, *(sign * value for value in nonseasonal)], seasonal_poly
            )

        return [expand(self.ar, self.sar, -1), expand(self.ma, self.sma, 1)]

    def smallest_root(self) -> float:
        max_inverse_root = max(
            abs(np.roots(p)).max(initial=1e-9) for p in self.polynomials()
        )
        return 1 / max_inverse_root

    def covariance(self, size: int) -> np.ndarray:
        ar, ma = (
            abs(np.fft.rfft(polynomial, 8192)) ** 2 for polynomial in self.polynomials()
        )
        return toeplitz(np.fft.irfft(ma / ar)[:size])

    def whiten(self, x: np.ndarray, mu: float | None) -> tuple[np.ndarray, float]:
        """Return the residuals and the log-likelihood at the MLE variance. Estimate ``mu`` if it is ``np.nan``."""
        factor = np.linalg.cholesky(self.covariance(len(x)))
        errors, ones = np.linalg.solve(factor, np.c_[x, np.ones(len(x))]).T
        errors = errors - ones * (
            ones @ errors / (ones @ ones) if mu is np.nan else mu or 0
        )
        deviance = len(x) * (math.log(2 * math.pi * np.mean(errors**2)) + 1)
        return errors, -deviance / 2 - np.log(factor.diagonal()).sum()

    def forecast(
        self, y: np.ndarray, d: int, seasonal_d: int, mu: float | None, horizon: int = 3
    ):
        """Return the point forecasts and their standard errors in units of sigma."""
        x = difference(y, d, seasonal_d) - (mu or 0)
        covariance = self.covariance(len(x) + horizon)
        m = len(x)
        extended = y
        for diff_forecast in covariance[m:, :m] @ np.linalg.solve(
            covariance[:m, :m], x
        ) + (mu or 0):
            extended = np.r_[
                extended,
                diff_forecast - difference(np.r_[extended, 0], d, seasonal_d)[-1],
            ]
        ar, ma = self.polynomials()
        for factor in [[1, -1]] * d + [[1, *[0] * 11, -1]] * seasonal_d:
            ar = np.convolve(ar, factor)
        ar, ma = (
            np.r_[polynomial, np.zeros(horizon)][:horizon] for polynomial in (ar, ma)
        )
        return extended[-horizon:], np.sqrt(
            np.cumsum(np.linalg.solve(np.tril(toeplitz(ar)), ma) ** 2)
        )
