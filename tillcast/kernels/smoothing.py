"""Estimate smoothing weights and initial states of exponential smoothing models (Hyndman et al., 2002).

A ``spec`` such as ``M,Ad,N`` gives the error, trend and seasonal components: ``N`` for none, ``A`` for
additive, ``Ad`` for damped and ``M`` for multiplicative. A parameter vector holds alpha, beta,
gamma, phi, the initial level and trend and, for seasonal models, the 12 initial seasonal states.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np

from tillcast.kernels.batches import Fields
from tillcast.kernels.least_squares import (
    make_blockwise,
    linear_step,
    minimise,
    sum_of_squares,
)
from tillcast.timeline import MONTHS_PER_YEAR

Grids = Mapping[str, Sequence[tuple[float, float, float]]]

FIT_SCHEMA = (
    "alpha double, beta double, gamma double, phi double, "
    "level0 double, trend0 double, season0 array<double>, "
    "level double, trend double, season array<double>, "
    "residuals array<double>, sse double, deviance double"
)

SES = "A,N,N"
HOLT = "A,A,N"
HOLT_WINTERS = "A,A,A"
MIN_WEIGHT, MAX_WEIGHT = 0.0001, 0.9999
MIN_DAMPING, MAX_DAMPING = 0.8, 0.98

# Default search grids of (alpha, beta, gamma). Ties go to the earliest entry.
_TREND_GRID = [
    (a, b) for a in (0.1, 0.3, 0.5, 0.7, 0.9) for b in (0.01, 0.1, 0.3) if b <= a
]
GRIDS: Grids = {
    SES: [(a / 100, 0, 0) for a in range(1, 100)],
    HOLT: [(a, b, 0) for a, b in _TREND_GRID],
    HOLT_WINTERS: [
        (a, b, g) for a, b in _TREND_GRID for g in (0.05, 0.25, 0.45) if g < 1 - a
    ],
}
GRID_TIE_TOLERANCE = 1e-9

# Seed values of alpha: three grids used with minimum beta and gamma, and one with beta equal to alpha.
_FINE_SEED_GRID = np.linspace(0, 1, 50) ** 2
_SEED_GRID = np.linspace(0, 1, 11)
_COARSE_SEED_GRID = (0, 0.1, 0.3, 0.6, 1)
_FULL_TREND_SEED_GRID = (0.02, 0.05, 0.12, 0.25, 0.8)
_SEED_DAMPING = 0.95

_ALPHA, _BETA, _GAMMA, _PHI, _LEVEL, _TREND, _SEASON = range(7)
_POINTS_PER_GRID_PASS = 8192
_ROWS_PER_SEARCH = 2048


class _SeriesGroup:
    """A batch of series ``y`` with lengths ``n`` whose ``specs`` have the same seasonal component."""

    def __init__(self, y: np.ndarray, n: np.ndarray, specs: np.ndarray) -> None:
        error, trend, season = np.array([spec.split(",") for spec in specs]).T
        self.y = y
        self.n = n
        self.specs = specs
        self.season = season[0]
        self.is_relative = error == "M"
        self.has_trend = trend != "N"
        self.is_damped = trend == "Ad"
        self.rows = np.arange(len(n))


def fit_on_grid(
    y: np.ndarray, n: np.ndarray, specs: np.ndarray, grids: Grids
) -> Fields:
    """Grid-search the weights for the lowest SSE, with initial states fixed from the first months."""
    return _fit_groups(partial(_grid_search, grids=grids), y, n, specs, labels=specs)


def fit_by_likelihood(y: np.ndarray, n: np.ndarray, specs: np.ndarray) -> Fields:
    """Jointly estimate weights and initial states by maximum likelihood."""
    return _fit_groups(
        _maximise_likelihood, y, n, specs, labels=np.array([spec[-1] for spec in specs])
    )


def _fit_groups(
    estimator: Callable[[_SeriesGroup], np.ndarray],
    y: np.ndarray,
    n: np.ndarray,
    specs: np.ndarray,
    labels: np.ndarray,
) -> Fields:
    fitted_rows, results = [], []
    for label in set(labels):
        label_rows = np.flatnonzero(labels == label)
        for rows in _chunks(label_rows[np.argsort(n[label_rows])], _ROWS_PER_SEARCH):
            group = _SeriesGroup(y[rows], n[rows], specs[rows])
            results.append(_summarise_fits(group, estimator(group)))
            fitted_rows.append(rows)
    order = np.argsort(np.concatenate(fitted_rows))
    return {
        name: np.concatenate([fields[name] for fields in results])[order]
        for name in results[0]
    }


def _chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / size))


def _to_time_major(y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Transpose to one row per month, so that each recursion step reads contiguous memory."""
    return np.ascontiguousarray(y[:, : n.max()].T)


def _run_recursion(
    observations: np.ndarray, parameters: np.ndarray, season_type: str
) -> Iterator[tuple]:
    """Yield the one-step error and the updated level, trend and seasonal states for each month."""
    alpha, beta, gamma, phi, level, trend, *season = parameters
    has_trend = beta.any()
    for t, actual in enumerate(observations):
        if has_trend:
            trend = phi * trend
            level = level + trend
        month = t % MONTHS_PER_YEAR
        if season_type == "N":
            adjusted_error = error = actual - level
        elif season_type == "A":
            adjusted_error = error = actual - level - season[month]
            season[month] = season[month] + gamma * error
        else:
            error = actual - level * season[month]
            adjusted_error = error / season[month]
            season[month] = season[month] + gamma * error / level
        level = level + alpha * adjusted_error
        if has_trend:
            trend = trend + beta * adjusted_error
        yield error, level, trend, season


def _likelihood_terms(
    observations: np.ndarray, errors: np.ndarray, n: np.ndarray, is_relative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``errors`` to innovations in place, and return them with the mean log of their scale."""
    min_length = n.min()
    is_padding = np.arange(min_length, len(observations))[:, None] >= n
    errors[min_length:][is_padding] = 0
    if not is_relative.any():
        return errors, np.zeros(len(n))
    scale = observations - errors
    scale[min_length:][is_padding] = scale[:, ~is_relative] = 1
    errors /= scale
    return errors, np.log(np.abs(scale, out=scale), out=scale).sum(axis=0) / n


def _fixed_initial_states(y: np.ndarray, spec: str) -> list[np.ndarray]:
    """Return the initial level, trend and seasonal states that predict the first months exactly."""
    if spec == SES:
        return [y[:, 0], np.zeros(len(y))]
    if spec == HOLT:
        return [2 * y[:, 0] - y[:, 1], y[:, 1] - y[:, 0]]
    period = MONTHS_PER_YEAR
    first_year_mean = y[:, :period].mean(axis=1)
    second_year_mean = y[:, period : 2 * period].mean(axis=1)
    trend = (second_year_mean - first_year_mean) / period
    level = first_year_mean - (period + 1) / 2 * trend
    return [level, trend, *(y[:, i] - level - (i + 1) * trend for i in range(period))]


def _grid_search(group: _SeriesGroup, grids: Grids = GRIDS) -> np.ndarray:
    grid = np.array(grids[group.specs[0]]).T
    fixed_params = np.array(
        [np.ones(len(group.n)), *_fixed_initial_states(group.y, group.specs[0])]
    )
    best_indices = []
    for rows in _chunks(group.rows, math.ceil(_POINTS_PER_GRID_PASS / grid.shape[1])):
        n = group.n[rows]
        weights = grid[:, :, None].repeat(len(rows), axis=2)
        steps = _run_recursion(
            _to_time_major(group.y[rows], n),
            [*weights, *fixed_params[:, rows]],
            group.season,
        )
        sse = np.zeros(weights.shape[1:])
        for t, (error, *_) in enumerate(steps):
            sse += error**2 if t < n.min() else np.where(t < n, error**2, 0)
        min_sse = np.nanmin(sse, axis=0)
        best_indices.append(
            (sse <= min_sse + GRID_TIE_TOLERANCE * (1 + min_sse)).argmax(axis=0)
        )
    return np.vstack([grid[:, np.concatenate(best_indices)], fixed_params])


def _maximise_likelihood(group: _SeriesGroup) -> np.ndarray:
    """Fit initial states for each set of seed weights, then optimise each series from its best seed."""
    scale = np.where(group.y.any(axis=1), np.abs(group.y).sum(axis=1) / group.n, 1)
    y = group.y / scale[:, None]
    all_observations = _to_time_major(y, group.n)

    def one_step_errors(
        points: np.ndarray, rows: np.ndarray, relative: bool
    ) -> np.ndarray:
        n = group.n[rows]
        observations = all_observations[: n.max()].take(rows, axis=1)
        steps = _run_recursion(
            observations, _to_parameters(group, points, rows), group.season
        )
        errors = np.array([error for error, *_ in steps])
        errors, mean_log_scale = _likelihood_terms(
            observations, errors, n, group.is_relative[rows] & relative
        )
        if mean_log_scale.any():
            errors *= np.exp(mean_log_scale)
        return errors

    residual_fn = make_blockwise(partial(one_step_errors, relative=True), y.shape[1])
    initial_guess = _guess_initial_states(group, y)
    lower, upper = _bounds(group, initial_guess.shape)

    series_indices, weights = _seed_weights(group)
    seeds = np.hstack([weights, initial_guess[series_indices, _PHI:]])
    cost = np.empty(len(series_indices))
    # Seed weights are held fixed, so they are not unknowns when solving for the initial states.
    fixed_weights = np.ascontiguousarray(seeds[:, :_LEVEL].T)

    def errors_from_initial_states(
        states: np.ndarray, seed_indices: np.ndarray
    ) -> np.ndarray:
        return one_step_errors(
            np.vstack([fixed_weights.take(seed_indices, axis=1), states]),
            series_indices[seed_indices],
            relative=False,
        )

    additive_residual_fn = make_blockwise(errors_from_initial_states, y.shape[1])
    for batch in _chunks(np.arange(len(series_indices)), _ROWS_PER_SEARCH):
        is_free = np.isinf(upper[series_indices[batch], _LEVEL:])
        seeds[batch, _LEVEL:] = linear_step(
            additive_residual_fn, seeds[batch, _LEVEL:], batch, is_free
        )
        cost[batch] = sum_of_squares(residual_fn(seeds[batch], series_indices[batch]))
    seed_order = np.lexsort((cost, series_indices))
    best_seeds = seeds[
        seed_order[np.searchsorted(series_indices[seed_order], group.rows)]
    ]

    solution, _ = minimise(residual_fn, best_seeds, lower, upper)
    parameters = _to_parameters(group, solution.T, group.rows)
    parameters[_LEVEL : _SEASON if group.season == "M" else None] *= scale
    return parameters


def _to_parameters(
    group: _SeriesGroup, points: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Convert points in the box-constrained search space to model parameters.

    A point holds beta and gamma as fractions of their feasible ranges given alpha, and 11 seasonal states.
    """
    alpha, season = points[_ALPHA], points[_SEASON:]
    beta = _fraction_to_weight(points[_BETA], highest=alpha) * group.has_trend[rows]
    gamma = _fraction_to_weight(points[_GAMMA], highest=1 - alpha)
    seasonal_total = MONTHS_PER_YEAR if group.season == "M" else 0
    last_seasonal_state = [seasonal_total - sum(season)] if len(season) else []
    return np.vstack([alpha, beta, gamma, points[_PHI:], *last_seasonal_state])


def _fraction_to_weight(fraction: np.ndarray, highest: np.ndarray) -> np.ndarray:
    return np.where(
        fraction == 1, highest, MIN_WEIGHT + fraction * (highest - MIN_WEIGHT)
    )


def _weight_to_fraction(weight: np.ndarray, highest: np.ndarray) -> np.ndarray:
    return np.clip((weight - MIN_WEIGHT) / (highest - MIN_WEIGHT), 0, 1)


def _bounds(
    group: _SeriesGroup, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper search bounds. Unused parameters are fixed by equal bounds."""
    lower = np.full(shape, -np.inf)
    upper = np.full(shape, np.inf)
    # Keep alpha just below its maximum, or rounding would make gamma's feasible range empty.
    lower[:, _ALPHA], upper[:, _ALPHA] = MIN_WEIGHT, MAX_WEIGHT - 1e-15
    lower[:, _BETA], upper[:, _BETA] = 0, np.where(group.has_trend, 1, 0)
    lower[:, _GAMMA], upper[:, _GAMMA] = 0, 0 if group.season == "N" else 1
    lower[:, _PHI] = np.where(group.is_damped, MIN_DAMPING, 1)
    upper[:, _PHI] = np.where(group.is_damped, MAX_DAMPING, 1)
    lower[~group.has_trend, _TREND] = upper[~group.has_trend, _TREND] = 0
    return lower, upper


def _guess_initial_states(group: _SeriesGroup, y: np.ndarray) -> np.ndarray:
    """Initialise with zero trend, the first year's mean level, and seasonal indices from monthly means."""
    n, period = group.n, MONTHS_PER_YEAR
    initial_guess = np.zeros((len(n), _SEASON))
    initial_guess[:, _PHI] = np.where(group.is_damped, _SEED_DAMPING, 1)
    initial_guess[:, _LEVEL] = y[:, :period].sum(axis=1) / np.minimum(n, period)
    if group.season == "N":
        return initial_guess
    monthly_means = np.column_stack(
        [y[:, i::period].sum(axis=1) / np.ceil((n - i) / period) for i in range(period)]
    )
    overall_mean = monthly_means.mean(axis=1, keepdims=True)
    seasonal_states = (
        monthly_means / overall_mean
        if group.season == "M"
        else monthly_means - overall_mean
    )
    return np.hstack([initial_guess, seasonal_states[:, :-1]])


def _seed_weights(group: _SeriesGroup) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's series index and its weights in search-space coordinates.

    Models in ``GRIDS`` are seeded with a range of alphas and their grid-search optimum, so the final fit is
    never worse than either. For level-only models, the alpha grid is fine enough to find the global optimum.
    """
    series_indices, seeds = [], []
    for spec in set(group.specs):
        rows = np.flatnonzero(group.specs == spec)
        alphas = _SEED_GRID if spec in GRIDS else _COARSE_SEED_GRID
        seed_grid = [
            (alpha, 0, 0)
            for alpha in (_FINE_SEED_GRID if spec.endswith("N,N") else alphas)
        ]
        if group.has_trend[rows[0]]:
            seed_grid += [(alpha, 1, 0) for alpha in _FULL_TREND_SEED_GRID]
        series_indices.append(rows.repeat(len(seed_grid)))
        seeds.append(
            np.tile(
                np.clip(seed_grid, (MIN_WEIGHT, 0, 0), (0.999, 1, 1)), (len(rows), 1)
            )
        )
        if spec in GRIDS:
            alpha, beta, gamma = _grid_search(
                _SeriesGroup(group.y[rows], group.n[rows], group.specs[rows])
            )[:_PHI]
            series_indices.append(rows)
            seeds.append(
                np.column_stack(
                    [
                        alpha,
                        _weight_to_fraction(beta, alpha),
                        _weight_to_fraction(gamma, 1 - alpha),
                    ]
                )
            )
    return np.concatenate(series_indices), np.vstack(seeds)


def _summarise_fits(group: _SeriesGroup, parameters: np.ndarray) -> Fields:
    """Compute the ``FIT_SCHEMA`` fields of each fit. ``season`` starts with the month after the series ends."""
    n = group.n
    observations = _to_time_major(group.y, group.n)
    errors = np.full(group.y.T.shape, np.nan)
    initial_states, final_states = np.full((2, 2 + MONTHS_PER_YEAR, len(n)), np.nan)
    initial_states[: len(parameters) - _LEVEL] = parameters[_LEVEL:]
    for t, (error, level, trend, season) in enumerate(
        _run_recursion(observations, parameters, group.season)
    ):
        errors[t] = np.where(t < n, error, np.nan)
        if (is_last_step := n == t + 1).any():
            next_month = (t + 1) % MONTHS_PER_YEAR
            states = np.array(
                [level, trend, *season[next_month:], *season[:next_month]]
            )
            final_states[: len(states), is_last_step] = states[:, is_last_step]
    innovations, mean_log_scale = _likelihood_terms(
        observations, errors[: len(observations)].copy(), n, group.is_relative
    )
    sse = (innovations**2).sum(axis=0)
    return {
        "alpha": parameters[_ALPHA],
        "beta": np.where(group.has_trend, parameters[_BETA], np.nan),
        "gamma": np.where(group.season != "N", parameters[_GAMMA], np.nan),
        "phi": np.where(group.is_damped, parameters[_PHI], np.nan),
        "level0": initial_states[0],
        "trend0": np.where(group.has_trend, initial_states[1], np.nan),
        "season0": initial_states[2:].T,
        "level": final_states[0],
        "trend": np.where(group.has_trend, final_states[1], np.nan),
        "season": final_states[2:].T,
        "residuals": errors.T,
        "sse": sse,
        "deviance": n * (np.log(sse) + 2 * mean_log_scale),
    }
