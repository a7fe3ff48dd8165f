"""Bounded nonlinear least squares, vectorised across the rows of a batch.

A batch of problems is defined by a function ``residual_fn(points, rows)``. It takes one parameter vector
per row of ``points`` and the batch row index of each, and returns one row of residuals per point.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

Residuals = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A row has converged when a step's predicted reduction is below this fraction of the sum of squares.
TOLERANCE = 1e-8
MAX_STEPS = 100

# Parameters are expected to be of order 1. Damping and progress are relative to the sum of squares.
_MAX_STEP_SIZE = 0.5
_FINITE_DIFF_STEP = 1e-7
_FIRST_DAMPING, _LEAST_DAMPING = 0.01, 1e-9
_SLOW_PROGRESS_THRESHOLD = 0.003
_ROUNDING_NOISE = 1e-28

# Large enough to amortise NumPy's per-call overhead. A power-of-two stride would cause cache conflict misses.
_BLOCK_SIZE = 4104
_SIMD_LANES = 8
# Evaluating up to this many extra finite-difference points is cheaper than a separate call.
_SMALL_PROBE_BATCH_SIZE = 1024


def empty_aligned(*shape: int) -> np.ndarray:
    """Like ``np.empty``, but cache-line aligned so that no SIMD vector spans two cache lines."""
    size = math.prod(shape)
    buffer = np.empty(size + _SIMD_LANES)
    offset = -(buffer.ctypes.data // buffer.itemsize) % _SIMD_LANES
    return buffer[offset : offset + size].reshape(shape)


def make_blockwise(evaluate: Residuals, width: int) -> Residuals:
    """Wrap ``evaluate``, which takes one column per point, to run on blocks that fit in the CPU cache.

    Blocks are padded to a multiple of the SIMD width so that every point takes the same code path.
    """

    def compute_residuals(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        result = np.zeros((len(rows), width))
        for start in range(0, len(rows), _BLOCK_SIZE):
            count = min(_BLOCK_SIZE, len(rows) - start)
            block_idx = start + np.arange(count + -count % _SIMD_LANES) % count
            values = evaluate(
                np.ascontiguousarray(points.take(block_idx, axis=0).T), rows[block_idx]
            )
            result[start : start + count, : len(values)] = values.T[:count]
        return result

    return compute_residuals


def sum_of_squares(residuals: np.ndarray) -> np.ndarray:
    """Return the sum of squared residuals per row, or infinity where it is not finite."""
    return np.nan_to_num(np.vecdot(residuals, residuals), nan=np.inf, posinf=np.inf)


def linear_step(
    residual_fn: Residuals, points: np.ndarray, rows: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Take a full Gauss-Newton step in the free parameters, which is optimal if the residuals are linear in them."""
    _, gradient, hessian = _linearise(residual_fn, points, rows, free_mask, probe=1e-3)
    return points + _solve_newton_step(
        hessian, gradient, 1e-13 * np.trace(hessian, axis1=1, axis2=2)
    )


def minimise(
    residual_fn: Residuals,
    initial_points: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    stop_at_bounds: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local minimum of each row's sum of squares by monotone descent from ``initial_points``.

    A parameter with equal bounds is fixed. Uses Levenberg-Marquardt with the hybrid Hessian approximation
    of Fletcher and Xu (1987): Gauss-Newton while the cost decreases quickly, and BFGS updates otherwise.
    With ``stop_at_bounds``, a row terminates as soon as a bound constraint becomes active. Returns
    the final points and a mask of the rows that terminated within :data:`MAX_STEPS`.
    """
    points = initial_points.copy()
    free_mask = lower < upper
    cost, gradient, hessian = _linearise(
        residual_fn, points, np.arange(len(points)), free_mask
    )
    active = np.flatnonzero(free_mask.any(axis=1) & np.isfinite(cost))
    damping = np.full(len(points), _FIRST_DAMPING)

    for _ in range(MAX_STEPS):
        current, grad, hess, lb, ub = _take_rows(
            active, points, gradient, hessian, lower, upper
        )
        # Freeze a parameter for this step if it is at a bound and the descent direction points past it.
        at_bound = np.where(grad > 0, current <= lb, current >= ub) & (lb < ub)
        row_idx, param_idx = np.nonzero(at_bound)
        grad[row_idx, param_idx] *= 0
        hess[row_idx, param_idx] *= 0
        hess[row_idx, :, param_idx] *= 0
        step = _solve_newton_step(hess, grad, damping[active] * cost[active])
        still_active = (
            -np.vecdot(step, grad) > TOLERANCE * cost[active] + _ROUNDING_NOISE
        )
        if stop_at_bounds:
            still_active[row_idx] = False
        active, current, grad, hess, step = _take_rows(
            np.flatnonzero(still_active), active, current, grad, hess, step
        )
        if not len(active):
            break

        step /= np.maximum(np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP_SIZE, 1)
        trial = np.clip(current + step, *_take_rows(active, lower, upper))
        step = trial - current
        if is_small_batch := free_mask[active].sum() <= _SMALL_PROBE_BATCH_SIZE:
            # When few rows remain, compute derivatives before the step is accepted to save a call.
            trial_cost, trial_grad, trial_hess = _linearise(
                residual_fn, trial, active, free_mask[active]
            )
        else:
            residuals = residual_fn(trial, active)
            trial_cost = sum_of_squares(residuals)
        reduction = cost[active] - trial_cost
        damping[active] = _next_damping(
            damping[active], cost[active], reduction, step, grad, hess
        )

        accepted = np.flatnonzero(reduction > 0)
        updated, trial, step = _take_rows(accepted, active, trial, step)
        is_slow = reduction[accepted] < _SLOW_PROGRESS_THRESHOLD * cost[updated]
        if is_small_batch:
            grad, hess = _take_rows(accepted, trial_grad, trial_hess)
        else:
            _, grad, hess = _linearise(
                residual_fn,
                trial,
                updated,
                free_mask[updated],
                residuals[accepted],
                curved=~is_slow,
            )
        slow_rows, step, grad_delta = _take_rows(
            np.flatnonzero(is_slow), updated, step, grad - gradient[updated]
        )
        hess[is_slow] = _bfgs_update(hessian[slow_rows], step, grad_delta)
        points[updated], cost[updated] = trial, trial_cost[accepted]
        gradient[updated], hessian[updated] = grad, hess
    return points, ~np.isin(np.arange(len(points)), active)


def _take_rows(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return ``array[indices]`` for each array, using ``take`` because it is fastest for short rows."""
    return [array.take(indices, axis=0) for array in arrays]


def _next_damping(
    damping: np.ndarray,
    cost: np.ndarray,
    reduction: np.ndarray,
    step: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> np.ndarray:
    """Update the damping: lower it for a high gain ratio, and raise it enough to at least halve a rejected step."""
    step_curvature = np.vecdot(step, np.matvec(hessian, step))
    gain_ratio = reduction / (-2 * np.vecdot(step, gradient) - step_curvature)
    accepted_damping = _LEAST_DAMPING + damping * np.select(
        [gain_ratio > 0.5, gain_ratio > 0.25], [0.2, 1], 2
    )
    return np.where(
        reduction > 0,
        accepted_damping,
        np.fmax(4 * damping, step_curvature / (np.vecdot(step, step) * cost)),
    )


def _linearise(
    residual_fn: Residuals,
    points: np.ndarray,
    rows: np.ndarray,
    free_mask: np.ndarray,
    residuals: np.ndarray | None = None,
    probe: float = _FINITE_DIFF_STEP,
    curved: np.ndarray = np.True_,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sum of squares, half its gradient and half its Gauss-Newton Hessian, using forward differences.

    Unless ``residuals`` is given, the base points are evaluated in the same calls as the perturbed points.
    The Hessian is computed only for rows selected by the ``curved`` mask, and is 0 elsewhere.
    """
    (num_points, num_params), curved = points.shape, np.broadcast_to(
        curved, len(points)
    )
    cost = np.empty(num_points)
    gradient = np.empty((num_points, num_params))
    hessian = np.zeros((num_points, num_params, num_params))
    # Process one block at a time so that each Jacobian is reduced while still in the CPU cache.
    block_ids = (free_mask.sum(axis=1) + (residuals is None)).cumsum() // (
        _BLOCK_SIZE - num_params
    )
    for block_rows in np.split(
        np.arange(num_points), np.flatnonzero(np.diff(block_ids)) + 1
    ):
        row_idx, param_idx = np.nonzero(free_mask[block_rows])
        eval_rows = (
            np.concatenate([block_rows[row_idx], block_rows])
            if residuals is None
            else block_rows[row_idx]
        )
        eval_points = points.take(eval_rows, axis=0)
        eval_points[np.arange(len(row_idx)), param_idx] += probe
        eval_residuals = residual_fn(eval_points, rows[eval_rows])
        base_residuals = (
            eval_residuals[len(row_idx) :]
            if residuals is None
            else residuals[block_rows]
        )
        differences = eval_residuals[: len(row_idx)]
        differences -= base_residuals.take(row_idx, axis=0)
        jacobian = np.zeros((len(block_rows), num_params, eval_residuals.shape[1]))
        jacobian[row_idx, param_idx] = differences
        cost[block_rows], gradient[block_rows] = sum_of_squares(
            base_residuals
        ), np.matvec(jacobian, base_residuals)
        if not (needs_hessian := curved[block_rows]).all():
            block_rows = block_rows[needs_hessian]
            jacobian = jacobian[needs_hessian]
        hessian[block_rows] = jacobian @ jacobian.mT
    return cost, gradient / probe, hessian / probe**2


def _bfgs_update(
    hessian: np.ndarray, step: np.ndarray, grad_delta: np.ndarray
) -> np.ndarray:
    """Apply the BFGS update, reducing curvature along the step by at most 5x to preserve positive definiteness."""
    predicted_delta = np.matvec(hessian, step)
    step_curvature = np.vecdot(step, predicted_delta)[:, None]
    grad_delta = np.where(
        np.vecdot(step, grad_delta)[:, None] < step_curvature / 5,
        predicted_delta / 5,
        grad_delta,
    )
    secant_term = (
        grad_delta[:, :, None]
        * (grad_delta / np.vecdot(step, grad_delta)[:, None])[:, None]
    )
    return (
        hessian
        + secant_term
        - predicted_delta[:, :, None] * (predicted_delta / step_curvature)[:, None]
    )


def _solve_newton_step(
    hessian: np.ndarray, gradient: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by Gaussian elimination. Unlike LAPACK, a singular system affects only its own row."""
    num_params = gradient.shape[1]
    augmented = (
        np.concatenate([hessian, -gradient[:, :, None]], axis=2)
        .transpose(1, 2, 0)
        .copy()
    )
    augmented[np.arange(num_params), np.arange(num_params)] += ridge
    for i in range(num_params):
        augmented[i, i:] /= augmented[i, i].copy()
        augmented[i + 1 :, i + 1 :] -= (
            augmented[i + 1 :, i, None] * augmented[i, i + 1 :]
        )
    step = augmented[:, num_params]
    for i in reversed(range(num_params)):
        step[:i] -= augmented[:i, i] * step[i]
    return np.ascontiguousarray(step.T)
