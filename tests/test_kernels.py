"""Tests for the batched optimiser and for running kernels on Spark executors."""

from __future__ import annotations

import subprocess
import sys
import tracemalloc

import numpy as np
import pytest
from tests.support import index_by_key
from tillcast.kernels import smoothing
from tillcast.kernels.batches import apply_kernel
from tillcast.kernels.least_squares import empty_aligned, linear_step, minimise


def test_minimise_finds_bounded_minimum_per_row_despite_nan_row():
    targets = np.array([1.0, 1.0, 1.0, np.nan, -2.0])

    def rosenbrock_residuals(points, rows):
        x, y = points.T
        return np.column_stack([10 * (y - x**2), targets[rows] - x])

    lower = np.full((5, 2), -5.0)
    upper = np.full((5, 2), 5.0)
    upper[1, 0] = 0.5
    lower[2, 0] = upper[2, 0] = -1.2
    with np.errstate(all="ignore"):
        solutions, converged = minimise(
            rosenbrock_residuals, np.tile([-1.2, 1.0], (5, 1)), lower, upper
        )
    expected = np.array([[1, 1], [0.5, 0.25], [-1.2, 1.44], [-1.2, 1], [-2, 4]])
    assert solutions == pytest.approx(expected, abs=1e-4)
    assert converged.all()


def test_small_batch_uses_one_residual_call_per_step_and_matches_large_batch():
    def solve_batch(batch_size):
        call_sizes = []

        def compute_residuals(points, rows):
            x, y = points.T
            call_sizes.append(len(rows))
            return np.column_stack([10 * (y - x**2), 1 - x, 3 + x * y])

        start = np.tile([-1.2, 1.0], (batch_size, 1))
        return minimise(compute_residuals, start, start - 5, start + 5)[0], call_sizes

    (single_solution, call_sizes), (batch_solutions, _) = solve_batch(1), solve_batch(
        3000
    )
    assert set(call_sizes) == {3}
    assert (batch_solutions == single_solution).all()


@pytest.mark.parametrize(
    ("spec", "states"), [(smoothing.HOLT, 2), (smoothing.HOLT_WINTERS, 13)]
)
def test_initial_state_solve_excludes_smoothing_parameters(monkeypatch, spec, states):
    linear_series = 20 + 0.5 * np.arange(1, 49)
    param_counts = set()

    def linear_step_spy(residuals, points, rows, free):
        param_counts.add(points.shape[1])
        return linear_step(residuals, points, rows, free)

    monkeypatch.setattr(smoothing, "linear_step", linear_step_spy)
    with np.errstate(all="ignore"):
        fit = smoothing.fit_by_likelihood(
            linear_series[None], np.array([len(linear_series)]), np.array([spec])
        )
    assert (fit["level0"][0], fit["trend0"][0]) == pytest.approx((20, 0.5))
    assert param_counts == {states}


def test_empty_aligned_returns_cache_line_aligned_arrays():
    for shape in [(1,), (3, 8), (2, 57, 4104)]:
        array = empty_aligned(*shape)
        assert (array.shape, array.ctypes.data % 64) == (shape, 0)


def test_apply_kernel_preserves_row_order_with_mixed_lengths_and_nulls(spark):
    def summarise(values, lengths):
        return {
            "total": values.sum(axis=1),
            "large": np.where(values > 1, values, np.nan),
        }

    series = {1: [1.0] * 300, 2: None, 3: [2.0, 1.0, 3.0], 4: [], 5: [1.0] * 65}
    df = spark.createDataFrame(
        list(series.items()), "id int, ys array<double>"
    ).coalesce(1)
    result_col = apply_kernel(summarise, "total double, large array<double>", "ys")
    rows = index_by_key(df.select("id", result_col.alias("result")), "id")
    assert [rows[key]["result"] for key in series] == [
        (300, []),
        None,
        (6, [2, 3]),
        None,
        (65, []),
    ]
