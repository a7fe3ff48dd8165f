"""Check decomposition, outlier detection and stationarity tests against reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, get_series_months, to_tuples, write_series
from tillcast.plans import diagnostics, exploration
from tillcast.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def components(series):
    """Return the reference STL decomposition per item as (months, values, seasonal, trend, remainder)."""
    stl_by_item = {
        item: brute_force.stl(ys) for item, ys in series.items() if len(ys) >= 25
    }
    return {
        item: (
            get_series_months(series[item]),
            series[item],
            seasonal,
            trend,
            series[item] - seasonal - trend,
        )
        for item, (seasonal, trend) in stl_by_item.items()
    }


def test_stl_components_match_reference(spark, data_dir, components):
    expected = [
        (item, *row) for item, columns in components.items() for row in zip(*columns)
    ]
    assert_same_rows(exploration.stl_decompose(spark, data_dir), expected)


def test_outliers_match_iqr_rule_on_remainder(spark, data_dir, components):
    expected = []
    for item, columns in components.items():
        q1, q3 = np.quantile(columns[-1], [0.25, 0.75])
        margin = max(3 * (q3 - q1), 1)
        expected += [
            (
                item,
                month,
                y,
                seasonal + trend,
                remainder,
                "high" if remainder > q3 else "low",
            )
            for month, y, seasonal, trend, remainder in zip(*columns)
            if not q1 - margin <= remainder <= q3 + margin
        ]
    assert expected
    assert_same_rows(
        exploration.demand_outliers(spark, data_dir).drop("is_filled"), expected
    )


def test_outliers_distinguish_missing_months_from_zero_sales(spark, tmp_path):
    data_dir = write_series(
        tmp_path, {1: [90] * 30 + [None] + [90] * 29, 2: [90] * 30 + [0] + [90] * 29}
    )
    outliers = exploration.demand_outliers(spark, data_dir).filter("y = 0")
    assert_same_rows(
        outliers.select("item_id", "is_filled", "direction"),
        [(1, True, "low"), (2, False, "low")],
    )


def test_level_shifts_match_best_single_changepoint(spark, data_dir, components):
    expected = []
    for item, (months, y, seasonal, *_) in components.items():
        t = np.arange(len(y))
        adjusted = y - y[0] - seasonal
        candidates = []
        mean_diffs = []
        for start in range(6, len(y) - 5):
            design = np.c_[t**0, t, t >= start]
            (*_, shift), (step_rss,), *_ = np.linalg.lstsq(design, adjusted)
            variance = (
                max(step_rss / (len(y) - 14), 1 / 12)
                * np.linalg.inv(design.T @ design)[2, 2]
            )
            candidates.append(
                (abs(shift) / variance**0.5, months[start], shift, step_rss)
            )
            mean_diffs.append(
                adjusted[start : start + 6].mean() - adjusted[start - 6 : start].mean()
            )
        score, month, shift, step_rss = max(candidates)
        cubic_rss = ((adjusted - np.polyval(np.polyfit(t, adjusted, 3), t)) ** 2).sum()
        if (
            score >= 5
            and step_rss < cubic_rss
            and ((mean_diffs - np.median(mean_diffs)) / shift).min() > -0.5
        ):
            expected.append((item, month, shift, score))
    assert expected
    assert_same_rows(exploration.level_shifts(spark, data_dir), expected)


def test_level_shifts_detect_only_persistent_steps(spark, tmp_path):
    t, rng = np.arange(60), np.random.default_rng(5)
    steps = [500 + 150 * (t >= 24), 500 + 4 * t - 200 * (t >= 45)]
    pulses = [
        500 + size * ((start <= t) & (t < start + 8))
        for start, size in ((8, 150), (26, -200), (44, 400))
    ]
    signals = [*steps, 500 + 0 * t, 500 * 1.03**t, 500 * 0.97**t, *pulses]
    series = {
        100 * kind + n: rng.poisson(signal)
        for kind, signal in enumerate(signals)
        for n in range(100)
    }
    shifts = exploration.level_shifts(spark, write_series(tmp_path, series)).collect()
    months = [
        [row["month_start"] for row in shifts if row["item_id"] // 100 == kind]
        for kind in range(8)
    ]
    assert (
        months[0].count(get_series_months(t)[24]) >= 95
        and months[1].count(get_series_months(t)[45]) >= 95
    )
    assert max(map(len, months[2:])) <= 5


def test_demand_decomposition_returns_chart_data_and_writes_reports(
    spark, data_dir, series, components, tmp_path
):
    result = exploration.demand_decomposition(spark, data_dir, output_dir=str(tmp_path))
    expected = [
        (item, f"Item ID: {item}", month, name, value)
        for item, (months, *columns) in components.items()
        for name, values in zip(("data", "seasonal", "trend", "remainder"), columns)
        for month, value in zip(months, values)
    ]
    assert_same_rows(result, expected)
    warehouse = Warehouse(spark, str(tmp_path))
    assert {
        row[0] for row in to_tuples(warehouse.read("too_short"))
    } == series.keys() - components.keys()
    assert warehouse.read("history").count() == sum(map(len, series.values()))
    assert (
        warehouse.read("summary_stats").count()
        == warehouse.read("column_profile").count()
        == 5
    )
    assert warehouse.read("months_observed").count() >= len(series)


def test_differencing_orders_match_reference(spark, data_dir, training):
    expected_seasonal, expected_kpss = [], []
    for item, ys in training.items():
        strength = brute_force.compute_seasonal_strength(ys)
        seasonal_d = int((strength or 0) > 0.64)
        expected_seasonal.append((item, len(ys), strength, seasonal_d))
        if len(ys) >= 5:
            kpss_stats = [
                brute_force.kpss(brute_force.difference(ys, d, seasonal_d))
                for d in (0, 1)
            ]
            d = next(
                (d for d, value in enumerate(kpss_stats) if (value or 0) <= 0.463), 2
            )
            expected_kpss.append((item, len(ys), seasonal_d, kpss_stats[0], d))
    assert_same_rows(
        diagnostics.seasonal_diff_order(spark, data_dir), expected_seasonal
    )
    assert_same_rows(diagnostics.kpss_diff_order(spark, data_dir), expected_kpss)


def test_correlogram_matches_yule_walker_solution(spark, data_dir, training):
    expected = []
    for item, ys in training.items():
        if len(ys) >= 5 and ys.min() < ys.max():
            acf = brute_force.acf(ys, min(24, len(ys) - 1))
            for lag in range(1, len(acf) + 1):
                ar_coeffs = np.linalg.solve(
                    brute_force.toeplitz(np.r_[1, acf[: lag - 1]]), acf[:lag]
                )
                expected.append((item, lag, len(ys), acf[lag - 1], ar_coeffs[-1]))
    assert_same_rows(diagnostics.series_autocorrelation(spark, data_dir), expected)
