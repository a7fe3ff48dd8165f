"""Test residual diagnostics, backtests and plans against per-series reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import Z80, Z95
from tests.support import (
    append_rows,
    assert_same_rows,
    close,
    group_forecasts_by_item,
    get_series_months,
    to_tuples,
    run_sql,
    build_raw_sales,
    write_inputs,
)
from tillcast.definitions import sql_definition, with_definitions
from tillcast.operators.evaluation import join_actuals, coverage
from tillcast.plans import evaluation, planning, publishing, smoothing
from tillcast.plans.stages import Stages
from tillcast.timeline import Timeline, add_months

MONTHS = [date(2022, 1, 1), date(2022, 2, 1), date(2022, 3, 1)]


@pytest.fixture(scope="module")
def plans(series):
    return {item: brute_force.plan(ys) for item, ys in series.items()}


@pytest.fixture(scope="module")
def members(series, stores):
    """Group the IDs of items that have a series by store."""
    items_by_store = defaultdict(list)
    for item in series:
        items_by_store[stores[item]].append(item)
    return items_by_store


def standard_errors(fit):
    return fit.se if fit else [None] * 3


def test_ljung_box(spark, data_dir, training):
    expected = [
        (item, model, lag, len(y), dof, *brute_force.ljung_box(fit.residuals, lag, dof))
        for item, y in training.items()
        for (model, fit), yearly_dof in zip(
            brute_force.grid_fits(y).items(), (11, 10, 9)
        )
        for lag, dof in ((1, 1), (12, yearly_dof))
        if len(y) > lag
    ]
    assert_same_rows(evaluation.ljung_box(spark, data_dir), expected)


def test_backtest_retunes_at_every_cutoff(spark, data_dir, series):
    errors = defaultdict(list)
    for item, y in series.items():
        for cutoff in range(max(len(y) - 14, 1), len(y) - 2):
            for model, fit in brute_force.grid_fits(y[:cutoff]).items():
                errors[item, model].append(y[cutoff : cutoff + 3] - fit.yhat)
    expected = [
        (*key, step + 1, len(e), e.mean(), abs(e).mean(), brute_force.rms(e))
        for key, errors_by_cutoff in errors.items()
        for step, e in enumerate(np.array(errors_by_cutoff).T)
    ]
    assert_same_rows(evaluation.rolling_origin_backtest(spark, data_dir), expected)


def test_calibrated_intervals_have_nominal_coverage_on_past_errors(
    spark, data_dir, training
):
    scores = defaultdict(list)
    for y in training.values():
        for cutoff in range(max(len(y) - 13, 1), len(y) - 10):
            for model, fit in brute_force.grid_fits(y[:cutoff]).items():
                for step in np.flatnonzero(fit.se > 1e-6):
                    scores[model, step + 1].append(
                        abs(y[cutoff + step] - fit.yhat[step]) / fit.se[step]
                    )
    intervals = evaluation.calibrated_intervals(spark, data_dir).toPandas()
    assert len(intervals) == 3 * sum(
        len(brute_force.grid_fits(y)) for y in training.values()
    )
    assert list(intervals.hi95) == close(
        list(intervals.yhat + intervals.z95 * intervals.se)
    )
    for (model, horizon, z80, z95), _ in intervals.groupby(
        ["model", "horizon", "z80", "z95"]
    ):
        past_scores = np.array(scores[model, horizon])
        for nominal_coverage, multiplier in ((0.8, z80), (0.95, z95)):
            assert (past_scores < multiplier - 1e-6).mean() <= nominal_coverage + 0.001
            assert (past_scores <= multiplier + 1e-6).mean() >= nominal_coverage - 0.001


def test_calibrated_intervals_outperform_normal_intervals_on_holdout(spark, larger_dir):
    history = Stages(spark, larger_dir).history()

    def compute_coverage_error(job):
        by_horizon = coverage(
            join_actuals(job(spark, larger_dir), history, ["item_id"])
        ).toPandas()
        return abs(
            by_horizon.groupby("model")[["coverage80", "coverage95"]].mean()
            - [0.8, 0.95]
        )

    assert (
        compute_coverage_error(evaluation.calibrated_intervals)
        <= compute_coverage_error(smoothing.prediction_intervals)
    ).sum().sum() == 6


def test_baseline_plan(spark, data_dir, series, stores):
    store_names = dict(to_tuples(run_sql(data_dir, "SELECT * FROM restaurants")))
    fits = group_forecasts_by_item(publishing.baseline_plan(spark, data_dir), MONTHS[0])
    assert fits.keys() == series.keys()
    for item, (fit, paths) in fits.items():
        y = series[item]
        assert (fit["store_id"], fit["store_name"]) == (
            stores[item],
            store_names.get(stores[item]),
        )
        assert (fit["n"], fit["status"]) == (
            len(y),
            "ok" if len(y) >= 3 else "too_short",
        )
        if len(y) < 3:
            assert set(list(fit.values())[7:]) == {None}
            continue
        fitted, yhat = brute_force.smooth(y, [fit["alpha"]], fit["level0"])
        se = np.sqrt(fit["sse"] / (len(y) - 2) * (1 + np.arange(3) * fit["alpha"] ** 2))
        assert (fit["sse"], paths["yhat"]) == (
            close(((y - fitted) ** 2).sum()),
            close(yhat),
        )
        assert (paths["hi80"], paths["lo95"]) == (
            close(yhat + Z80 * se),
            close(yhat - Z95 * se),
        )
        assert fit["sse"] <= brute_force.grid_fits(y)["ses"].sse + 1e-6


def test_chosen_model_plan(spark, data_dir, plans, stores):
    expected = [
        (item, stores[item], month, month.month, model, yhat, se, max(yhat, 0.0))
        for item, (model, forecast, fit) in plans.items()
        for month, yhat, se in zip(MONTHS, forecast, standard_errors(fit))
    ]
    assert_same_rows(planning.chosen_model_plan(spark, data_dir), expected)


def test_daily_plan(spark, data_dir, series, plans, stores):
    query = "-- uses: clean_sales\nSELECT item_id, isodow(sale_date), sum(item_count)::BIGINT FROM clean_sales"
    rows = to_tuples(
        run_sql(
            data_dir,
            with_definitions(f"{query} WHERE year(sale_date) < 2022 GROUP BY ALL"),
        )
    )
    sold = {(item, weekday): units for item, weekday, units in rows}
    expected = []
    for item, (_, forecast, _) in plans.items():
        weekday_counts = Counter(
            pd.date_range(get_series_months(series[item])[0], "2021-12-31").weekday + 1
        )
        for month, units in zip(MONTHS, forecast.clip(0)):
            days = pd.date_range(month, add_months(month, 1), inclusive="left").date
            means = np.array(
                [
                    sold.get((item, day.isoweekday()), 0)
                    / weekday_counts[day.isoweekday()]
                    for day in days
                ]
            )
            shares = (
                means / means.sum()
                if means.any()
                else np.full(len(days), 1 / len(days))
            )
            for day, mean, share in zip(days, means, shares):
                expected.append(
                    (
                        item,
                        stores[item],
                        day,
                        day.isoweekday(),
                        mean,
                        share,
                        share * units,
                    )
                )
    assert_same_rows(planning.daily_plan(spark, data_dir), expected)


def test_plan_versions_are_point_in_time_and_immutable(spark, tmp_path):
    ys = [30, 42, 35, 51, 44, 60]
    on_time_sale = ("2021-09-05", 1, "1", "9", datetime(2021, 11, 7, 23, 59, 59))
    late_sale = ("2021-10-05", 1, "1", "20", datetime(2021, 11, 8))
    sales = [*build_raw_sales({1: ys, 2: [4, 6]}), on_time_sale, late_sale]
    data_dir = write_inputs(tmp_path, raw_sales=sales, menu_items=[(1, 1), (2, None)])
    output = f"{tmp_path}/out"
    publishing.monthly_plan_cycle(
        spark,
        data_dir,
        timeline=Timeline(date(2021, 11, 1)),
        closes=2,
        output_dir=output,
    )
    append_rows(
        tmp_path, "raw_sales", [("2021-07-05", 1, "1", "100", datetime(2021, 7, 6))]
    )
    history_at_close = {
        10: {1: [30, 42, 44, 51]},
        11: {1: [30, 42, 44, 71, 44], 2: [4]},
        12: {1: [130, 42, 44, 71, 44, 60], 2: [4, 6]},
    }
    expected, previous_yhat = [], {}
    for month_number, series_by_item in history_at_close.items():
        for item, y in series_by_item.items():
            month = date(2021, month_number, 1)
            fit = brute_force.grid_fits(np.array(y, float)).get("ses")
            alpha, yhat = (fit.weights[0], fit.yhat[0]) if fit else (None, y[-1])
            for step in (1, 2, 3):
                revision = (
                    yhat - previous_yhat[item]
                    if item in previous_yhat and step < 3
                    else None
                )
                expected.append(
                    (
                        month,
                        item,
                        add_months(month, step),
                        step,
                        len(y),
                        sum(y),
                        alpha,
                        yhat,
                        revision,
                    )
                )
            previous_yhat[item] = yhat
    assert_same_rows(
        publishing.monthly_plan_cycle(spark, data_dir, closes=2, output_dir=output),
        expected,
    )


def test_safety_stock(spark, data_dir, plans):
    expected = []
    for item, (model, forecast, fit) in plans.items():
        units = forecast.clip(0).sum()
        stock_metrics = [None] * 3
        if fit:
            se = np.sqrt(fit.sigma2 * (fit.carried.cumsum() ** 2).sum())
            stock_metrics = se, 1.644853627 * se, units + 1.644853627 * se
        expected.append((item, model, units, *stock_metrics))
    assert_same_rows(planning.quarter_safety_stock(spark, data_dir), expected)


def test_forecast_bias(spark, data_dir, plans):
    expected = []
    for item, (model, _, fit) in plans.items():
        if fit:
            errors = fit.residuals[-12:]
            tracking_signal = (
                errors.sum() / abs(errors).mean() if abs(errors).mean() > 1e-6 else None
            )
            status = (
                "on_track"
                if abs(tracking_signal or 0) <= 8
                else "too_low" if tracking_signal > 0 else "too_high"
            )
            expected.append((item, model, errors.mean(), tracking_signal, status))
    assert_same_rows(planning.forecast_bias(spark, data_dir), expected)


def test_plan_vs_actual(spark, data_dir, plans):
    merged = to_tuples(run_sql(data_dir, sql_definition("resent_files_upsert")))
    actuals = {row[:2]: row[-1] for row in merged if row[1] in MONTHS}
    planned = {
        (item, m): units
        for item, plan in plans.items()
        for m, units in zip(MONTHS, plan[1].clip(0))
    }
    expected = []
    cumulative_deviation = defaultdict(float)
    for key in sorted(actuals.keys() | planned.keys()):
        deviation = actuals.get(key, 0) - planned.get(key, 0.0)
        cumulative_deviation[key[0]] += deviation
        expected.append(
            (
                *key,
                planned.get(key),
                actuals.get(key, 0),
                deviation,
                cumulative_deviation[key[0]],
            )
        )
    assert_same_rows(planning.plan_vs_actual(spark, data_dir), expected)


def test_plan_value(spark, data_dir, plans, members):
    latest_price_query = """-- uses: clean_sales
        SELECT item_id, last(price ORDER BY sale_date, price)::DOUBLE
        FROM clean_sales WHERE price > 0 AND sale_date <= DATE '2021-12-31' GROUP BY item_id"""
    prices = dict(to_tuples(run_sql(data_dir, with_definitions(latest_price_query))))
    costs = dict(
        to_tuples(
            run_sql(data_dir, "SELECT item_id, unit_cost::DOUBLE FROM menu_items")
        )
    )
    store_names = dict(to_tuples(run_sql(data_dir, "SELECT * FROM restaurants")))
    expected = []
    for store, items in members.items():
        amounts = np.array(
            [[prices.get(item), costs[item]] for item in items], dtype=float
        )
        for month, units in zip(
            MONTHS, np.array([plans[item][1].clip(0) for item in items]).T
        ):
            totals = units @ np.nan_to_num(amounts)
            missing_counts = np.isnan(amounts).sum(axis=0).tolist()
            expected.append(
                (
                    store,
                    store_names.get(store),
                    month,
                    len(items),
                    units.sum(),
                    *totals,
                    *missing_counts,
                )
            )
    assert_same_rows(planning.store_plan_value(spark, data_dir), expected)


def test_store_forecast(spark, data_dir, series, plans, members):
    expected = []
    for store in members.keys() - {None}:
        items = members[store]
        model, forecast, fit = brute_force.plan(
            brute_force.sum_series(series[item] for item in items)
        )
        monthly_values = zip(
            forecast, standard_errors(fit), sum(plans[item][1] for item in items)
        )
        expected += [
            (store, m, m.month, len(items), model, *values)
            for m, values in zip(MONTHS, monthly_values)
        ]
    assert_same_rows(planning.store_forecast(spark, data_dir), expected)


def test_reconciliation_matches_least_squares_projection(
    spark, data_dir, series, members
):
    nodes = {
        ("store", store): items for store, items in members.items() if store is not None
    }
    leaves = [item for items in nodes.values() for item in items]
    nodes |= {("chain", 0): leaves} | {("item", item): [item] for item in leaves}
    totals = [
        brute_force.sum_series(series[item] for item in items)
        for items in nodes.values()
    ]
    base = np.array([brute_force.plan(ys)[1] for ys in totals])
    summing_matrix = np.array(
        [[item in items for item in leaves] for items in nodes.values()], dtype=float
    )
    bottom_up = summing_matrix @ base[-len(leaves) :]
    reconciled = (
        bottom_up
        + summing_matrix @ np.linalg.lstsq(summing_matrix, base - bottom_up)[0]
    )
    expected = [
        (*node, *row)
        for node, *paths in zip(nodes, base, reconciled)
        for row in zip(MONTHS, *paths)
    ]
    assert_same_rows(planning.reconciled_forecast(spark, data_dir), expected)
