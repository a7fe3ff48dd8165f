"""Tests that sketches stay within their error bounds and trained models beat their baselines on held-out data."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    close,
    run_sql,
    build_raw_sales,
    write_inputs,
    write_series,
)
from tillcast.definitions import sql_definition
from tillcast.operators import segmentation, sketches
from tillcast.plans import catalogue, challengers
from tillcast.plans.stages import Stages
from tillcast.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def sales(data_dir):
    pdf = run_sql(data_dir, sql_definition("clean_sales")).to_pandas()
    return pdf.assign(
        year=[day.year for day in pdf.sale_date], price=pdf.price.astype(float)
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir, sales):
    values_by_key = {
        (year, column): group[column].dropna()
        for year, group in sales.groupby("year")
        for column in ("price", "item_count")
        if group[column].count()
    }
    actual = index_by_key(
        catalogue.approx_sales_quantiles(spark, data_dir), "year", "column_name"
    )
    assert actual.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        row, n = actual[key], len(values)
        assert (row["n"], row["min_value"], row["max_value"]) == (
            n,
            values.min(),
            values.max(),
        )
        for column, probability in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            assert (values == row[column]).any()
            assert (values < row[column]).sum() <= (probability + 0.002) * n + 1
            assert (values <= row[column]).sum() >= (probability - 0.002) * n - 1


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir, sales):
    positive_sales = sales[sales.item_count > 0]
    expected = {}
    for grain, date_parts in {
        "month": {"day": 1},
        "year": {"day": 1, "month": 1},
    }.items():
        for start, group in positive_sales.groupby(
            np.array([day.replace(**date_parts) for day in positive_sales.sale_date])
        ):
            item_days = group.groupby(["item_id", "sale_date"]).ngroups
            expected[grain, start] = len(group), group.item_id.nunique(), item_days
    actual = index_by_key(
        catalogue.approx_active_items(spark, data_dir), "grain", "period_start"
    )
    assert actual.keys() == expected.keys()
    for key, (n_rows, *distinct_counts) in expected.items():
        assert actual[key]["n_rows"] == n_rows
        assert actual[key][3:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    clean_df = Stages(spark, sample_dir).clean()
    baseline = sketches.active_items(clean_df)
    with_duplicates = sketches.active_items(clean_df.union(clean_df).repartition(13))
    assert_same_rows(
        with_duplicates, baseline.withColumn("n_rows", 2 * baseline["n_rows"])
    )


def test_best_sellers_include_all_heavy_hitters_and_no_infrequent_items(
    spark, data_dir, sales
):
    counts = sales.groupby(["year", "item_id"]).size()
    totals = sales.groupby("year").size()
    actual = index_by_key(
        catalogue.approx_best_sellers(spark, data_dir), "year", "item_id"
    )
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row["year_rows"] == totals[key[0]]
        assert (
            abs(row["est_rows"] - counts[key])
            <= 0.005 * row["year_rows"]
            <= counts[key]
        )


def test_seasonal_clusters_are_compact_converged_and_deterministic(
    spark, data_dir, series, tmp_path
):
    patterns = {
        item: brute_force.stl(ys)[0][-12:]
        for item, ys in series.items()
        if len(ys) >= 25
    }
    patterns = {
        item: pattern
        for item, pattern in patterns.items()
        if np.linalg.norm(pattern) > 1e-6
    }
    result = catalogue.seasonal_clusters(spark, data_dir, output_dir=str(tmp_path))
    pdf = result.toPandas()
    assert sorted(pdf.item_id) == sorted(patterns) and set(pdf.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    assert list(pdf.amplitude) == close(
        [np.linalg.norm(patterns[item]) for item in pdf.item_id]
    )

    profiles = (
        np.array([patterns[item] for item in pdf.item_id])
        / pdf.amplitude.to_numpy()[:, None]
    )
    centroids = np.array(
        [profiles[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(pdf.distance) == close(distances[pdf.index, pdf.cluster_id])
    assert (pdf.distance <= distances.min(axis=1) + 0.005).all()
    assert (pdf.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    stored_profiles = (
        Warehouse(spark, str(tmp_path))
        .read("cluster_profiles")
        .select("cluster_id", "mean_profile")
    )
    assert_same_rows(stored_profiles, enumerate(centroids.tolist()))
    repartitioned_df = segmentation.compute_seasonal_profiles(
        Stages(spark, data_dir).series()
    ).repartition(7)
    reclustered_df = segmentation.cluster_profiles(repartitioned_df, 4)
    assert_same_rows(
        reclustered_df.select("item_id", "cluster_id"),
        result.select("item_id", "cluster_id"),
    )


def test_seasonal_clusters_handle_fewer_patterns_than_clusters(spark, tmp_path):
    data_dir = write_series(tmp_path, {item: odd_tables.SERIES[7] for item in range(6)})
    result = catalogue.seasonal_clusters(spark, data_dir).select(
        "cluster_id", "distance"
    )
    assert_same_rows(result, [(0, 0.0)] * 6)


def test_pooled_forecast_covers_every_training_series(
    spark, data_dir, series, training
):
    result = challengers.pooled_forecast(spark, data_dir)
    expected = [
        (item, h, series[item][h - 4], y[-1])
        for item, y in training.items()
        for h in (1, 2, 3)
    ]
    valid_df = result.where("yhat BETWEEN 0 AND 1e12").select(
        "item_id", "horizon", "actual", "naive"
    )
    assert_same_rows(valid_df, expected)


def test_pooled_forecast_beats_naive_baseline_on_held_out_months(spark, sample_dir):
    pdf = challengers.pooled_forecast(spark, sample_dir).toPandas()
    assert abs(pdf.actual - pdf.yhat).sum() < 0.6 * abs(pdf.actual - pdf.naive).sum()


def test_pooled_forecast_ignores_held_out_months(spark, tmp_path):
    def run_forecast(dir_name, held_out):
        series = {
            item: [*odd_tables.SERIES[item], *held_out] for item in (7, 15, 25, 101)
        }
        return challengers.pooled_forecast(
            spark, write_series(tmp_path / dir_name, series)
        ).drop("actual")

    assert_same_rows(
        run_forecast("quiet", [0, 0, 0]), run_forecast("busy", [900, 5, 70])
    )


def test_new_item_forecast_returns_prediction_actual_and_benchmark(
    spark, data_dir, series, stores
):
    targets = {item: ys[:-12].mean() for item, ys in series.items() if len(ys) > 12}
    median = np.median(list(targets.values()))
    means = {item: ys.mean() for item, ys in series.items()}
    expected = [(item, means.get(item), median) for item in stores.keys() - targets]
    result = challengers.new_item_forecast(spark, data_dir)
    assert_same_rows(result.where("yhat BETWEEN 0 AND 1e12").drop("yhat"), expected)


def test_new_item_forecast_beats_median_baseline(spark, larger_dir):
    log_pdf = np.log1p(
        challengers.new_item_forecast(spark, larger_dir).dropna().toPandas()
    )
    assert len(log_pdf) >= 100
    assert (
        abs(log_pdf.yhat - log_pdf.actual).mean()
        < 0.75 * abs(log_pdf.benchmark - log_pdf.actual).mean()
    )


@pytest.mark.parametrize(
    "established", [{}, {1: [7] * 13}, {1: [7] * 20, 2: [90] * 20}]
)
def test_equal_attributes_give_equal_predictions(spark, tmp_path, established):
    menu = [
        (1, 1, "Leek Soup", 100),
        (2, 2, "Plum Tart", 500),
        (3, 2, "plum tart"),
        (4, 2, " PLUM TART "),
    ]
    data_dir = write_inputs(
        tmp_path, raw_sales=build_raw_sales({**established, 3: [800]}), menu_items=menu
    )
    rows = index_by_key(challengers.new_item_forecast(spark, data_dir), "item_id")
    assert rows[3]["yhat"] == rows[4]["yhat"]
    assert (
        (rows[3]["yhat"] is None) == (rows[3]["benchmark"] is None) == (not established)
    )
