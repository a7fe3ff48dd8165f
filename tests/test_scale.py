"""Test query plan properties that determine scalability on large and skewed data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    to_tuples,
    write_inputs,
)
from tillcast.definitions import sql_definition
from tillcast.operators.partitioning import (
    estimate_fitting_tasks,
    has_hot_key,
    join_dimension,
)
from tillcast.operators.profiling import summarize_numeric_columns
from tillcast.operators.ranking import rank_rows
from tillcast.plans import (
    catalogue,
    challengers,
    diagnostics,
    evaluation,
    exploration,
    planning,
    preparation,
    publishing,
    quality,
    smoothing,
)
from tillcast.plans.stages import Stages
from tillcast.streaming import ingestion

# One shuffle each for the monthly aggregation, packing series into arrays, and the menu table.
SHUFFLES_TO_SERIES = 3


@pytest.fixture
def like_large_data(settings):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_final_plan(df) -> str:
    df.collect()
    return physical_plan(df)


def get_shuffle_row_counts(df, partitioning: str) -> list[int]:
    """Return the row count written by each shuffle with the given partitioning. Run an action on ``df`` first."""
    stages = (
        df._jdf.queryExecution().executedPlan().context().stageCache().values().toList()
    )
    shuffles = [stages.apply(index).plan() for index in range(stages.size())]
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value()
        for shuffle in shuffles
        if shuffle.outputPartitioning().toString().startswith(partitioning)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_join_balances_duplicate_rows_with_hot_and_null_keys(
    spark, like_large_data, how
):
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 2500)
    facts = spark.range(60_000, numPartitions=64).select(key.alias("key"))
    dimension = spark.range(2000).select(
        row_id.alias("key"), (2 * row_id).alias("value")
    )
    joined = join_dimension(facts, dimension, "key", how)
    assert_same_rows(joined, facts.join(dimension, "key", how))
    assert "SortMergeJoin" in get_final_plan(joined)
    partition_sizes = [
        count for _, count in to_tuples(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.6 * np.mean(partition_sizes)


@pytest.mark.parametrize("hot_key", [7, None])
def test_detects_hot_key_among_unique_keys(spark, hot_key):
    key = when(col("id") % 5 == 0, lit(hot_key)).otherwise(col("id") + 100)
    df = spark.range(10_000).select(key.alias("key"))
    non_skewed = df.filter(~has_hot_key(df, "key"))
    assert non_skewed.filter(col("key").eqNullSafe(hot_key)).isEmpty()
    assert non_skewed.count() > 7800


def test_duplicate_detection_without_skew_uses_one_shuffle_and_one_sort(
    spark, like_large_data, tmp_path
):
    sales = [
        (f"2021-03-0{day}", item, "2.50", "1", LOADED_AT)
        for item in range(1000)
        for day in (1, 2, 2)
    ]
    data_dir = write_inputs(tmp_path, raw_sales=sales)
    duplicates = quality.repeated_sales(spark, data_dir)
    plan = get_final_plan(duplicates)
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert_matches_sql(duplicates, data_dir, sql_definition("repeated_sales"))


@pytest.mark.parametrize("prices", [1, 2000])
def test_duplicate_detection_does_not_shuffle_hot_key_to_one_task(
    spark, like_large_data, tmp_path, prices
):
    sales = [
        ("2021-03-01", item, "2.50", "1", LOADED_AT)
        for item in range(100, 1100)
        for _ in range(2)
    ]
    sales += [
        ("2021-03-01", 7, str(index % prices), "1", LOADED_AT) for index in range(4000)
    ]
    data_dir = write_inputs(tmp_path, raw_sales=sales)
    duplicates = quality.repeated_sales(spark, data_dir)
    duplicates.collect()
    assert max(get_shuffle_row_counts(duplicates, "hashpartitioning(item_id")) <= 2000
    assert (
        sum(get_shuffle_row_counts(duplicates, "hashpartitioning(sale_date"))
        < prices + 50
    )
    assert_matches_sql(duplicates, data_dir, sql_definition("repeated_sales"))


def test_fitting_task_count_scales_with_input_beyond_shuffle_partitions(
    spark, settings, sample_dir
):
    monthly = Stages(spark, sample_dir).monthly()
    settings("spark.sql.shuffle.partitions", "40")
    n_low, n_mid, n_high = (
        estimate_fitting_tasks(monthly, bytes_per_series)
        for bytes_per_series in (2400, 5, 1)
    )
    assert spark.sparkContext.defaultParallelism == n_low < n_mid < 40 < n_high
    assert (
        estimate_fitting_tasks(spark.createDataFrame([(1,)], "size_unknown int")) == 40
    )
    assert Stages(spark, sample_dir, item_id=25).series().rdd.getNumPartitions() == 1


def test_fitting_task_count_is_multiple_of_core_count(spark, sample_dir):
    monthly = Stages(spark, sample_dir).monthly()
    cores = spark.sparkContext.defaultParallelism
    task_counts = {
        estimate_fitting_tasks(monthly, bytes_per_series)
        for bytes_per_series in range(5, 25)
    }
    assert len(task_counts) > 2 and {count % cores for count in task_counts} == {0}


def test_ranks_and_quartiles_across_range_partitions(spark, like_large_data):
    values = np.random.default_rng(4).integers(0, 500, 3001) * (np.arange(3001) % 3 > 0)
    df = spark.createDataFrame(list(enumerate(values.tolist())), "id long, value long")
    ranked = rank_rows(df, [desc("value"), "id"], weight="value")
    order = np.argsort(-values, kind="stable")
    expected_columns = (
        order,
        values[order],
        np.arange(1, 3002),
        values[order].cumsum() - values[order],
    )
    assert_same_rows(
        ranked.drop("weight_total"), np.column_stack(expected_columns).tolist()
    )
    assert "SinglePartition" not in get_final_plan(ranked)
    quartiles = summarize_numeric_columns(df.drop("id")).select("q1", "median", "q3")
    assert_same_rows(quartiles, [np.quantile(values, [0.25, 0.5, 0.75])])


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (preparation.attach_store, "attach_store"),
        (exploration.history_table, "history_table"),
        (exploration.summary_stats, "summary_stats"),
        (catalogue.abc_xyz_classes, "abc_xyz_classes"),
        (ingestion.stream_quality_counts, "daily_quality"),
    ],
)
def test_results_match_sql_with_auto_broadcast_disabled(
    spark, like_large_data, odd_dir, job, definition
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql_definition(definition))


def test_monthly_aggregation_parses_strings_once_and_prunes_columns(spark, sample_dir):
    plan = physical_plan(Stages(spark, sample_dir).monthly())
    assert plan.count("RLIKE") == 2
    assert (
        "ReadSchema: struct<sale_date:string,item_id:bigint,item_count:string>" in plan
    )
    assert plan.index("Join") < plan.index("partial_sum")


def test_item_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert (
        physical_plan(exploration.select_series(spark, sample_dir)).count(
            "EqualTo(item_id,25)"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("job", "kernel_calls"),
    [
        (exploration.stl_decompose, 0),
        (diagnostics.kpss_diff_order, 0),
        (evaluation.forecast_accuracy, 1),
    ],
)
def test_packed_series_operations_add_no_shuffle(
    spark, like_large_data, odd_dir, job, kernel_calls
):
    plan = get_final_plan(job(spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == SHUFFLES_TO_SERIES
    assert plan.count("ArrowEvalPython") == kernel_calls


@pytest.mark.parametrize(
    ("job", "kernel_calls"),
    [(smoothing.auto_ets_forecast, 1), (evaluation.rolling_origin_backtest, 1)],
)
def test_model_search_preserves_parallelism_and_shuffles_only_results(
    spark, like_large_data, odd_dir, job, kernel_calls
):
    plan = get_final_plan(job(spark, odd_dir))
    _, fitting_stage, *upstream_stages = plan.split("Exchange hashpartitioning")
    assert (
        len(upstream_stages) == SHUFFLES_TO_SERIES
        and "REPARTITION_BY_NUM" in upstream_stages[0]
    )
    assert fitting_stage.index("partial_") < fitting_stage.index("ArrowEvalPython")
    assert plan.count("ArrowEvalPython") == kernel_calls


@pytest.mark.parametrize(
    "job",
    [
        evaluation.align_actuals,
        evaluation.calibrated_intervals,
        planning.quarter_safety_stock,
        planning.store_plan_value,
        planning.store_forecast,
        quality.sales_quality_report,
    ],
)
def test_plan_branches_reuse_single_sales_scan(spark, odd_dir, job):
    plan = get_final_plan(job(spark, odd_dir))
    assert plan.count("FileScan parquet [sale_date") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "job",
    [
        exploration.demand_decomposition,
        publishing.baseline_plan,
        planning.daily_plan,
        planning.plan_vs_actual,
        planning.store_plan_value,
        planning.reconciled_forecast,
        catalogue.approx_sales_quantiles,
        catalogue.approx_active_items,
        catalogue.approx_best_sellers,
        catalogue.seasonal_clusters,
        challengers.pooled_forecast,
        challengers.new_item_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
