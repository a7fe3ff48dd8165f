"""Alerts for items whose month-to-date sales exceed the forecast's upper bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillcast.functions.months import month_code, month_of
from tillcast.operators import smoothing
from tillcast.operators.evaluation import NEGLIGIBLE_UNITS
from tillcast.operators.forecasts import explode_forecasts
from tillcast.plans.stages import Stages
from tillcast.sources.upsert_table import UpsertTable, sum_by
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.demand import clean_sales_stream
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    ITEM_BUCKETS,
    STATE_LAYERS,
    Pace,
    cached,
    item_bucket,
    latest_batch_by,
    run_stream,
)
from tillcast.timeline import DEFAULT_TIMELINE, Timeline

_ITEM_MONTH_KEYS = ["item_id", "month_start"]


def stream_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    pace: Pace = AVAILABLE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain one alert per item and holdout month whose sales exceed the upper 95% bound.

    The first run computes the bounds with grid-searched simple exponential smoothing and stores them in
    ``limits`` for all later runs. ``loads`` tracks units per load timestamp, so an out-of-order file
    corrects the alert date. Each micro-batch reads only the partitions for its months and items, and
    appends only the loads and alerts that it changes.
    """
    stages = Stages(spark, data_dir, timeline)
    warehouse = Warehouse.for_job(spark, "alert_stream", output_dir)
    limits_df = warehouse.store_once("limits", _compute_upper_bounds(stages))
    partition_expr = month_code("month_start") * ITEM_BUCKETS + item_bucket()
    loads_table = UpsertTable(
        warehouse,
        "loads",
        "item_id bigint, month_start date, loaded_at timestamp_ntz, units bigint",
        sum_by([*_ITEM_MONTH_KEYS, "loaded_at"]),
        partition=partition_expr,
        layers=STATE_LAYERS,
    )
    alerts_table = UpsertTable(
        warehouse,
        "alerts",
        "item_id bigint, month_start date, hi95 double, "
        "alert_day date, units_at_alert bigint, final_units bigint, batch bigint",
        latest_batch_by(_ITEM_MONTH_KEYS),
        partition=partition_expr,
        layers=STATE_LAYERS,
    )

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        new_loads_df = sales_df.groupBy(*_ITEM_MONTH_KEYS, "loaded_at").agg(
            F.sum("item_count").alias("units")
        )
        with cached(new_loads_df) as changes_df:
            loads_table.merge(batch_id, changes_df)
            affected_limits_df = limits_df.join(
                changes_df.select(*_ITEM_MONTH_KEYS).distinct(), _ITEM_MONTH_KEYS
            )
            affected_loads_df = loads_table.read_touched(changes_df, _ITEM_MONTH_KEYS)
            with cached(
                find_first_breaches(affected_loads_df, affected_limits_df)
            ) as breaches_df:
                alerts_table.merge(
                    batch_id, breaches_df.withColumn("batch", lit(batch_id))
                )

    sales_stream = (
        clean_sales_stream(stages.inputs, pace)
        .select(
            "item_id",
            month_of("sale_date").alias("month_start"),
            "loaded_at",
            "item_count",
        )
        .filter(col("month_start").isin(timeline.held_out_months))
    )
    run_stream(sales_stream, process_batch, warehouse, pace)
    return alerts_table.read().drop("batch")


def find_first_breaches(loads_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Find when the running total for each item and month first exceeded its ``hi95`` limit.

    A high-volume item can have many distinct load timestamps. To bound the window partition sizes,
    first find the second in which the breach occurred, then the exact timestamp within that second.
    """

    def filter_first_breach(
        df: DataFrame, order_col: str, prior_units: Column
    ) -> DataFrame:
        running_total = prior_units + F.sum("units").over(
            Window.partitionBy(*_ITEM_MONTH_KEYS).orderBy(order_col)
        )
        limit = col("hi95") + NEGLIGIBLE_UNITS
        total_units = col("reached")
        first_breach = F.min(when(total_units > limit, col(order_col))).over(
            Window.partitionBy(*_ITEM_MONTH_KEYS)
        )
        annotated_df = df.withColumn("reached", running_total).withColumn(
            "first", first_breach
        )
        return annotated_df.filter(col(order_col) == col("first"))

    epoch = lit("1970-01-01").cast("timestamp_ntz")
    events_df = loads_df.withColumn("second", (col("loaded_at") - epoch).cast("long"))
    per_second_df = (
        events_df.groupBy(*_ITEM_MONTH_KEYS, "second")
        .agg(F.sum("units").alias("units"))
        .join(limits_df, _ITEM_MONTH_KEYS)
        .withColumn(
            "final_units", F.sum("units").over(Window.partitionBy(*_ITEM_MONTH_KEYS))
        )
    )
    breach_seconds_df = filter_first_breach(per_second_df, "second", lit(0)).select(
        *_ITEM_MONTH_KEYS,
        "second",
        "hi95",
        "final_units",
        (col("reached") - col("units")).alias("before"),
    )
    return filter_first_breach(
        events_df.join(breach_seconds_df, [*_ITEM_MONTH_KEYS, "second"]),
        "loaded_at",
        col("before"),
    ).select(
        *_ITEM_MONTH_KEYS,
        "hi95",
        col("loaded_at").cast("date").alias("alert_day"),
        col("reached").alias("units_at_alert"),
        "final_units",
    )


def _compute_upper_bounds(stages: Stages) -> DataFrame:
    series_df = smoothing.with_feasible_models(stages.training(), [smoothing.SES])
    fits_df = smoothing.fit_grid_search(series_df, stages.timeline.horizon)
    return explode_forecasts(smoothing.with_standard_errors(fits_df)).select(
        *_ITEM_MONTH_KEYS, "hi95"
    )
