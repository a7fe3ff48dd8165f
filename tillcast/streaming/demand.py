"""Streaming jobs for monthly demand, month-end close and exponential smoothing forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, last_day, lit, when

from tillcast.functions.arrays import total
from tillcast.functions.months import month_code, month_from_parts
from tillcast.operators.cleaning import filter_clean_sales, parse_sales
from tillcast.operators.demand import monthly_units, with_store, with_year_and_month
from tillcast.operators.series import ITEM_KEYS, pack
from tillcast.operators.smoothing import smooth_level
from tillcast.session import run_concurrently
from tillcast.sources.inputs import Inputs
from tillcast.sources.upsert_table import UpsertTable, sum_by
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import (
    AVAILABLE_NOW,
    STATE_LAYERS,
    Pace,
    cached,
    item_bucket,
    latest_batch_by,
    run_stream,
)
from tillcast.timeline import DEFAULT_TIMELINE, Timeline


def clean_sales_stream(inputs: Inputs, pace: Pace) -> DataFrame:
    """Read raw sales as a stream, then parse and clean them."""
    return filter_clean_sales(
        parse_sales(inputs.stream("raw_sales", pace.files_per_batch))
    )


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming sales into ``monthly_demand``, regardless of how late they arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "demand_stream", output_dir)
    table = UpsertTable(
        warehouse,
        "monthly_demand",
        "year int, month int, item_id bigint, store_id bigint, n_rows bigint, units bigint",
        sum_by(["year", "month", "item_id", "store_id"]),
        partition=month_code(month_from_parts("year", "month")),
        layers=STATE_LAYERS,
    )

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        monthly_df = monthly_units(
            sales_df, inputs.read("menu_items"), [count("*").alias("n_rows")]
        )
        with cached(with_year_and_month(monthly_df, "month_start")) as changes_df:
            table.merge(batch_id, changes_df)

    run_stream(
        clean_sales_stream(inputs, pace).drop("price", "loaded_at"),
        process_batch,
        warehouse,
        pace,
    )
    return table.read()


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: int = 7,
    pace: Pace = AVAILABLE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Close each month ``grace_days`` after it ends and track late-arriving rows separately.

    Lateness is based on a row's ``loaded_at``, not on processing time. ``month_close`` holds both
    on-time and late units, and every late row is appended to ``restatements``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "month_close", output_dir)
    table = UpsertTable(
        warehouse,
        "month_close",
        "item_id bigint, month_start date, closed_units bigint, late_units bigint, late_rows bigint",
        sum_by(["item_id", "month_start"]),
        partition=month_code("month_start"),
        layers=STATE_LAYERS,
    )
    is_late = col("loaded_at").cast("date") > date_add(
        last_day("sale_date"), grace_days
    )

    def sum_units_if(condition: Column) -> Column:
        return F.sum(when(condition, col("item_count")).otherwise(0))

    measures = [
        sum_units_if(~is_late).alias("closed_units"),
        sum_units_if(is_late).alias("late_units"),
        count_if(is_late).alias("late_rows"),
    ]

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        items_df = inputs.read("menu_items")
        with cached(monthly_units(sales_df, items_df, measures)) as changes_df, cached(
            sales_df.filter(is_late)
        ) as late_df:
            run_concurrently(
                spark,
                lambda: table.merge(batch_id, changes_df),
                lambda: warehouse.append_batch(
                    "restatements", batch_id, with_store(late_df, items_df)
                ),
            )

    run_stream(
        clean_sales_stream(inputs, pace).drop("price"), process_batch, warehouse, pace
    )
    return table.read()


def stream_ses_level(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 0.3,
    timeline: Timeline = DEFAULT_TIMELINE,
    pace: Pace = AVAILABLE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each item's simple exponential smoothing forecast in the ``forecasts`` table.

    A late row can change any past month or move the series start earlier, so the history is stored in
    ``monthly_units`` and used to recompute forecasts for items with new rows. Both tables are partitioned by item.
    A batch appends only the months and forecasts that it changes; see ``STATE_LAYERS``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "level_stream", output_dir)
    monthly_table = UpsertTable(
        warehouse,
        "monthly_units",
        "item_id bigint, month_start date, units bigint",
        sum_by(["item_id", "month_start"]),
        partition=item_bucket(),
        layers=STATE_LAYERS,
    )
    forecasts_table = UpsertTable(
        warehouse,
        "forecasts",
        "item_id bigint, first_month date, n int, units bigint, sse double, yhat double, batch bigint",
        latest_batch_by(ITEM_KEYS),
        partition=item_bucket(),
        layers=STATE_LAYERS,
    )

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        with cached(monthly_units(sales_df, inputs.read("menu_items"))) as changes_df:
            monthly_table.merge(batch_id, changes_df)
            history_df = monthly_table.read_touched(changes_df, ["item_id"])
            smoothed_df = smooth_level(
                pack(history_df, ITEM_KEYS, timeline.last_month), alpha
            ).withColumns(
                {
                    "units": total(col("ys")),
                    "yhat": col("level"),
                    "batch": lit(batch_id),
                }
            )
            with cached(smoothed_df.drop("ys", "filled")) as forecasts_df:
                forecasts_table.merge(batch_id, forecasts_df)

    run_stream(
        clean_sales_stream(inputs, pace).drop("price", "loaded_at"),
        process_batch,
        warehouse,
        pace,
    )
    return forecasts_table.read().drop("batch")
