"""Streaming jobs for sales file ingestion and daily data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillcast.operators import deliveries, quality
from tillcast.operators.cleaning import is_clean, parse_sales
from tillcast.session import run_concurrently
from tillcast.sources.inputs import Inputs
from tillcast.sources.upsert_table import UpsertTable, sum_by
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import AVAILABLE_NOW, Pace, cached, run_stream

_DELIVERY_LOG_SCHEMA = (
    "file_id bigint, file_name string, n_lines bigint, "
    "n_malformed bigint, n_invalid bigint, n_clean bigint, units bigint"
)


def stream_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse, cast and validate sales files as they arrive, and return the delivery log.

    Clean lines are appended to ``clean_sales``, all others to ``quarantine``, and one row per
    file to ``delivery_log``.
    """
    warehouse = Warehouse.for_job(spark, "delivery_stream", output_dir)
    files_stream = Inputs(spark, data_dir).stream("sales_files", pace.files_per_batch)
    status = col("status")
    lines_stream = parse_sales(
        deliveries.parse_sales_lines(files_stream, keep_skipped=True)
    ).withColumn(
        "status",
        when(is_clean(), "clean")
        .when(deliveries.is_valid_line(), "invalid")
        .otherwise(status),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as lines_df:
            clean_df = lines_df.filter(status == "clean").select(
                "file_id",
                "line_no",
                "sale_date",
                "item_id",
                "price",
                "item_count",
                "received_at",
            )
            rejected_df = lines_df.filter(status != "clean").select(
                "file_id", "line_no", "status", col("line").alias("raw_line")
            )
            log_df = lines_df.groupBy("file_id", "file_name").agg(
                count("line").alias("n_lines"),
                count_if(~status.isin("clean", "invalid")).alias("n_malformed"),
                count_if(status == "invalid").alias("n_invalid"),
                count_if(status == "clean").alias("n_clean"),
                F.sum(when(status == "clean", col("item_count")).otherwise(0)).alias(
                    "units"
                ),
            )
            run_concurrently(
                spark,
                lambda: warehouse.append_batch("clean_sales", batch_id, clean_df),
                lambda: warehouse.append_batch("quarantine", batch_id, rejected_df),
            )
            # Write the log last so it never lists a file whose lines have not been written.
            warehouse.append_batch("delivery_log", batch_id, log_df)

    run_stream(lines_stream, process_batch, warehouse, pace)
    return warehouse.read_batches("delivery_log", _DELIVERY_LOG_SCHEMA)


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain data quality metrics per load date in the ``daily_quality`` table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "quality_stream", output_dir)
    table = UpsertTable(
        warehouse,
        "daily_quality",
        "load_day date, n_rows bigint, null_dates bigint, invalid_item_id bigint, "
        "invalid_item_count bigint, clean_rows bigint, late_rows bigint, future_rows bigint, "
        "min_date date, max_date date",
        sum_by(["load_day"], min_date=F.min, max_date=F.max),
    )

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_id,
            quality.aggregate_checks_by_load_day(
                parse_sales(raw_df), inputs.read("menu_items")
            ),
        )

    run_stream(
        inputs.stream("raw_sales", pace.files_per_batch), process_batch, warehouse, pace
    )
    return table.read()
