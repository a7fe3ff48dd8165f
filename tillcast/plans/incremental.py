"""Jobs that update stored tables incrementally instead of rebuilding them.

The merges detect new data from a persisted log of processed files or deliveries, never from
timestamps. As a result, an interrupted job resumes where it stopped, reruns are idempotent, and each
run ingests all new data regardless of its reported arrival time. The cutoffs only split that data
into batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, zeroifnull

from tillcast.functions.months import month_code, month_from_parts
from tillcast.operators import deliveries, smoothing
from tillcast.operators.cleaning import filter_clean_sales, parse_sales
from tillcast.operators.demand import monthly_units, with_year_and_month
from tillcast.operators.forecasts import horizon_columns
from tillcast.operators.series import split_trainable_series
from tillcast.plans.stages import Stages
from tillcast.session import create_local_frame, run_concurrently
from tillcast.sources.upsert_table import UpsertTable, sum_by
from tillcast.sources.warehouse import Warehouse
from tillcast.timeline import DEFAULT_TIMELINE, Timeline

# Default batch boundaries: the start and end of each holdout month for loads, one cutoff for deliveries.
LOAD_CUTOFFS = (
    datetime(2021, 10, 1),
    datetime(2021, 11, 1),
    datetime(2021, 12, 1),
    datetime(2022, 1, 1),
)
DELIVERY_CUTOFFS = (datetime(2022, 3, 1),)

_LOAD_SCHEMA = (
    "year int, month int, item_id bigint, store_id bigint, units bigint, load int"
)
_STATE_SCHEMA = (
    "item_id bigint, model string, spec string, last_month date, n int, "
    "alpha double, beta double, gamma double, phi double, sigma2 double, "
    "level double, trend double, season array<double>"
)


def monthly_demand_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each sales load into monthly demand, assigning late-arriving rows to their sale month.

    ``first_load`` and ``last_load`` identify the loads that contributed to a month. New sales must
    arrive as new files; the job fails if a previously ingested file has changed in size.
    """
    stages = Stages(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "demand_merge", output_dir)
    table = UpsertTable(
        warehouse,
        "monthly_demand",
        "year int, month int, item_id bigint, store_id bigint, "
        "units bigint, first_load int, last_load int",
        sum_by(
            ["year", "month", "item_id", "store_id"], first_load=F.min, last_load=F.max
        ),
        partition=month_code(month_from_parts("year", "month")),
    )
    load_col = col("load")
    staging = warehouse.section("staged_loads")

    def merge_loads(ingestion_id: int) -> None:
        changes = staging.read(str(ingestion_id), _LOAD_SCHEMA).withColumns(
            {"first_load": load_col, "last_load": load_col}
        )
        for load_number in _list_batch_numbers(load_col, changes):
            table.merge(
                f"intake{ingestion_id}_load{load_number}",
                changes.filter(load_col == load_number),
            )

    # Only the latest ingestion can be incomplete, so finish it before starting the next one.
    if latest_ingestion_id := len(staging.complete_tables()):
        merge_loads(latest_ingestion_id)
    if _stage_new_files(stages, warehouse, latest_ingestion_id + 1, cutoffs):
        merge_loads(latest_ingestion_id + 1)
    return table.read()


def resent_files_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered sales files into monthly demand; a resent file supersedes its previous version.

    A superseded delivery's units are retracted in the same merge that adds the new ones. A month is
    returned as long as it has at least one of its ``sources``: historical sales or a current delivery.
    """
    stages = Stages(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "resent_files", output_dir)
    table = UpsertTable(
        warehouse,
        "monthly_demand",
        "item_id bigint, month_start date, store_id bigint, "
        "history_units bigint, file_units bigint, sources bigint",
        sum_by(["item_id", "month_start", "store_id"]),
        partition=month_code("month_start"),
    )
    units, sign = col("units"), col("sign")
    history_columns = {"history_units": units, "file_units": lit(0), "sources": lit(1)}
    change_columns = {
        "history_units": lit(0),
        "file_units": sign * units,
        "sources": sign,
    }

    table.merge("history", stages.monthly().withColumns(history_columns))
    files = stages.inputs.read("sales_files")
    batch_col = _batch_number("received_at", cutoffs)
    if completed_steps := len(table.applied_batches()) - 1:
        files = deliveries.filter_newer_deliveries(
            files, warehouse.read(f"current_deliveries/step={completed_steps}")
        )
    for step, batch_number in enumerate(
        _list_batch_numbers(batch_col, deliveries.filter_non_empty(files)),
        completed_steps + 1,
    ):
        changes = _register_deliveries(
            files.filter(batch_col == batch_number), stages.items(), warehouse, step
        )
        table.merge(f"step{step}", changes.withColumns(change_columns))
    monthly = table.read().filter(col("sources") > 0).drop("sources")
    return monthly.withColumn("units", col("history_units") + col("file_units"))


def model_state_update(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the models fitted by grid search, then update their states one closed month at a time.

    The smoothing parameters are never retuned. Returns the final states with updated forecasts. To add
    another month, rerun with the same last training month and the horizon increased by one.
    """
    stages = Stages(spark, data_dir, timeline)
    warehouse = Warehouse.for_job(spark, "model_states", output_dir)
    state_table = UpsertTable(warehouse, "model_states", _STATE_SCHEMA)
    months = [timeline.train_end, *timeline.held_out_months]
    applied_months = state_table.applied_batches()
    if applied_months != [str(month) for month in months[: len(applied_months)]]:
        raise ValueError(
            f"The stored states cover {applied_months[0]} to {applied_months[-1]}, not this timeline"
        )

    if len(applied_months) < len(months):
        training = warehouse.replace(
            "series", split_trainable_series(stages.series(), timeline.horizon)
        )
        fits = smoothing.fit_grid_search(
            smoothing.with_feasible_models(training), timeline.horizon
        )
        state_table.rewrite(
            timeline.train_end, fits.withColumn("last_month", lit(timeline.train_end))
        )
        for step, month in enumerate(timeline.held_out_months):
            actuals = training.select("item_id", col("actuals")[step].alias("y"))
            updated_states = smoothing.update_states(
                state_table.read().join(actuals, "item_id", "left"), zeroifnull("y")
            )
            state_table.rewrite(
                month, updated_states.withColumn("last_month", lit(month))
            )

    return smoothing.with_forecast(state_table.read(), timeline.horizon).select(
        "item_id",
        "model",
        col("n").alias("n_seen"),
        col("level").alias("level_state"),
        col("trend").alias("trend_state"),
        *horizon_columns("yhat_path", "yhat", timeline.horizon),
    )


def _stage_new_files(
    stages: Stages, warehouse: Warehouse, ingestion_id: int, cutoffs: Sequence[datetime]
) -> bool:
    """Stage monthly units per load from unprocessed sales files. Return ``False`` if there are none.

    The file manifest is committed only once the aggregates are written. Until then, a rerun overwrites it.
    """
    relative_path = substring_index("path", "/raw_sales.parquet", -1)
    files = stages.inputs.files("raw_sales").withColumn("name", relative_path)
    ingested_files = (
        warehouse.read("files_taken").filter(col("intake") < ingestion_id)
        if ingestion_id > 1
        else files.limit(0)
    )
    joined = files.join(
        ingested_files.select("name", col("length").alias("taken_length")),
        "name",
        "left",
    )
    new_files = joined.filter("NOT length <=> taken_length").collect()
    if modified_paths := [
        file["path"] for file in new_files if file["taken_length"] is not None
    ]:
        raise ValueError(
            f"{modified_paths[0]} has changed since it was merged; rebuild into a new folder"
        )
    if not new_files:
        return False
    manifest = [(file["name"], file["length"]) for file in new_files]
    warehouse.write(
        f"files_taken/intake={ingestion_id}",
        create_local_frame(warehouse.spark, manifest, "name string, length long"),
    )
    clean_sales = filter_clean_sales(
        parse_sales(
            stages.inputs.read_files("raw_sales", [file["path"] for file in new_files])
        )
    )
    monthly = monthly_units(
        clean_sales,
        stages.items(),
        by=[_batch_number("loaded_at", cutoffs).alias("load")],
    )
    warehouse.write(
        f"staged_loads/{ingestion_id}",
        with_year_and_month(monthly, "month_start"),
        ["load"],
    )
    return True


def _register_deliveries(
    new_deliveries: DataFrame, items: DataFrame, warehouse: Warehouse, step: int
) -> DataFrame:
    """Record delivery batch ``step`` and return the units to add (``sign`` 1) or retract (``sign`` -1).

    ``delivered_units`` stores the units of each delivery, and ``current_deliveries`` snapshots the active
    delivery per file name after each step. A step whose merge did not finish is reprocessed.
    """
    snapshots = warehouse.section("current_deliveries")
    valid_deliveries = deliveries.filter_non_empty(new_deliveries)
    previous_snapshot = (
        snapshots.read(f"step={step - 1}", valid_deliveries.schema)
        if step > 1
        else valid_deliveries.limit(0)
    )
    units_per_file = deliveries.aggregate_units_per_file(new_deliveries, items)
    current_snapshot, _ = run_concurrently(
        warehouse.spark,
        lambda: snapshots.replace(
            f"step={step}",
            deliveries.current_deliveries(
                previous_snapshot.unionByName(valid_deliveries)
            ),
        ),
        lambda: warehouse.write(f"delivered_units/step={step}", units_per_file),
    )
    delivered_units = warehouse.read("delivered_units", units_per_file.schema)
    return delivered_units.join(
        deliveries.diff_deliveries(previous_snapshot, current_snapshot), "file_id"
    )


def _batch_number(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return each row's 1-based batch number by comparing ``timestamp_col`` with the cutoffs."""
    conditions = (
        col(timestamp_col) >= lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in cutoffs
    )
    return sum((condition.cast("int") for condition in conditions), lit(1))


def _list_batch_numbers(batch_col: Column, df: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ``df`` in ascending order."""
    return sorted(
        batch_number for (batch_number,) in df.select(batch_col).distinct().collect()
    )
