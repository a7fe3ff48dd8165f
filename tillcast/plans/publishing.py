"""Jobs that publish the baseline plan, as a restartable end-to-end run or a version per monthly close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    element_at,
    greatest,
    lit,
    to_date,
)

from tillcast.functions.arrays import total
from tillcast.functions.months import month_of
from tillcast.operators import demand, quality, smoothing
from tillcast.operators.forecasts import explode_forecasts, explode_point_forecasts
from tillcast.plans.preparation import write_clean_sales
from tillcast.plans.stages import Stages, build_item_series
from tillcast.session import run_concurrently
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.warehouse import Warehouse, materialize
from tillcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline, add_months

PLAN_SCHEMA = (
    "item_id bigint, store_id bigint, store_name string, month_start date, horizon int, n int, "
    "status string, alpha double, level0 double, sse double, yhat double, "
    "lo80 double, hi80 double, lo95 double, hi95 double"
)
VERSION_SCHEMA = (
    "last_month date, item_id bigint, month_start date, horizon int, n int, known_units bigint, "
    "alpha double, yhat double, revision double"
)

_INPUT_TABLES = ("raw_sales", "menu_items", "restaurants")


def baseline_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish a simple exponential smoothing plan from the raw tables in a restartable run.

    The run ID is derived from the timeline and the input fingerprint. Each run writes ``clean_sales``,
    ``quality_report``, ``monthly_demand`` and ``models`` under ``runs/<run_id>``. A restart with the
    same ``output_dir`` skips completed tables. The plan is published atomically as a new version of
    the ``plan`` table; see :func:`read_published_plan`.
    """
    stages = Stages(spark, data_dir, timeline)
    stages.inputs.check(*_INPUT_TABLES)
    run_id = f"{timeline.last_month:%Y-%m}_{timeline.horizon}_{stages.inputs.fingerprint(*_INPUT_TABLES)}"
    warehouse = Warehouse.for_job(spark, "baseline_plan", output_dir)
    plan_table = UpsertTable(warehouse, "plan", PLAN_SCHEMA)
    versions = plan_table.applied_batches()
    if not versions or not versions[-1].startswith(run_id):
        models = _prepare_and_fit(stages, warehouse.section(f"runs/{run_id}"))
        forecasts = explode_forecasts(demand.with_store_name(models, stages.stores()))
        plan_table.rewrite(f"{run_id}_{len(versions)}", forecasts)
    return plan_table.read()


def read_published_plan(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest complete plan that :func:`baseline_plan` published in ``output_dir``."""
    return UpsertTable(Warehouse(spark, output_dir), "plan", PLAN_SCHEMA).read()


def monthly_plan_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    closes: int = MONTHS_PER_YEAR,
    grace_days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a plan version for each of the timeline's last ``closes`` months and return all versions.

    Each version uses only sales loaded up to ``grace_days`` after month end. Its ``revision`` is the
    change from the previous version. Each version is a directory under ``plan_history`` that becomes
    visible and immutable once complete, so closing a month is idempotent.
    """
    history = Warehouse.for_job(spark, "plan_cycle", output_dir).section("plan_history")
    published_versions = history.complete_tables()
    months = [
        add_months(timeline.last_month, offset) for offset in range(1 - closes, 1)
    ]
    if pending_months := [
        month for month in months if str(month) not in published_versions
    ]:
        stages = Stages(spark, data_dir)
        close_month = month_of(date_sub(to_date("loaded_at"), grace_days))
        known_from = greatest(close_month, lit(pending_months[0])).alias("known_from")
        monthly = materialize(
            demand.monthly_units(stages.clean(), stages.items(), by=[known_from]),
            "loads",
        )
        for month in pending_months:
            previous_version = _versions(
                history,
                sorted(name for name in published_versions if name < str(month))[-1:],
            )
            history.write(
                str(month),
                _build_plan_version(
                    monthly, Timeline(month, timeline.horizon), previous_version
                ),
            )
            published_versions.append(str(month))
    return _versions(history, published_versions)


def _versions(history: Warehouse, names: list[str]) -> DataFrame:
    return history.spark.read.schema(VERSION_SCHEMA).parquet(*map(history.path, names))


def _build_plan_version(
    monthly: DataFrame, timeline: Timeline, previous_version: DataFrame
) -> DataFrame:
    """Fit SES by grid search on sales as of a close, falling back to a naive forecast for short series."""
    monthly_as_of_close = monthly.filter(col("known_from") <= lit(timeline.last_month))
    units = monthly_as_of_close.groupBy("item_id", "store_id", "month_start").agg(
        F.sum("units").alias("units")
    )
    series = smoothing.with_models(build_item_series(units, timeline), [smoothing.SES])
    forecasts = explode_point_forecasts(
        smoothing.fit_grid_search(series, timeline.horizon)
    )
    previous_forecasts = previous_version.select(
        "item_id", "month_start", col("yhat").alias("before")
    )
    yhat = coalesce("yhat", element_at("ys", -1))
    return forecasts.join(
        previous_forecasts, ["item_id", "month_start"], "left"
    ).select(
        lit(timeline.last_month).alias("last_month"),
        *("item_id", "month_start", "horizon", "n"),
        total(col("ys")).cast("long").alias("known_units"),
        "alpha",
        yhat.alias("yhat"),
        (yhat - col("before")).alias("revision"),
    )


def _prepare_and_fit(stages: Stages, run_warehouse: Warehouse) -> DataFrame:
    """Write any tables the run has not yet completed and return its fitted models."""
    if run_warehouse.is_complete("clean_sales"):
        clean_sales = run_warehouse.read("clean_sales")
        report = quality.quality_report(stages.typed(), stages.items(), stages.stores())
    else:
        clean_sales, report = write_clean_sales(stages, run_warehouse)

    def fit_and_write_models() -> DataFrame:
        demand_table = demand.to_demand_table(
            demand.monthly_units(clean_sales, stages.items()), narrow=False
        )
        monthly = demand.from_demand_table(
            run_warehouse.store_once("monthly_demand", demand_table)
        )
        series = smoothing.with_models(
            build_item_series(monthly, stages.timeline), [smoothing.SES]
        )
        fits = smoothing.fit_least_squares(series, stages.timeline.horizon)
        return run_warehouse.store_once("models", smoothing.with_standard_errors(fits))

    models, _ = run_concurrently(
        run_warehouse.spark,
        fit_and_write_models,
        lambda: run_warehouse.store_once("quality_report", report),
    )
    return models
