"""Planning jobs for future months: units, value, safety stock and reconciled forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.operators import (
    deliveries,
    demand,
    evaluation,
    hierarchy,
    planning,
    pricing,
)
from tillcast.operators.forecasts import explode_forecasts, is_fitted
from tillcast.operators.series import ITEM_KEYS, pack
from tillcast.plans.stages import Stages, build_item_series
from tillcast.sources.warehouse import Warehouse, materialize
from tillcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline, add_months


def chosen_model_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit each item's selected model on its full history and write the forecasts to ``plan``."""
    plan = planning.plan_rows(
        _refit_selected_models(Stages(spark, data_dir, timeline))
    ).select(
        "item_id",
        "store_id",
        "month_start",
        "horizon",
        "model",
        "yhat",
        "se",
        "plan_units",
    )
    return Warehouse.for_job(spark, "chosen_model_plan", output_dir).replace(
        "plan", plan
    )


def daily_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Disaggregate each item's monthly plan to days using its weekday profile and write ``daily_plan``."""
    stages = Stages(spark, data_dir)
    units_by_weekday = demand.monthly_units(
        stages.clean(), stages.items(), [planning.weekday_units()]
    )
    monthly = materialize(units_by_weekday, "monthly_units")
    plan = planning.plan_rows(
        planning.refit_chosen(
            build_item_series(monthly, timeline), ITEM_KEYS, timeline.horizon
        )
    )
    daily = planning.spread_over_days(plan, monthly, timeline.last_month).select(
        "item_id",
        "store_id",
        "plan_date",
        "weekday",
        "weekday_mean",
        "day_share",
        "plan_units",
    )
    return Warehouse.for_job(spark, "daily_plan", output_dir).replace(
        "daily_plan", daily
    )


def plan_vs_actual(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compare the plan with actual sales from the raw table and the current deliveries."""
    stages = Stages(spark, data_dir)
    monthly = materialize(stages.monthly(), "monthly_units")
    fits = planning.refit_chosen(
        build_item_series(monthly, timeline), ITEM_KEYS, timeline.horizon
    )
    delivered_units = deliveries.aggregate_current_units(
        stages.inputs.read("sales_files"), stages.items()
    )
    start_month, end_month = (
        add_months(timeline.last_month, offset) for offset in (1, timeline.horizon)
    )
    actuals = monthly.unionByName(delivered_units).filter(
        col("month_start").between(start_month, end_month)
    )
    return planning.deviations_from_plan(planning.plan_rows(fits), actuals)


def store_plan_value(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return planned units, revenue at current prices and cost per restaurant and month."""
    stages = Stages(spark, data_dir)
    latest_price = F.max(pricing.dated_price()).alias("dated_price")
    monthly = demand.aggregate_monthly(stages.clean(), [latest_price])
    series = (
        pack(monthly, ITEM_KEYS, timeline.last_month, attributes=["dated_price"])
        .join(stages.items().select("item_id", "store_id", "unit_cost"), "item_id")
        .withColumn("price", pricing.extract_price(col("dated_price")))
    )
    plan = planning.plan_rows(
        planning.refit_chosen(series, ITEM_KEYS, timeline.horizon)
    )
    store_totals = planning.value_by_store(plan)
    enriched = store_totals.join(stages.stores(), "store_id", "left")
    return enriched.select(
        "store_id", "store_name", *store_totals.drop("store_id").columns
    )


def quarter_safety_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the safety stock each item needs to meet ``service_level`` over the planning horizon."""
    fits = _refit_selected_models(Stages(spark, data_dir, timeline))
    return planning.with_safety_stock(fits, service_level).select(
        "item_id",
        "model",
        col("period_units").alias("quarter_units"),
        col("period_se").alias("quarter_se"),
        "safety_units",
        "target_units",
    )


def forecast_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    months: int = MONTHS_PER_YEAR,
    limit: float = 8.0,
) -> DataFrame:
    """Detect recent bias in each item's selected model using a tracking signal."""
    fits = _refit_selected_models(Stages(spark, data_dir, timeline)).filter(is_fitted())
    tracking_signals = evaluation.with_tracking_signal(fits, months, limit)
    return tracking_signals.select("item_id", "model", "bias", "signal", "verdict")


def store_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Select a model and forecast each restaurant's total demand, alongside its summed item forecasts."""
    return hierarchy.compare_store_forecasts(
        _build_node_forecasts(Stages(spark, data_dir, timeline))
    )


def reconciled_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Reconcile item, restaurant and chain forecasts with the smallest adjustment that makes them coherent."""
    forecasts = _build_node_forecasts(Stages(spark, data_dir, timeline))
    return hierarchy.reconcile(materialize(forecasts, "node_forecasts"))


def _refit_selected_models(stages: Stages) -> DataFrame:
    return planning.refit_chosen(stages.series(), ITEM_KEYS, stages.timeline.horizon)


def _build_node_forecasts(stages: Stages) -> DataFrame:
    node_keys = hierarchy.NODE_KEYS
    timeline = stages.timeline
    series = pack(
        hierarchy.aggregate_monthly_by_node(stages.monthly()),
        node_keys,
        timeline.last_month,
        ["store_id"],
    )
    forecasts = explode_forecasts(
        planning.refit_chosen(series, node_keys, timeline.horizon)
    )
    return forecasts.select(
        *node_keys, "store_id", "month_start", "horizon", "model", "yhat", "se"
    )
