"""Forecasts for cases per-item smoothing handles poorly: intermittent demand, short history, cold start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, greatest, lit

from tillcast.functions.arrays import mean, root_mean_square
from tillcast.operators import cold_start, intermittent, pooled
from tillcast.operators.evaluation import holdout_errors
from tillcast.operators.profiling import summarize_numeric_columns
from tillcast.plans.stages import Stages
from tillcast.session import run_concurrently
from tillcast.sources.warehouse import materialize
from tillcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline


def intermittent_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Forecast each intermittent-demand item with Croston's method and report its holdout RMSE."""
    fits = intermittent.fit_croston(
        Stages(spark, data_dir, timeline).training(), timeline.horizon
    )
    return fits.select(
        "item_id",
        "n",
        "n_positive",
        "mean_size",
        "mean_interval",
        col("yhat_path")[0].alias("yhat"),
        root_mean_square(holdout_errors()).alias("test_rmse"),
    )


def pooled_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return holdout forecasts from one model trained on all items, with actuals and a naive baseline."""
    training_df = materialize(
        Stages(spark, data_dir, timeline).training(), "training_series"
    )
    features = pooled.build_features(training_df, timeline.horizon)
    blend_weights = pooled.fit_blend_weights(features.filter("target IS NOT NULL"))
    return features.filter("is_last").select(
        "item_id",
        "month_start",
        "horizon",
        element_at("actuals", col("horizon")).alias("actual"),
        col("y").alias("naive"),
        pooled.blended_forecast(blend_weights).alias("yhat"),
    )


def new_item_forecast(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Predict monthly demand from menu attributes for items with no sales before the last twelve months.

    The model is trained only on sales before those months. ``actual`` is the item's mean demand since
    its launch, if any, and ``benchmark`` is the median demand of the established items.
    """
    stages = Stages(spark, data_dir, timeline)
    training_values = F.slice("ys", 1, greatest(col("n") - MONTHS_PER_YEAR, lit(0)))
    mean_demand = stages.series().select(
        "item_id",
        mean(training_values).alias("target"),
        mean(col("ys")).alias("actual"),
    )
    items = materialize(
        stages.items().join(mean_demand, "item_id", "left"), "item_demand"
    )
    established_items = items.filter("target IS NOT NULL")
    new_items = items.filter("target IS NULL")

    if established_items.isEmpty():
        median = None
        predictions = new_items.withColumn("yhat", lit(None).cast("double"))
    else:
        median, predictions = run_concurrently(
            spark,
            lambda: summarize_numeric_columns(
                established_items.select("target")
            ).first()["median"],
            lambda: cold_start.predict_from_attributes(established_items, new_items),
        )
    return predictions.select(
        "item_id", "actual", lit(median).cast("double").alias("benchmark"), "yhat"
    )
