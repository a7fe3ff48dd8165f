"""Catalogue-wide reports: rollups, classifications, price elasticity, sketches and seasonal clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand, intermittent, pricing, segmentation, sketches
from tillcast.plans.stages import Stages
from tillcast.sources.warehouse import Warehouse
from tillcast.timeline import DEFAULT_TIMELINE, Timeline


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up restaurant and chain demand by month, quarter and year, with year-over-year comparisons."""
    return demand.roll_up(Stages(spark, data_dir).monthly())


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Classify items by last year's volume and variability to prioritise forecasting effort."""
    return segmentation.classify_volume_and_variability(
        Stages(spark, data_dir, timeline).series()
    )


def demand_patterns(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Classify each series by demand frequency and variability to route it to a forecasting method."""
    classified_df = intermittent.with_demand_pattern(
        Stages(spark, data_dir, timeline).series()
    )
    return classified_df.select(
        "item_id", "n", "n_positive", "months_per_sale", "cv2", "pattern"
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each item's monthly demand."""
    stages = Stages(spark, data_dir)
    return pricing.estimate_elasticities(stages.clean(), stages.items())


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price and item count quantiles over all clean sales."""
    return sketches.approx_yearly_quantiles(Stages(spark, data_dir).clean())


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items and item-days with a sale, per month and year."""
    return sketches.active_items(Stages(spark, data_dir).clean())


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that account for about 1% or more of a year's sales records."""
    return sketches.find_frequent_items(Stages(spark, data_dir).clean())


def seasonal_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    n_clusters: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster items by seasonal profile and write the centroids to ``cluster_profiles``."""
    warehouse = Warehouse.for_job(spark, "seasonal_clusters", output_dir)
    profiles = segmentation.compute_seasonal_profiles(
        Stages(spark, data_dir, timeline).series()
    )
    clustered_df = segmentation.cluster_profiles(profiles, n_clusters)
    centroids = warehouse.replace(
        "cluster_profiles", segmentation.compute_centroids(clustered_df)
    )
    distances = segmentation.with_centroid_distance(clustered_df, centroids)
    return distances.select("item_id", "amplitude", "cluster_id", "distance")
