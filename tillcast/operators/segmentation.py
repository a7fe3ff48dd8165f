"""Classes and groups of items that deserve the same treatment."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    col,
    desc,
    least,
    lit,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
)

from tillcast.functions.arrays import indices, square, subtract, tail, total
from tillcast.operators.decomposition import filter_decomposable, with_components
from tillcast.operators.ranking import rank_rows
from tillcast.session import checkpoint_frame
from tillcast.timeline import MONTHS_PER_YEAR

# Classes A and B end where the items before hold these percentages of all units.
A_PERCENT, B_PERCENT = 80, 95
MIN_AMPLITUDE = 1e-6

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_CLUSTER_SEED = 1
_PROFILES_PER_TASK = 500_000
_MIN_TASKS = 8


def classify_volume_and_variability(
    series: DataFrame, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """ABC and XYZ classes of items from their last ``months`` months.

    X and Y end at a coefficient of variation of 0.5 and 1. All limits are compared in whole
    numbers, so that an item exactly on one is classed the same on every machine.
    """
    recent = tail(col("ys"), least("n", lit(months)))
    zero = lit(0).cast(_EXACT_DECIMAL_TYPE)
    volumes = series.withColumn("recent", recent).select(
        "item_id",
        total(col("recent")).cast("long").alias("units"),
        array_size("recent").alias("months"),
        aggregate(
            "recent",
            zero,
            lambda so_far, y: so_far + square(y.cast(_EXACT_DECIMAL_TYPE)),
        ).alias("squares"),
    )
    ranked = rank_rows(volumes, [desc("units"), "item_id"], weight="units")

    units, before, overall = (
        col(name).cast(_EXACT_DECIMAL_TYPE)
        for name in ("units", "weight_before", "weight_total")
    )
    # The squared coefficient of variation is spread / units^2.
    spread = col("months") * col("squares") - square(units)
    abc = when(100 * before < A_PERCENT * overall, "A").when(
        100 * before < B_PERCENT * overall, "B"
    )
    xyz = (
        when(units == 0, "Z")
        .when(4 * spread <= square(units), "X")
        .when(spread <= square(units), "Y")
    )
    return ranked.select(
        "item_id",
        "units",
        col("row_no").alias("volume_rank"),
        try_divide("weight_before", "weight_total").alias("share_before"),
        abc.otherwise("C").alias("abc"),
        try_divide(sqrt(spread), "units").alias("cv"),
        xyz.otherwise("Z").alias("xyz"),
    )


def compute_seasonal_profiles(series: DataFrame) -> DataFrame:
    """Each seasonal item's yearly pattern from January on, as its ``amplitude`` and a unit ``profile``."""
    pattern = col("pattern")
    amplitude = col("amplitude")
    profile = transform(
        indices(MONTHS_PER_YEAR),
        lambda month: pattern[pmod(month + 1 - F.month("first_month"), MONTHS_PER_YEAR)]
        / amplitude,
    )
    return (
        with_components(filter_decomposable(series))
        .withColumn("amplitude", sqrt(total(pattern, square)))
        .filter(amplitude > MIN_AMPLITUDE)
        .select("item_id", "amplitude", profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster_id`` by k-means.

    Seeding draws from the rows by partition and position. Both are made to depend on the data alone,
    so that a rerun finds the same groups, also on a cluster of another size.
    """
    points = checkpoint_frame(profiles)
    count = points.count()
    if not count:
        return points.withColumn("cluster_id", lit(0))
    partitions = max(math.ceil(count / _PROFILES_PER_TASK), _MIN_TASKS)
    vectors = points.withColumn("features", array_to_vector(col("profile")))
    in_fixed_order = vectors.repartition(partitions, "item_id").sortWithinPartitions(
        "item_id"
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=n_clusters,
        solver="row",
        seed=_CLUSTER_SEED,
        maxIter=200,
        tol=1e-3,
        predictionCol="cluster_id",
    )
    return kmeans.fit(in_fixed_order).transform(vectors).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Per cluster, its number of items and their ``mean_profile``."""
    months = (avg(col("profile")[month]) for month in range(MONTHS_PER_YEAR))
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_items"), array(*months).alias("mean_profile")
    )


def with_centroid_distance(clustered: DataFrame, means: DataFrame) -> DataFrame:
    """Add each item's Euclidean ``distance`` to the mean of its cluster; there is one row per cluster."""
    offsets = subtract(col("profile"), col("mean_profile"))
    joined = clustered.join(broadcast(means), "cluster_id")
    return joined.withColumn("distance", sqrt(total(offsets, square)))
