"""Join strategy, skew handling and partition sizing based on data size statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillcast.session import create_local_frame

# Hot keys are salted into splits this many times smaller than the average shuffle partition.
SPLITS_PER_PARTITION = 16

# A key is too hot for a single task once its rows exceed this fraction of the average shuffle partition.
HOT_KEY_SHARE_THRESHOLD = 0.25

# About two minutes of the most expensive model search, and a few hundred megabytes of trials to sort.
SERIES_PER_TASK = 4000

# Above this count, shuffle overhead outweighs the benefit of shorter tasks.
MAX_FITTING_TASKS = 200_000

# Estimates at or above this value are Spark's placeholder for an unknown size.
_UNKNOWN_SIZE = 2**55

# Approximate Parquet size of five years of one item, as sales records and as monthly aggregates.
SALES_BYTES_PER_SERIES = 2400
MONTHLY_BYTES_PER_SERIES = 200


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with one row per join key.

    ``how`` is ``inner`` or ``left``. A dimension within the session's broadcast threshold is
    broadcast. Otherwise, each hot key is salted in proportion to its share of the rows, and only
    the dimension rows of those keys are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    if _can_broadcast(dimension):
        return facts.join(broadcast(dimension), join_key, how)

    hot_keys = broadcast(_find_hot_keys(facts, join_key))
    is_hot = col(join_key).eqNullSafe(col("_hot_key"))
    n_salts = coalesce("_salts", lit(1))
    # Hashing the partition ID also distributes duplicate rows, and is deterministic across task retries.
    fact_salt = pmod(F.hash(spark_partition_id(), *facts.columns), n_salts)
    dimension_salt = explode(sequence(lit(0), n_salts - 1))
    salted, replicated = (
        df.join(hot_keys, is_hot, "left").select(*df.columns, salt.alias("_salt"))
        for df, salt in ((facts, fact_salt), (dimension, dimension_salt))
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate for rows whose ``key`` is too frequent in ``df`` for a single task.

    Rows are counted per hash bucket of the key, which shuffles far less than a count per key. Keys
    that share a bucket with a hot key are also flagged.
    """
    n_partitions = _get_shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(key), SPLITS_PER_PARTITION * n_partitions)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = HOT_KEY_SHARE_THRESHOLD * sum(bucket_counts.values()) / n_partitions
    return bucket.isin(
        [bucket_id for bucket_id, n_rows in bucket_counts.items() if n_rows > threshold]
    )


def estimate_fitting_tasks(
    df: DataFrame, bytes_per_series: int = SALES_BYTES_PER_SERIES
) -> int:
    """Estimate the number of tasks needed to fit models to the series derived from ``df``.

    Adaptive query execution sizes tasks by bytes and would run the fits on only a few cores. This
    returns at least one task per core and scales with the size of the source tables of ``df``. If
    Spark does not know their size, as for a database, it falls back to the shuffle partition count.
    Tasks have similar durations, so the count is rounded up to a multiple of the number of cores.
    """
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    target_tasks = (
        input_bytes // (bytes_per_series * SERIES_PER_TASK)
        if input_bytes < _UNKNOWN_SIZE
        else _get_shuffle_partitions(spark)
    )
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(min(target_tasks, MAX_FITTING_TASKS) / n_cores), 1)


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the keys larger than one split, including null, with the number of salts each needs.

    There are always fewer hot keys than splits, so the result is bounded regardless of data volume.
    """
    spark = facts.sparkSession
    n_splits = SPLITS_PER_PARTITION * _get_shuffle_partitions(spark)
    counts = facts.rollup(key).agg(
        count("*").alias("rows"), grouping(key).alias("is_total")
    )
    top_counts = (
        counts.orderBy(desc("is_total"), desc("rows")).limit(n_splits).collect()
    )
    salt_counts = [
        (row[key], math.ceil(n_splits * row["rows"] / top_counts[0]["rows"]))
        for row in top_counts[1:]
    ]
    schema = (
        StructType()
        .add("_hot_key", facts.schema[key].dataType)
        .add("_salts", "integer")
    )
    return create_local_frame(
        spark, [entry for entry in salt_counts if entry[1] > 1], schema
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def _can_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def _estimate_input_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(sources.apply(index)) for index in range(sources.size())
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
