"""Regular monthly time series in packed and long formats.

A *packed* series is one row: its keys, ``first_month``, its length ``n`` and the array ``ys``. Its
size depends on the number of months rather than sales volume, so models need no further shuffle and
high-volume items cause no skew. The *long* format has one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.window import WindowSpec

from tillcast.functions.arrays import indices
from tillcast.functions.months import month_index
from tillcast.functions.reuse import let, posexplode_once
from tillcast.operators.partitioning import estimate_fitting_tasks

ITEM_KEYS = ("item_id",)


def pack(
    monthly: DataFrame,
    keys: Sequence[str],
    last_month: date,
    attributes: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build one packed series per key, from its first month through ``last_month``, zero-filling gaps.

    ``monthly`` has one row per key and ``month_start``, with ``units``. The array ``filled`` flags
    the gaps. Each column in ``attributes`` is aggregated to its maximum over the series. The result
    has ``tasks`` partitions; the default estimate assumes ``monthly`` is aggregated from raw sales.
    """
    months_ago = month_index(lit(last_month)) - month_index("month_start")
    grouped = (
        monthly.filter(col("month_start") <= lit(last_month))
        .repartition(tasks or estimate_fitting_tasks(monthly), *keys)
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in attributes),
            F.min("month_start").alias("first_month"),
            (F.max(months_ago) + 1).alias("n"),
            collect_list(struct(months_ago, col("units").cast("double"))).alias(
                "observed"
            ),
        )
    )
    dense_units = let(
        map_from_entries("observed"),
        lambda units_by_lag: transform(
            reverse(indices(col("n"))), lambda lag: units_by_lag[lag]
        ),
    )
    return grouped.withColumn("observed", dense_units).select(
        *keys,
        *attributes,
        "first_month",
        "n",
        transform("observed", lambda units: coalesce(units, lit(0.0))).alias("ys"),
        transform("observed", lambda units: units.isNull()).alias("filled"),
    )


def split_holdout(series: DataFrame, holdout_months: Column | int) -> DataFrame:
    """Move the last ``holdout_months`` of each packed series to the array ``actuals``.

    Models read only ``ys``, so holdout values cannot leak into training.
    """
    n_train = greatest(col("n") - holdout_months, lit(0))
    split_columns = {
        "ys": F.slice("ys", 1, n_train),
        "actuals": F.slice("ys", n_train + 1, holdout_months),
    }
    return series.withColumns({"n": n_train, **split_columns}).drop("filled")


def split_trainable_series(
    series: DataFrame, holdout_months: Column | int
) -> DataFrame:
    """Apply :func:`split_holdout`, dropping series that would have no training data."""
    return split_holdout(series.filter(col("n") > holdout_months), holdout_months)


def restore_holdout(training: DataFrame) -> DataFrame:
    """Undo :func:`split_holdout` by appending ``actuals`` to ``ys``."""
    restored_columns = {
        "n": col("n") + array_size("actuals"),
        "ys": concat("ys", "actuals"),
    }
    return training.withColumns(restored_columns).drop("actuals")


def unpack(series: DataFrame, **array_columns: str) -> DataFrame:
    """Explode packed series to one row per month, with a 0-based ``position``, ``month_start`` and ``y``.

    Each keyword argument adds a column holding that month's element of the named array column.
    """
    position = col("position")
    element_columns = {
        name: col(array_column)[position]
        for name, array_column in array_columns.items()
    }
    exploded = series.select("*", posexplode_once("ys").alias("position", "y"))
    return exploded.withColumns(
        {"month_start": add_months("first_month", position), **element_columns}
    )


def item_label() -> Column:
    """Return the label for an item's charts."""
    return concat(lit("Item ID: "), col("item_id").cast("string")).alias("label")


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over long-format series, partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_start")


def with_split(history: DataFrame, train_end: date) -> DataFrame:
    """Label each month as ``train`` or ``test`` by date, and add the forecast horizon of test months."""
    months_ahead = month_index("month_start") - month_index(lit(train_end))
    return history.withColumns(
        {
            "split": when(months_ahead > 0, "test").otherwise("train"),
            "horizon": when(months_ahead > 0, months_ahead),
        }
    )


def compute_lengths(
    series: DataFrame, keys: Sequence[str], holdout_months: int
) -> DataFrame:
    """Count the total, training, test and zero-filled months of each packed series."""
    n_test = least("n", lit(holdout_months))
    return series.select(
        *keys,
        "first_month",
        "n",
        (col("n") - n_test).alias("n_train"),
        n_test.alias("n_test"),
        array_size(array_remove("filled", False)).alias("n_filled"),
    )


def centred_moving_average(keys: Sequence[str], order: int) -> Column:
    """Return the centred moving average of a long-format series; null where the window is incomplete.

    An even order spans one extra month, with half weight on the two endpoints.
    """
    window = time_ordered_window(keys)
    half_width = order // 2
    endpoint_sum = F.lag("y", half_width).over(window) + lead("y", half_width).over(
        window
    )
    window_sum = F.sum("y").over(window.rowsBetween(-half_width, half_width))
    return when(
        endpoint_sum.isNotNull(),
        (window_sum if order % 2 else window_sum - endpoint_sum / 2) / order,
    )


def difference(column: str, keys: Sequence[str], lag: int = 1) -> Column:
    """Return the ``lag``-month difference of a column in a long-format series."""
    return col(column) - F.lag(column, lag).over(time_ordered_window(keys))


def find_gaps(monthly: DataFrame, keys: Sequence[str], last_month: date) -> DataFrame:
    """Find each run of missing months, between two observations or from the last one through ``last_month``."""
    next_observed_month = lead("month_start").over(time_ordered_window(keys))
    return (
        monthly.filter(col("month_start") <= lit(last_month))
        .withColumn(
            "gap_end", coalesce(add_months(next_observed_month, -1), lit(last_month))
        )
        .filter(col("gap_end") > col("month_start"))
        .select(
            *keys,
            add_months("month_start", 1).alias("gap_start"),
            "gap_end",
            (month_index("gap_end") - month_index("month_start")).alias("n_months"),
            (col("gap_end") == lit(last_month)).alias("is_open"),
            col("units").cast("double").alias("units_before"),
        )
    )
