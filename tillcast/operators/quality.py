"""Data quality checks on sales records. They report metrics and never fail a job.

Joins to the item dimension use per-item pre-aggregation or salting to avoid skew from high-volume items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    posexplode,
    rank,
    when,
)

from tillcast.functions.months import month_index, month_of
from tillcast.operators.cleaning import (
    PARSERS,
    has_invalid_count,
    is_clean,
    is_unparseable,
)
from tillcast.operators.partitioning import has_hot_key, join_dimension


def row_checks() -> list[Column]:
    """Return aggregate expressions over typed sales for all checks that need no join."""
    return [
        count("*").alias("n_rows"),
        count_if(col("sale_date").isNull()).alias("null_dates"),
        F.min("sale_date").alias("min_date"),
        F.max("sale_date").alias("max_date"),
        count_if(has_invalid_count()).alias("invalid_item_count"),
        count_if(is_clean()).alias("clean_rows"),
    ]


def quality_report(
    typed_sales: DataFrame,
    items: DataFrame,
    stores: DataFrame,
    row_metrics: DataFrame | None = None,
) -> DataFrame:
    """Build a one-row report of table sizes, date range, check results and row counts after cleaning.

    The sales are scanned once. A job that has already computed :func:`row_checks` can pass that row as
    ``row_metrics``; the report then reads only ``item_id`` from the sales.
    """
    item_metrics = (
        typed_sales.groupBy("item_id")
        .agg(*row_checks())
        .join(_get_known_items(items), "item_id", "left")
    )
    sales_metrics = item_metrics.agg(
        *(
            _sum_or_zero(name).alias(name)
            for name in ("n_rows", "null_dates", "invalid_item_count", "clean_rows")
        ),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        _sum_or_zero(when(col("known").isNull(), col("n_rows"))).alias(
            "invalid_item_id"
        ),
    )
    metric_dfs = [
        *(
            [sales_metrics]
            if row_metrics is None
            else [row_metrics, sales_metrics.select("invalid_item_id")]
        ),
        items.agg(count("*").alias("total_items")),
        stores.agg(count("*").alias("total_restaurants")),
    ]
    all_metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return all_metrics.agg(
        *(F.max(name).alias(name) for name in all_metrics.columns)
    ).select(
        col("n_rows").alias("total_sales"),
        "total_items",
        "total_restaurants",
        "null_dates",
        "min_date",
        "max_date",
        "invalid_item_id",
        "invalid_item_count",
        "clean_rows",
        (col("n_rows") - col("clean_rows")).alias("dropped_rows"),
    )


def aggregate_checks_by_load_day(typed_sales: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the checks by load day, also counting future-dated rows and rows loaded over a day late."""
    load_day = col("loaded_at").cast("date")
    delay_days = datediff(load_day, "sale_date")
    return (
        join_dimension(
            typed_sales.drop("price"), _get_known_items(items), "item_id", "left"
        )
        .groupBy(load_day.alias("load_day"))
        .agg(
            *row_checks(),
            count_if(col("known").isNull()).alias("invalid_item_id"),
            count_if(delay_days > 1).alias("late_rows"),
            count_if(delay_days < 0).alias("future_rows"),
        )
    )


def find_cast_failures(raw_sales: DataFrame) -> DataFrame:
    """Return each raw value that fails to cast, with its row count and first and last load dates."""
    failures = array(*(when(is_unparseable(name), col(name)) for name in PARSERS))
    return (
        raw_sales.select(
            "loaded_at", posexplode(failures).alias("position", "raw_value")
        )
        .filter(col("raw_value").isNotNull())
        .groupBy(lit(list(PARSERS))[col("position")].alias("column_name"), "raw_value")
        .agg(
            count("*").alias("n_rows"),
            F.min("loaded_at").cast("date").alias("first_loaded"),
            F.max("loaded_at").cast("date").alias("last_loaded"),
        )
    )


def find_orphan_sales(typed_sales: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize sales and lost clean units for each item ID that is null or missing from ``items``."""
    item_metrics = typed_sales.groupBy("item_id").agg(
        count("*").alias("n_rows"),
        count_if(is_clean()).alias("clean_rows"),
        _sum_or_zero(when(is_clean(), col("item_count"))).alias("lost_units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    return _filter_unknown_items(item_metrics, items)


def find_misdated_sales(
    clean_sales: DataFrame, items: DataFrame, max_delay_days: int
) -> DataFrame:
    """Summarize, per known item, clean sales that are future-dated or loaded over ``max_delay_days`` late.

    ``months_added`` is how many months earlier these dates make the item's series start; null if the
    item has no sale with a plausible date.
    """
    delay_days = datediff(col("loaded_at").cast("date"), "sale_date")
    is_plausible = delay_days.between(0, max_delay_days)
    first_plausible_month = month_index(F.min(when(is_plausible, col("sale_date"))))
    item_metrics = clean_sales.groupBy("item_id").agg(
        count_if(delay_days < 0).alias("future_rows"),
        count_if(delay_days > max_delay_days).alias("stale_rows"),
        F.sum(when(~is_plausible, col("item_count"))).alias("units"),
        (first_plausible_month - month_index(F.min("sale_date"))).alias("months_added"),
    )
    return item_metrics.filter(col("units").isNotNull()).join(
        items, "item_id", "left_semi"
    )


def aggregate_outcomes_by_load_month(
    typed_sales: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate rows and units by load month and outcome: the first rejection reason, or ``kept``."""
    rejection_reason = (
        when(col("sale_date").isNull(), "no_date")
        .when(col("item_id").isNull(), "no_item")
        .when(col("item_count").isNull(), "no_count")
        .when(col("item_count") < 0, "negative_count")
    )
    load_month = month_of(col("loaded_at").cast("date"))
    outcome = coalesce("defect", when(col("known"), "kept"), lit("unknown_item"))
    return (
        typed_sales.groupBy(
            "item_id", load_month.alias("load_month"), rejection_reason.alias("defect")
        )
        .agg(count("*").alias("n_rows"), F.sum("item_count").alias("units"))
        .join(_get_known_items(items), "item_id", "left")
        .groupBy("load_month", outcome.alias("outcome"))
        .agg(F.sum("n_rows").alias("n_rows"), _sum_or_zero("units").alias("units"))
    )


def count_duplicates_by_month(
    clean_sales: DataFrame, raw_sales: DataFrame | None = None
) -> DataFrame:
    """Return the item-months with duplicates, counting the rows and units beyond each first occurrence.

    Duplicates share an item and month, so one shuffle on those keys suffices except for hot items,
    whose months would overload a task. Pass ``raw_sales`` to detect hot items without parsing strings.
    """
    is_hot = has_hot_key(clean_sales if raw_sales is None else raw_sales, "item_id")
    return _count_duplicates_single_stage(clean_sales.filter(~is_hot)).unionByName(
        _count_duplicates_two_stage(clean_sales.filter(is_hot))
    )


def _count_duplicates_single_stage(clean_sales: DataFrame) -> DataFrame:
    """Count duplicates in one shuffle. All windows share one sort, which uses less memory than grouping."""
    ordered_window = Window.partitionBy("item_id", "month_start").orderBy(
        *clean_sales.drop("item_id").columns
    )
    month_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = count("*").over(month_window)
    units = F.sum("item_count").over(month_window)
    row_number = F.row_number().over(ordered_window)
    return (
        # Add the month column after the shuffle to keep the shuffled rows narrow.
        clean_sales.repartition("item_id", month_of("sale_date"))
        .withColumn("month_start", month_of("sale_date"))
        # Duplicates tie in the sort order, so they share the rank of the first occurrence.
        .withColumns(
            {
                "n_rows": n_rows,
                "units": units,
                "is_surplus": row_number > rank().over(ordered_window),
            }
        )
        .filter("is_surplus")
        .withColumns(
            {
                "surplus_rows": n_rows,
                "surplus_units": units,
                "is_first": row_number == 1,
            }
        )
        .filter("is_first")
        .select(
            "item_id", "month_start", "n_rows", "units", "surplus_rows", "surplus_units"
        )
    )


def _count_duplicates_two_stage(clean_sales: DataFrame) -> DataFrame:
    """Count duplicates in two shuffles. The first distributes each month's partial counts over all tasks."""
    occurrences = col("copies")
    item_count = col("item_count")
    return (
        clean_sales.groupBy(*clean_sales.columns)
        .agg(count("*").alias("copies"))
        .groupBy("item_id", month_of("sale_date").alias("month_start"))
        .agg(
            F.sum(occurrences).alias("n_rows"),
            F.sum(occurrences * item_count).alias("units"),
            F.sum(occurrences - 1).alias("surplus_rows"),
            F.sum((occurrences - 1) * item_count).alias("surplus_units"),
        )
        .filter(col("surplus_rows") > 0)
    )


def _get_known_items(items: DataFrame) -> DataFrame:
    return items.select("item_id", lit(True).alias("known"))


def _filter_unknown_items(item_metrics: DataFrame, items: DataFrame) -> DataFrame:
    return item_metrics.join(items.select("item_id"), "item_id", "left_anti")


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
