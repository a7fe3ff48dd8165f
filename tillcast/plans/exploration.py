"""Exploratory reports on monthly demand: profiles, histories and decompositions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, desc, get, month

from tillcast.operators import decomposition, demand, profiling
from tillcast.operators.ranking import rank_rows
from tillcast.operators.series import ITEM_KEYS, find_gaps, item_label, unpack
from tillcast.plans.stages import Stages, build_item_series
from tillcast.session import run_concurrently
from tillcast.sources.warehouse import Warehouse
from tillcast.timeline import DEFAULT_TIMELINE, MONTHS_PER_YEAR, Timeline

# Default item ID for single-item reports.
EXAMPLE_ITEM = 25


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly demand table: its size and each column's type and sample value."""
    return profiling.column_profile(Stages(spark, data_dir).demand_table())


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, exact quartiles, mean and missing count of each monthly demand column."""
    return profiling.summarize_numeric_columns(Stages(spark, data_dir).demand_table())


def months_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by number of observed months to identify incomplete series."""
    counts = demand.count_months_per_item(Stages(spark, data_dir).monthly())
    return rank_rows(counts, [desc("months_observed"), "item_id"])


def select_series(
    spark: SparkSession, data_dir: str, *, item_id: int = EXAMPLE_ITEM
) -> DataFrame:
    """Return one item's monthly demand with dates and row numbers."""
    monthly_df = demand.with_month_index(
        Stages(spark, data_dir, item_id=item_id).demand_table()
    )
    return monthly_df.select("row_no", "month_start", *demand.DEMAND_COLUMNS)


def head_series(spark: SparkSession, data_dir: str, *, count: int = 6) -> DataFrame:
    """Return the first ``count`` observed months of each item."""
    monthly_df = demand.with_month_index(Stages(spark, data_dir).demand_table())
    return monthly_df.filter(col("row_no") <= count).select(
        "item_id", "row_no", "month_start", "store_id", "monthly_units_sold"
    )


def regular_series(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    complete_only: bool = False,
) -> DataFrame:
    """Return each item's gap-filled monthly series, with time index ``t`` and calendar month ``season``.

    With ``complete_only``, series that have gaps are dropped instead of filled.
    """
    history = Stages(spark, data_dir, timeline).history()
    if complete_only:
        history = history.filter(~array_contains("filled", True))
    return history.select(
        "item_id",
        "store_id",
        "month_start",
        "y",
        "is_filled",
        (col("position") + 1).alias("t"),
        month("month_start").alias("season"),
    )


def series_gaps(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Find the ranges of consecutive missing months in each series."""
    return find_gaps(Stages(spark, data_dir).monthly(), ITEM_KEYS, timeline.last_month)


def history_table(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each item's labelled history for charts, with prior-year demand and year-over-year growth."""
    stages = Stages(spark, data_dir, timeline)
    item_attributes = demand.with_store_name(stages.items(), stages.stores())
    return (
        unpack(stages.series(item_attributes))
        .select(
            "item_id",
            item_label(),
            "item_name",
            "store_name",
            "month_start",
            "y",
            get("ys", col("position") - MONTHS_PER_YEAR).alias("y_year_ago"),
        )
        .withColumn("growth", demand.growth("y", "y_year_ago"))
    )


def stl_decompose(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Decompose each series longer than two years into seasonal, trend and remainder components."""
    series = decomposition.filter_decomposable(
        Stages(spark, data_dir, timeline).series()
    )
    components = decomposition.decompose(series)
    return components.select("item_id", "month_start", "y", *decomposition.COMPONENTS)


def demand_outliers(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Detect monthly demand outliers relative to trend and seasonality, for review before forecasting."""
    return decomposition.detect_outliers(
        Stages(spark, data_dir, timeline).series()
    ).select(
        "item_id", "month_start", "y", "is_filled", "expected", "remainder", "direction"
    )


def level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    min_score: float = 5.0,
) -> DataFrame:
    """Return items with a persistent level shift in demand, with the month and magnitude of the shift."""
    shifts = decomposition.detect_level_shifts(
        Stages(spark, data_dir, timeline).series(), ITEM_KEYS
    )
    return shifts.filter(col("score") >= min_score)


def demand_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    timeline: Timeline = DEFAULT_TIMELINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full exploration pipeline, from monthly demand to the chart tables.

    Writes ``monthly_demand``, ``column_profile``, ``summary_stats``, ``months_observed``,
    ``history``, ``too_short`` and ``decomposition``, and returns ``decomposition``.
    """
    warehouse = Warehouse.for_job(spark, "exploration", output_dir)
    wide_demand = demand.to_demand_table(
        Stages(spark, data_dir).monthly(), narrow=False
    )
    demand_df = warehouse.replace("monthly_demand", wide_demand)
    series = build_item_series(
        demand.from_demand_table(demand_df), timeline
    ).withColumn("label", item_label())
    id_columns = ["item_id", "label", "month_start"]

    def write_chart_tables() -> DataFrame:
        components = decomposition.decompose(decomposition.filter_decomposable(series))
        tables = {
            "decomposition": decomposition.stack_components(components, id_columns),
            "history": unpack(series, is_filled="filled").select(
                *id_columns, "y", "is_filled"
            ),
            "too_short": decomposition.too_short(series).select(
                "item_id", "first_month", "n"
            ),
        }
        return warehouse.replace_all(tables)["decomposition"]

    return run_concurrently(
        spark,
        write_chart_tables,
        lambda: warehouse.write(
            "summary_stats", profiling.summarize_numeric_columns(demand_df)
        ),
        lambda: warehouse.write("column_profile", profiling.column_profile(demand_df)),
        lambda: warehouse.write(
            "months_observed", demand.count_months_per_item(demand_df)
        ),
    )[0]
