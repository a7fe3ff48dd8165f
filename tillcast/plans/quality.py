"""Reports on data quality issues in the raw sales and their impact on the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import quality
from tillcast.operators.profiling import get_smallest_distinct
from tillcast.plans.stages import Stages


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, date range, missing dates, unknown items, invalid counts and clean rows."""
    stages = Stages(spark, data_dir)
    return quality.quality_report(stages.typed(), stages.items(), stages.stores())


def distinct_dates(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the smallest distinct raw date strings, to inspect their format before parsing."""
    return get_smallest_distinct(Stages(spark, data_dir).raw(), "sale_date", count)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that would fail strict parsing."""
    return quality.find_cast_failures(Stages(spark, data_dir).raw())


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales with no matching menu item, and the units excluded from monthly demand as a result."""
    stages = Stages(spark, data_dir)
    return quality.find_orphan_sales(stages.typed(), stages.items())


def units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row and unit counts with monthly demand, by load month and processing outcome."""
    stages = Stages(spark, data_dir)
    return quality.aggregate_outcomes_by_load_month(stages.typed(), stages.items())


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate rows contribute to each monthly total. Cleaning does not deduplicate."""
    stages = Stages(spark, data_dir)
    return quality.count_duplicates_by_month(stages.clean(), stages.raw())


def misdated_sales(
    spark: SparkSession, data_dir: str, *, max_delay_days: int = 365
) -> DataFrame:
    """Find valid but implausible sale dates. One wrong year can pad a series with years of leading zeros."""
    stages = Stages(spark, data_dir)
    return quality.find_misdated_sales(stages.clean(), stages.items(), max_delay_days)
