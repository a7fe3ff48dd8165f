"""Jobs that transform raw sales into clean sales and monthly demand."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tillcast.operators import demand, quality
from tillcast.operators.cleaning import filter_clean_sales, parse_sales
from tillcast.operators.ranking import rank_rows
from tillcast.plans.stages import Stages
from tillcast.session import create_local_frame, run_concurrently
from tillcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DEMAND_ORDER = ("item_id", "year", "month")


def typed_sales(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the date, price and count of every sale. With ``strict``, fail on malformed values."""
    return parse_sales(Stages(spark, data_dir).raw(), strict)


def clean_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the sales that have a date, an item and a non-negative count."""
    warehouse = Warehouse.for_job(spark, "clean_sales", output_dir)
    return warehouse.replace("clean_sales", Stages(spark, data_dir).clean())


def attach_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean sales of menu items, enriched with store, year and month."""
    stages = Stages(spark, data_dir)
    # Join before filtering so that hot key detection only needs to scan item IDs.
    sales = filter_clean_sales(
        demand.with_store(stages.typed().drop("loaded_at"), stages.items())
    )
    return demand.with_year_and_month(sales, "sale_date").select(
        "sale_date", "year", "month", "item_id", "store_id", "price", "item_count"
    )


def monthly_demand(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the full preparation pipeline: parse, validate, clean and aggregate sales by item and month.

    Writes ``clean_sales``, ``quality_report``, ``monthly_demand`` and ``months_observed``, and
    returns the stored demand. A rerun overwrites all four tables.
    """
    stages = Stages(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "preparation", output_dir)
    sales, report = write_clean_sales(stages, warehouse)

    def write_demand() -> DataFrame:
        demand_table = demand.to_demand_table(
            demand.monthly_units(sales, stages.items())
        )
        # Sorting within files enables data skipping for reads that filter on one item.
        demand_table = warehouse.replace(
            "monthly_demand", demand_table.sortWithinPartitions(*_DEMAND_ORDER)
        )
        warehouse.write("months_observed", demand.count_months_per_item(demand_table))
        return demand_table

    def write_report() -> None:
        log.info(
            "Sales quality: %s",
            warehouse.replace("quality_report", report).first().asDict(),
        )

    return run_concurrently(spark, write_demand, write_report)[0]


def write_clean_sales(
    stages: Stages, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write ``clean_sales`` and return it with the quality report.

    Row-level quality metrics are observed during the write, so the raw strings are parsed only once.
    """
    parsed_sales = stages.typed()
    observation = Observation()
    sales = warehouse.replace(
        "clean_sales",
        filter_clean_sales(parsed_sales.observe(observation, *quality.row_checks())),
    )
    schema = parsed_sales.agg(*quality.row_checks()).schema
    metrics = create_local_frame(
        warehouse.spark, [[observation.get[name] for name in schema.names]], schema
    )
    return sales, quality.quality_report(
        parsed_sales, stages.items(), stages.stores(), metrics
    )


def order_series(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export monthly demand with row numbers, sorted by item, year and month across files in name order."""
    warehouse = Warehouse.for_job(spark, "ordered_demand", output_dir)
    ordered = rank_rows(Stages(spark, data_dir).demand_table(), _DEMAND_ORDER)
    return warehouse.replace(
        "ordered_demand", ordered.select("row_no", *demand.DEMAND_COLUMNS)
    )
