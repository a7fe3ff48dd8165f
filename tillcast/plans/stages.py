"""Lazily evaluated pipeline stages shared by all jobs, from the input tables to packed series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.cleaning import filter_clean_sales, parse_sales
from tillcast.operators.demand import (
    from_demand_table,
    aggregate_monthly,
    monthly_units,
    to_demand_table,
)
from tillcast.operators.forecasts import explode_forecasts
from tillcast.operators.partitioning import (
    MONTHLY_BYTES_PER_SERIES,
    estimate_fitting_tasks,
)
from tillcast.operators.series import ITEM_KEYS, split_trainable_series, pack, unpack
from tillcast.operators.smoothing import (
    fit_grid_search,
    with_feasible_models,
    with_standard_errors,
)
from tillcast.sources.inputs import Inputs
from tillcast.sources.warehouse import Warehouse
from tillcast.timeline import DEFAULT_TIMELINE, Timeline


def build_item_series(
    monthly: DataFrame, timeline: Timeline, num_tasks: int | None = None
) -> DataFrame:
    """Build one packed series per item, with its ``store_id``, from a stored table of monthly units."""
    num_tasks = num_tasks or estimate_fitting_tasks(monthly, MONTHLY_BYTES_PER_SERIES)
    return pack(monthly, ITEM_KEYS, timeline.last_month, ["store_id"], num_tasks)


class Stages:
    """Lazy pipeline stages. Each method extends the query plan without computing or writing data.

    With an ``item_id``, only that item is read, and the filter is pushed down to the Parquet scan. A
    ``data_dir`` without raw sales may be the preparation job's output directory. In that case,
    :meth:`monthly` and downstream stages read its stored demand, avoiding a full sales scan per report.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        timeline: Timeline = DEFAULT_TIMELINE,
        item_id: int | None = None,
    ) -> None:
        self.inputs = Inputs(spark, data_dir)
        self.prepared = Warehouse(spark, data_dir)
        self.timeline = timeline
        self.item_id = item_id

    def raw(self) -> DataFrame:
        return self._of_chosen_item(self.inputs.read("raw_sales"))

    def items(self) -> DataFrame:
        return self._of_chosen_item(self.inputs.read("menu_items"))

    def stores(self) -> DataFrame:
        return self.inputs.read("restaurants")

    def typed(self) -> DataFrame:
        """Parse all sales, converting malformed values to null."""
        return parse_sales(self.raw())

    def clean(self) -> DataFrame:
        """Return the parsed sales that have a date, an item and a valid count."""
        return filter_clean_sales(self.typed())

    def monthly(self) -> DataFrame:
        """Return units per menu item and month, in the internal schema of ``operators.demand``."""
        if self._starts_from_demand():
            return from_demand_table(
                self._of_chosen_item(self.prepared.read("monthly_demand"))
            )
        return monthly_units(self.clean(), self.items())

    def demand_table(self) -> DataFrame:
        """Convert :meth:`monthly` to the published schema. The query fails if a sum overflows 32 bits."""
        return to_demand_table(self.monthly())

    def series(self, attributes: DataFrame | None = None) -> DataFrame:
        """Return one packed series per menu item, with its ``attributes`` (``store_id`` by default).

        The menu is joined after packing, so the join has one row per item and reuses the partitioning.
        """
        num_tasks = None if self.item_id is None else 1
        if attributes is None:
            if self._starts_from_demand():
                return build_item_series(self.monthly(), self.timeline, num_tasks)
            attributes = self.items().select("item_id", "store_id")
        packed_series = pack(
            aggregate_monthly(self.clean()),
            ITEM_KEYS,
            self.timeline.last_month,
            tasks=num_tasks,
        )
        return packed_series.join(attributes, "item_id")

    def history(self) -> DataFrame:
        """Return :meth:`series` in long format, with an ``is_filled`` flag."""
        return unpack(self.series(), is_filled="filled")

    def training(self) -> DataFrame:
        """Return packed series split into training and holdout months."""
        return split_trainable_series(self.series(), self.timeline.horizon)

    def grid_fits(self) -> DataFrame:
        """Fit the classic smoothing models to every training series by grid search."""
        return fit_grid_search(
            with_feasible_models(self.training()), self.timeline.horizon
        )

    def grid_forecasts(self) -> DataFrame:
        """Return one row per grid search fit and holdout month, with prediction intervals."""
        return explode_forecasts(with_standard_errors(self.grid_fits()))

    def _starts_from_demand(self) -> bool:
        return not self.inputs.has("raw_sales") and self.prepared.is_complete(
            "monthly_demand"
        )

    def _of_chosen_item(self, df: DataFrame) -> DataFrame:
        return df if self.item_id is None else df.filter(col("item_id") == self.item_id)
