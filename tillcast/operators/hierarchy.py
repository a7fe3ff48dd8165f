"""Hierarchical aggregation and forecast reconciliation across item, store and chain levels.

A *node* is identified by its ``scope`` and ``node_id``. Item and store nodes also carry a ``store_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    lit,
    map_from_entries,
    struct,
    when,
)

from tillcast.operators.partitioning import join_dimension

NODE_KEYS = ("scope", "node_id")
CHAIN_ID = 0


def aggregate_monthly_by_node(monthly: DataFrame) -> DataFrame:
    """Aggregate monthly units at item, store and chain level, excluding items without a store."""
    item = "item_id"
    store = "store_id"
    month = "month_start"
    scope = (
        when(col(item).isNotNull(), "item")
        .when(col(store).isNotNull(), "store")
        .otherwise("chain")
    )
    return (
        monthly.filter(col(store).isNotNull())
        .groupingSets(
            [[item, store, month], [store, month], [month]], item, store, month
        )
        .agg(F.sum("units").alias("units"))
        .withColumns({"scope": scope, "node_id": coalesce(item, store, lit(CHAIN_ID))})
        .drop(item)
    )


def compare_store_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each store's monthly base forecast alongside ``bottom_up``, the sum of its item forecasts."""
    return (
        forecasts.filter(~_has_scope("chain"))
        .groupBy("store_id", "month_start", "horizon")
        .agg(
            count_if(_has_scope("item")).alias("n_items"),
            *(
                F.max(when(_has_scope("store"), col(name))).alias(name)
                for name in ("model", "yhat", "se")
            ),
            F.sum(when(_has_scope("item"), col("yhat"))).alias("bottom_up"),
        )
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Reconcile the ``yhat`` of all nodes into coherent forecasts by ordinary least squares.

    For a three-level hierarchy the projection has a closed form, so no summing matrix is built.
    Let ``excess`` be the reconciled chain forecast minus its base forecast. Every item of a store
    is then adjusted by ``(store forecast - bottom_up - excess) / (1 + n_items)``, and summing these
    adjustments gives one linear equation for ``excess``. ``forecasts`` is read several times.
    """
    yhat, n_items = col("yhat"), col("n_items")
    stores = compare_store_forecasts(forecasts)
    store_weight = n_items / (1 + n_items)
    discrepancy = yhat - col("bottom_up")
    store_terms = stores.select(
        "horizon",
        (col("bottom_up") + store_weight * discrepancy).alias("units"),
        store_weight.alias("pull"),
    )
    chain_terms = forecasts.filter(_has_scope("chain")).select(
        "horizon", -yhat, lit(1.0)
    )
    excess_by_horizon = (
        store_terms.union(chain_terms)
        .groupBy("horizon")
        .agg(F.sum("units") / F.sum("pull"))
    )
    excess_array = lit(
        [excess for _, excess in sorted(excess_by_horizon.collect())]
    ).cast("array<double>")
    excess = element_at(excess_array, col("horizon"))

    adjustment_entry = struct("horizon", (discrepancy - excess) / (1 + n_items))
    adjustments_by_store = stores.groupBy("store_id").agg(
        map_from_entries(collect_list(adjustment_entry)).alias("moves")
    )
    item_adjustment = col("moves")[col("horizon")]
    adjustment = (
        when(_has_scope("item"), item_adjustment)
        .when(_has_scope("store"), -item_adjustment - excess)
        .otherwise(excess)
    )
    return join_dimension(forecasts, adjustments_by_store, "store_id", "left").select(
        *NODE_KEYS,
        "month_start",
        yhat.alias("base_yhat"),
        (yhat + adjustment).alias("yhat"),
    )


def _has_scope(scope: str) -> Column:
    return col("scope") == scope
