"""Current item prices and price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    nullif,
    pmod,
    regr_sxx,
    regr_sxy,
    regr_syy,
    unix_date,
    when,
)

from tillcast.functions.reuse import evaluate_once
from tillcast.functions.statistics import VARIATION_TOLERANCE
from tillcast.operators.demand import monthly_units

# Exclusive upper bound of a decimal(10,2) price, in cents.
_CENTS_LIMIT = 10**10


def dated_price() -> Column:
    """Encode a sale's date and positive price as one integer that sorts by date, then by price.

    Its maximum gives the current price. A maximum over a struct would do the same, but forces a
    sort aggregate over all sales instead of a hash aggregate.
    """
    cents = nullif(greatest((col("price") * 100).cast("long"), lit(0)), lit(0))
    return unix_date("sale_date") * lit(_CENTS_LIMIT) + cents


def extract_price(encoded: Column) -> Column:
    """Decode the price from a :func:`dated_price` value."""
    return pmod(encoded, lit(_CENTS_LIMIT)) / 100


def estimate_elasticities(
    clean_sales: DataFrame, items: DataFrame, min_months: int = 6
) -> DataFrame:
    """Estimate each item's price elasticity by regressing log monthly units on the log mean price paid."""
    paid_sales = clean_sales.withColumn("price", evaluate_once("price")).filter(
        "price > 0 AND item_count > 0"
    )
    revenue = F.sum(col("price").cast("double") * col("item_count")).alias("revenue")
    log_units = log("units")
    log_price = log(col("revenue") / col("units"))
    moments = (
        monthly_units(paid_sales, items, [revenue])
        .groupBy("item_id")
        .agg(
            count("*").cast("int").alias("n_months"),
            avg(log_price).alias("mean_price"),
            avg(log_units).alias("mean_units"),
            regr_sxx(log_units, log_price).alias("sxx"),
            regr_syy(log_units, log_price).alias("syy"),
            regr_sxy(log_units, log_price).alias("sxy"),
        )
    )
    sxx, syy = (
        when(col(name) >= VARIATION_TOLERANCE, col(name)) for name in ("sxx", "syy")
    )
    slope = col("sxy") / sxx
    return moments.filter(col("n_months") >= min_months).select(
        "item_id",
        "n_months",
        slope.alias("elasticity"),
        (col("mean_units") - slope * col("mean_price")).alias("intercept"),
        (slope * col("sxy") / syy).alias("r2"),
    )
