"""Data profiling for any table: schema, distributions and distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    grouping,
    inline,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tillcast.operators.ranking import rank_rows
from tillcast.session import create_local_frame


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type and minimum as an example value, with the table's row count."""
    profiles = [
        struct(
            lit(ordinal).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            F.min(name).cast("string").alias("example"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus character counts for string columns."""
    columns = df.columns
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    # In the grouping set of one column, all other columns are null.
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        coalesce(*(when(grouping(name) == 0, name) for name in columns)).alias(
            "_column"
        ),
        count("*").alias("_rows"),
    )

    def build_stats_struct(name: str) -> Column:
        n_rows = when(col("_column") == name, col("_rows"))
        n_chars = (
            zeroifnull(F.sum(n_rows * length(name)))
            if name in string_columns
            else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(n_rows)).alias("n_rows"),
            zeroifnull(F.sum(when(col(name).isNull(), n_rows))).alias("n_null"),
            count(name).alias("n_distinct"),
            n_chars.cast("long").alias("n_chars"),
        )

    return value_counts.agg(
        array(*map(build_stats_struct, columns)).alias("census")
    ).select(inline("census"))


def summarize_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the min, max, exact interpolated quartiles, mean and null count of each numeric column.

    Spark's ``percentile`` collects all distinct values of a column in one task. To avoid that, this
    computes cumulative value counts across range partitions and looks up the quartiles by position.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    value, frequency = col("value"), col("copies")
    value_counts = (
        df.select(*(col(name).cast("double") for name in numeric_columns))
        .unpivot([], numeric_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count(value).alias("copies"), count_if(value.isNull()).alias("missing"))
    )
    ranked = rank_rows(value_counts, ["column_name", "value"], weight="copies")
    column_extents = ranked.groupBy("column_name").agg(
        F.min("weight_before").alias("start"), F.sum(frequency).alias("size")
    )

    def compute_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        preceding_count = col("weight_before") - col("start")
        lower, upper = (
            F.max(when(preceding_count <= round_fn(position), value))
            for round_fn in (floor, ceil)
        )
        return lower + F.max(position - floor(position)) * (upper - lower)

    # Placeholder rows ensure every column appears in the summary even when the table is empty.
    placeholders = create_local_frame(
        df.sparkSession,
        [(name, 0) for name in numeric_columns],
        "column_name string, missing bigint",
    )
    return (
        ranked.join(broadcast(column_extents), "column_name")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.min(value).alias("min_value"),
            compute_quantile(0.25).alias("q1"),
            compute_quantile(0.5).alias("median"),
            try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean"),
            compute_quantile(0.75).alias("q3"),
            F.max(value).alias("max_value"),
            F.sum("missing").alias("n_missing"),
        )
    )


def get_smallest_distinct(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` smallest distinct values of a column, numbered from 1; null sorts last."""
    smallest = df.select(column).distinct().orderBy(asc_nulls_last(column)).limit(limit)
    sort_key = struct(col(column).isNull(), column)
    return (
        smallest.agg(sort_array(collect_list(sort_key)).alias("entries"))
        .select(posexplode(col("entries")[column]).alias("position", column))
        .select((col("position") + 1).alias("row_no"), column)
    )
