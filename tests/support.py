"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.schemas import INPUT_SCHEMAS
from tillcast.timeline import DEFAULT_TIMELINE, add_months

LOADED_AT = datetime(2022, 1, 5, 2, 30)


def append_rows(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables and return their directory. Omitted tables are empty; short rows are null-padded."""
    for table in INPUT_SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def build_raw_sales(series: Mapping[int, Sequence[float | None]]) -> list[tuple]:
    """Build raw sales rows from monthly series ending in the timeline's last month; ``None`` skips a month."""
    rows = []
    for item_id, values in series.items():
        for months_ago, units in enumerate(reversed(values)):
            sale_date = add_months(DEFAULT_TIMELINE.last_month, -months_ago).replace(
                day=15
            )
            if units is not None:
                loaded_at = datetime.combine(sale_date + timedelta(days=1), time(2))
                rows.append(
                    (sale_date.isoformat(), item_id, "2.50", str(int(units)), loaded_at)
                )
    return rows


def write_series(data_dir: Path, series: Mapping[int, Sequence[float | None]]) -> str:
    """Write input tables that produce exactly the given series, with every item in store 1."""
    menu = [(item_id, 1, f"Dish {item_id}") for item_id in series]
    return write_inputs(
        data_dir,
        raw_sales=build_raw_sales(series),
        menu_items=menu,
        restaurants=[(1, "One")],
    )


def create_packed_series(
    spark: SparkSession, series: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Create a DataFrame of packed series (one array per item) starting in January 2015."""
    rows = [
        (item_id, date(2015, 1, 1), len(ys), [float(y) for y in ys])
        for item_id, ys in series.items()
    ]
    df = spark.createDataFrame(
        rows, "item_id bigint, first_month date, n int, ys array<double>"
    )
    return df.repartition(2, "item_id")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(query))


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "the key is not unique"
    return rows_by_key


def get_series_months(values: Sequence) -> list[date]:
    """Return the month of each value in a series ending in the timeline's last month."""
    return [
        add_months(DEFAULT_TIMELINE.last_month, offset)
        for offset in range(1 - len(values), 1)
    ]


def group_forecasts_by_item(
    df: DataFrame, first_month: date = date(2021, 10, 1)
) -> dict:
    """Map each item to its first forecast row and each column's values across the three horizons."""
    rows = index_by_key(df, "item_id", "horizon")
    forecasts = {}
    for item in {item for item, _ in rows}:
        item_rows = [rows[item, horizon] for horizon in (1, 2, 3)]
        values_by_column = {
            name: [row[name] for row in item_rows] for name in item_rows[0].asDict()
        }
        assert values_by_column["month_start"] == [
            add_months(first_month, offset) for offset in range(3)
        ]
        forecasts[item] = item_rows[0].asDict(), values_by_column
    assert len(rows) == 3 * len(forecasts)
    return forecasts


def close(expected):
    """Wrap ``expected`` for ``==`` comparison within floating-point tolerance."""
    return pytest.approx(expected, rel=1e-7, abs=1e-6)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows in any order, comparing doubles with a tolerance."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [... if isinstance(value, float | list) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-6)
    return got == wanted
