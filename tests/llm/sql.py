"""Helper for comparing a corpus job's output with its SQL definition."""

from __future__ import annotations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import assert_same_rows


def assert_matches_definition(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        actual = result_df.toArrow()
        expected = pa.table(connection.sql(query))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
