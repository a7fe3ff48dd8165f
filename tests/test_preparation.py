"""Test the preparation jobs on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    write_inputs,
    write_series,
)
from tillcast.definitions import sql_definition
from tillcast.operators.quality import count_duplicates_by_month
from tillcast.plans import exploration, preparation, quality
from tillcast.plans.stages import Stages
from tillcast.sources.warehouse import Warehouse

# Synthetic data: a duplicate row, a fractional quantity, and one row for each rejection reason.
SALES = [
    ("2020-11-05", 1, "6.235", "2.0"),
    ("2020-11-05", 1, "6.235", "2.0"),
    ("2020-11-30", 1, "6.2", "2.5"),
    ("2021-01-01", 1, None, "4"),
    ("2021-01-15", 2, "3", "0"),
    (None, 1, "1.00", "1"),
    ("2021-02-30", 1, "1.00", "1"),
    ("2021-01-10", None, "1.00", "1"),
    ("2021-01-10", 99, "1.00", "5"),
    ("2021-01-10", 2, "1.00", None),
    ("2021-01-10", 2, "1.00", "-1"),
]


def write_sales_inputs(base_dir, sales) -> str:
    raw_sales = [(*sale, LOADED_AT) for sale in sales]
    return write_inputs(
        base_dir / "in", raw_sales=raw_sales, menu_items=[(1, 10), (2, 20), (3, 10)]
    )


def test_preparation_writes_tables_and_overwrites_on_rerun(spark, tmp_path):
    data_dir = write_sales_inputs(tmp_path, SALES)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for _ in range(2):
        demand = preparation.monthly_demand(spark, data_dir, output_dir=warehouse.root)
    assert_same_rows(
        demand, [(2020, 11, 1, 10, 7), (2021, 1, 1, 10, 4), (2021, 1, 2, 20, 0)]
    )
    expected_report = (11, 3, 0, 2, date(2020, 11, 5), date(2021, 1, 15), 2, 2, 6, 5)
    assert to_tuples(warehouse.read("quality_report")) == [expected_report]
    assert to_tuples(quality.sales_quality_report(spark, data_dir)) == [expected_report]
    assert warehouse.read("clean_sales").count() == 6
    assert_same_rows(warehouse.read("months_observed"), [(1, 2), (2, 1)])


def test_reports_accept_prepared_demand_as_input(spark, odd_dir, tmp_path):
    preparation.monthly_demand(spark, odd_dir, output_dir=str(tmp_path))
    for job in (exploration.select_series, exploration.regular_series):
        assert_matches_sql(
            job(spark, str(tmp_path)), odd_dir, sql_definition(job.__name__)
        )


def test_other_jobs_cannot_overwrite_prepared_tables(spark, tmp_path):
    prepared_dir = str(tmp_path / "prepared")
    demand = preparation.monthly_demand(
        spark, write_sales_inputs(tmp_path, SALES), output_dir=prepared_dir
    )
    with pytest.raises(ValueError, match="holds the tables of preparation"):
        exploration.demand_decomposition(spark, prepared_dir, output_dir=prepared_dir)
    assert demand.count() == 3


@pytest.mark.parametrize(
    "other_items", [0, 2000], ids=["best sellers", "ordinary items"]
)
def test_duplicates_must_match_on_all_typed_columns(spark, tmp_path, other_items):
    # Synthetic data: three null-price rows that are duplicates after casting, and rows that differ in one column.
    duplicates = [
        ("2021-03-01", 3, None, "3"),
        (" 2021-03-01", 3, "free", "3.0"),
        ("2021-03-01", 3, "", "2.5"),
    ]
    near_duplicates = [
        ("2021-03-02", 3, None, "3"),
        ("2021-03-01", 3, "0", "3"),
        ("2021-03-01", 3, None, "4"),
    ]
    other_sales = [("2021-03-01", 100 + item, None, "3") for item in range(other_items)]
    sales = [
        (*sale, LOADED_AT)
        for sale in (*SALES, *SALES[4:], *duplicates, *near_duplicates, *other_sales)
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_sales=[*sales, (*duplicates[0], LOADED_AT + timedelta(microseconds=1))],
    )
    expected = [
        (1, date(2020, 11, 1), 3, 7, 1, 2),
        (2, date(2021, 1, 1), 2, 0, 1, 0),
        (3, date(2021, 3, 1), 7, 22, 2, 6),
        (99, date(2021, 1, 1), 2, 10, 1, 5),
    ]
    assert_same_rows(quality.repeated_sales(spark, data_dir), expected)
    assert_same_rows(
        count_duplicates_by_month(Stages(spark, data_dir).clean()), expected
    )


def test_series_starts_at_first_observed_month_and_zero_fills_gaps(spark, tmp_path):
    months = exploration.regular_series(
        spark, write_sales_inputs(tmp_path, SALES)
    ).filter("item_id = 1 AND t <= 3")
    assert_same_rows(
        months.select("month_start", "y", "is_filled"),
        [
            (date(2020, 11, 1), 7.0, False),
            (date(2020, 12, 1), 0.0, True),
            (date(2021, 1, 1), 4.0, False),
        ],
    )


def test_complete_only_excludes_series_with_gaps(spark, tmp_path):
    data_dir = write_series(tmp_path, {1: [3, None, 2], 2: [0, 5], 3: [4, None]})
    months = exploration.regular_series(spark, data_dir, complete_only=True)
    assert_same_rows(months.select("item_id", "t", "y"), [(2, 1, 0.0), (2, 2, 5.0)])


def test_strict_casting_reports_unparseable_value(spark, tmp_path):
    parseable_dir = write_sales_inputs(tmp_path / "a", SALES[:6])
    assert (
        len(preparation.typed_sales(spark, parseable_dir, strict=True).collect()) == 6
    )
    with pytest.raises(Exception, match="Unreadable sale_date: '2021-02-30'"):
        preparation.typed_sales(
            spark, write_sales_inputs(tmp_path / "b", SALES), strict=True
        ).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int32_overflow_fails_monthly_demand_but_not_regular_series(
    spark, settings, tmp_path, ansi
):
    settings("spark.sql.ansi.enabled", ansi)
    data_dir = write_sales_inputs(
        tmp_path, [("2021-12-01", 1, "1", str(2**31 - 1))] * 2
    )
    with pytest.raises(Exception, match="exceeds 32 bits"):
        preparation.monthly_demand(spark, data_dir)
    assert exploration.regular_series(spark, data_dir).first()["y"] == 2**32 - 2


def test_exported_files_are_globally_sorted(spark, settings, sample_dir, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = preparation.order_series(
        spark, sample_dir, output_dir=str(tmp_path)
    ).count()
    files = sorted(tmp_path.glob("ordered_demand/*.parquet"))
    rows = [row for file in files for row in to_tuples(pq.read_table(file))]
    assert len(files) > 1
    assert [row[0] for row in rows] == list(range(1, row_count + 1))
    assert rows == sorted(rows, key=lambda row: (row[3], row[1], row[2]))
