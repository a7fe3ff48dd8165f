"""Tests that the CLI exposes every job and forwards its options."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, to_tuples
from tillcast import cli
from tillcast.plans.stages import Stages


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
    assert {"monthly_demand", "baseline_plan", "stream_month_close"} <= cli.JOBS.keys()


def test_options_are_forwarded_to_job(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "train_test_split",
            odd_dir,
            "--train-end",
            "2020-12",
            "--horizon",
            "2",
            "--save-to",
            result_path,
        ]
    )
    held_out = (
        spark.read.parquet(result_path)
        .filter("split = 'test'")
        .select("month_start")
        .distinct()
    )
    assert sorted(held_out.collect()) == [(date(2021, 1, 1),), (date(2021, 2, 1),)]


def test_prints_result_and_writes_tables_to_output_dir(
    spark, odd_dir, tmp_path, capsys
):
    cli.main(
        [
            "monthly_demand_merge",
            odd_dir,
            "--cutoffs",
            "2021-01-01",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "first_load" in capsys.readouterr().out
    assert len(list(tmp_path.glob("monthly_demand/v*"))) == 2


def test_import_csv_converts_pos_exports_to_input_tables(spark, tmp_path):
    files = {
        "raw_sales": "date,item_id,price,item_count\r\n2021-05-01,1,6.7,2.0\r\n2021-05-09,1,6.7,3.0",
        "menu_items": "id,store_id,name,kcal,cost\r\n1,4,Al's Pie,554,6.7\r\n2,,,,12",
        "restaurants": "id,name\n4,Al's\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    output_dir = str(tmp_path / "tables")
    cli.main(
        [
            "import_csv",
            *(str(tmp_path / name) for name in files),
            "--output-dir",
            output_dir,
        ]
    )
    stages = Stages(spark, output_dir)
    expected_menu = [
        (1, 4, "Al's Pie", 554, Decimal("6.70")),
        (2, None, None, None, Decimal("12.00")),
    ]
    assert_same_rows(stages.items(), expected_menu)
    assert to_tuples(stages.demand_table()) == [(2021, 5, 1, 4, 5)]
    assert stages.raw().filter("loaded_at IS NULL").isEmpty()


def test_import_csv_splits_large_sales_file_into_partitions(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "64k")
    sales = "".join(f"\r\n2021-05-01,{item_id},6.7,2" for item_id in range(20_000))
    files = [
        f"date,item_id,price,item_count{sales}",
        'id,store_id,name,kcal,cost\n1,4,"Two\nLines",,',
        "id,name",
    ]
    for index, text in enumerate(files):
        (tmp_path / str(index)).write_bytes(text.encode())
    output_dir = str(tmp_path / "tables")
    cli.main(
        [
            "import_csv",
            *(str(tmp_path / str(index)) for index in range(3)),
            "--output-dir",
            output_dir,
        ]
    )
    stages = Stages(spark, output_dir)
    assert len(stages.raw().inputFiles()) >= 7
    assert_same_rows(stages.raw().select("item_id"), spark.range(20_000))
    assert stages.items().first()["item_name"] == "Two\nLines"
