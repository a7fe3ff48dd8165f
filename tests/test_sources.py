"""Tests that stored tables, CSV and JDBC preserve data and that writes are idempotent."""

from __future__ import annotations

import json
import os
import random
import uuid

import pytest
from pyspark.sql.functions import col, raise_error, when
from tests.support import assert_same_rows, to_tuples, write_inputs
from tillcast import session
from tillcast.sources import filesystem
from tillcast.sources.csv_folders import read_csv, write_csv
from tillcast.sources.inputs import Inputs
from tillcast.sources.schemas import RESTAURANTS
from tillcast.sources.upsert_table import UpsertTable, sum_by
from tillcast.sources.warehouse import Warehouse

TOTALS_SCHEMA = "year int, units bigint"
MULTILINE_CSV = 'store_id,store_name\n1,"Two\nLines"'


@pytest.fixture
def open_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    return lambda: UpsertTable(
        warehouse, "totals", TOTALS_SCHEMA, sum_by(["year"]), col("year")
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, settings, open_table, tmp_path, mode
):
    settings("spark.sql.sources.partitionOverwriteMode", mode)
    assert to_tuples(open_table().read()) == []
    open_table().merge(
        "a", spark.createDataFrame([(2020, 1), (2021, 2)], TOTALS_SCHEMA)
    )
    for _ in range(2):
        open_table().merge(
            "b", spark.createDataFrame([(2021, 5), (2022, 7)], TOTALS_SCHEMA)
        )
    table = open_table()
    assert_same_rows(table.read(), [(2020, 1), (2021, 7), (2022, 7)])
    assert table.applied_batches() == ["a", "b"]
    assert table.superseded_paths() == [f"{tmp_path}/totals/v00000001_a/part=2021"]


def test_failed_merge_leaves_table_unchanged(spark, open_table):
    updates_df = spark.createDataFrame([(2020, 1), (2021, 2)], TOTALS_SCHEMA)
    open_table().merge(1, updates_df)
    failing_df = updates_df.withColumn(
        "units", when(col("year") == 2020, 1).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        open_table().merge(2, failing_df)
    assert_same_rows(open_table().read(), updates_df)
    open_table().merge(2, updates_df)
    assert_same_rows(open_table().read(), [(2020, 2), (2021, 4)])


def test_open_table_lists_only_versions_after_latest_index(
    spark, open_table, tmp_path, monkeypatch
):
    (tmp_path / "totals/v00000002_given_up").mkdir(parents=True)
    for year in range(4):
        open_table().merge(year, spark.createDataFrame([(year, 1)], TOTALS_SCHEMA))
    list_names = filesystem.list_names
    listed_paths = []
    monkeypatch.setattr(
        filesystem,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    assert (
        open_table().applied_batches() == ["0", "1", "2", "3"]
        and len(listed_paths) == 1
    )
    filesystem.write_line(
        spark, str(next(tmp_path.glob("totals/v00000004_3/_*.json"))), '{"cut sho'
    )
    assert_same_rows(open_table().read(), [(year, 1) for year in range(4)])
    assert len(listed_paths) == 3


def test_appended_layers_are_merged_on_read_and_eventually_compacted(spark, tmp_path):
    def reopen_table() -> UpsertTable:
        warehouse = Warehouse(spark, str(tmp_path))
        return UpsertTable(
            warehouse,
            "totals",
            TOTALS_SCHEMA,
            sum_by(["year"]),
            col("year") % 2,
            layers=3,
        )

    batches = [
        [(2018, 1), (2020, 1)],
        [(2020, 2), (2021, 2), (2021, 2)],
        [],
        [(2020, 4)],
        [(2020, 8)],
        [(2021, 16)],
    ]
    expected, superseded_counts = {}, []
    for batch_id, updates in enumerate(batches):
        for _ in range(2):
            reopen_table().merge(
                batch_id, session.create_local_frame(spark, updates, TOTALS_SCHEMA)
            )
        for year, units in updates:
            expected[year] = expected.get(year, 0) + units
        assert_same_rows(reopen_table().read(), expected.items())
        superseded_counts.append(len(reopen_table().superseded_paths()))
    assert superseded_counts == [0, 0, 0, 0, 3, 3]

    # Truncate every index file to simulate writers that crashed mid-write.
    for index_path in tmp_path.glob("totals/v*/_*.json"):
        filesystem.write_line(spark, str(index_path), "{")
    assert_same_rows(reopen_table().read(), expected.items())
    assert_same_rows(
        reopen_table().read_touched(
            session.create_local_frame(spark, [(2020, 0)], TOTALS_SCHEMA), ["year"]
        ),
        [(2020, 15)],
    )


def test_fingerprint_tracks_file_mtime_not_directory_mtime(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path))
    before = inputs.fingerprint("raw_sales", "menu_items")
    os.utime(tmp_path / "raw_sales.parquet", (1, 1))
    assert inputs.fingerprint("raw_sales", "menu_items") == before
    os.utime(next(tmp_path.glob("raw_sales.parquet/*")), (1, 1))
    assert inputs.fingerprint("raw_sales", "menu_items") != before


def test_merge_rejects_path_traversal_in_batch_name(spark, open_table):
    with pytest.raises(ValueError, match="batch name"):
        open_table().merge("../elsewhere", spark.createDataFrame([], TOTALS_SCHEMA))


def test_cluster_requires_shared_folder_setting(spark, settings, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "tillcast.test.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_folder(spark)
    settings("tillcast.test.folder", "hdfs:///shared/")
    assert session.new_work_folder(spark, "job").startswith(
        "hdfs:///shared/tillcast/job-"
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic strings that exercise CSV edge cases.
    rng, tokens = random.Random(3), [
        *" ,\"\\\n\r\t#'é😀\ufeff\0a",
        "\r\n",
        "\\N",
        "null",
        '""',
    ]
    texts = [None, "", "a,b", *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)]
    rows = [(None, None), ("a", "b"), *zip(texts, reversed(texts))]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema, "\n", has_line_breaks=True),
        rows,
    )


@pytest.mark.parametrize(
    "text",
    ["store_id,store_name\none,First", "store_name,store_id\n1,2", MULTILINE_CSV],
)
def test_read_csv_fails_on_invalid_value_header_or_line_break(spark, tmp_path, text):
    (tmp_path / "stores.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "stores.csv"), RESTAURANTS).collect()
