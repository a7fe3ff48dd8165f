"""Test recovery and idempotency: jobs interrupted between writes, or rerun, must match an uninterrupted run."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyarrow.dataset import dataset

from tests import odd_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    write_inputs,
    write_series,
)
from tillcast.definitions import sql_definition
from tillcast.plans import incremental, publishing
from tillcast.sources.schemas import SchemaMismatch
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import alerts, demand, ingestion
from tillcast.streaming.runner import Pace
from tillcast.timeline import Timeline

EARLIER = datetime(2021, 7, 1)
LATER = datetime(2022, 5, 1, 3, 0, 0, 125)


class Writes:
    """Record table writes and optionally inject a failure before a write."""

    def __init__(self, monkeypatch) -> None:
        self.paths: list[str] = []
        self._allowed = None
        original_write = Warehouse.write

        def patched_write(warehouse, name, *args):
            if self._allowed is not None and not next(self._allowed, False):
                raise RuntimeError("stopped by the test")
            original_write(warehouse, name, *args)
            self.paths.append(warehouse.path(name))

        monkeypatch.setattr(Warehouse, "write", patched_write)

    def stop_after(self, max_writes: int | None) -> None:
        self._allowed = None if max_writes is None else iter([True] * max_writes)

    def finish_in_attempts(self, job, writes_per_attempt: int):
        """Retry ``job`` until it succeeds, failing any attempt that exceeds ``writes_per_attempt`` writes."""
        for attempt in range(30):
            self.stop_after(writes_per_attempt)
            try:
                result = job()
            except Exception as error:
                assert "stopped by the test" in str(error)
            else:
                assert attempt > 0, "the job was never stopped"
                return result
        raise AssertionError("the job makes no progress")


@pytest.fixture
def writes(monkeypatch) -> Writes:
    return Writes(monkeypatch)


@pytest.fixture
def scattered_dir(tmp_path) -> str:
    """Write the edge-case tables, randomly splitting sales and deliveries across three files each."""
    input_dir = tmp_path / "in"
    for table, rows in odd_tables.TABLES.items():
        num_files = 3 if table in ("raw_sales", "sales_files") else 1
        shuffled = random.Random(2).sample(rows, len(rows))
        for index in range(num_files):
            append_rows(input_dir, table, shuffled[index::num_files])
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "working_tables"),
    [
        (incremental.monthly_demand_merge, 1),
        (incremental.resent_files_upsert, 2),
        (incremental.model_state_update, 1),
    ],
)
def test_incremental_job_resumes(spark, odd_dir, tmp_path, writes, job, working_tables):
    def run():
        return job(spark, odd_dir, output_dir=str(tmp_path))

    writes.finish_in_attempts(run, working_tables + 1)
    writes.stop_after(None)
    assert_matches_sql(run(), odd_dir, sql_definition(job.__name__))
    versions = [path for path in writes.paths if "/v0" in path]
    assert len(versions) == len(set(versions))


@pytest.mark.parametrize(
    ("job", "definition", "appended"),
    [
        (demand.stream_monthly_demand, "counted_monthly_demand", {}),
        (demand.stream_month_close, "month_close", {"restatements": "late_rows"}),
        (demand.stream_ses_level, "smoothed_level", {}),
        (alerts.stream_forecast_alerts, "forecast_alerts", {}),
        (ingestion.stream_quality_counts, "daily_quality", {}),
        (
            ingestion.stream_sales_files,
            "delivery_log",
            {"clean_sales": "n_clean", "quarantine": "n_malformed + n_invalid"},
        ),
    ],
)
def test_stream_resumes(
    spark, scattered_dir, tmp_path, writes, job, definition, appended
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def run():
        return job(
            spark,
            scattered_dir,
            pace=Pace(files_per_batch=1),
            output_dir=warehouse.root,
        )

    writes.finish_in_attempts(run, 1)
    writes.stop_after(0)
    result = run()
    assert_matches_sql(result, scattered_dir, sql_definition(definition))
    for table, count_expr in appended.items():
        assert (
            warehouse.read(table).count()
            == result.selectExpr(f"sum({count_expr})").first()[0]
            > 0
        )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            incremental.monthly_demand_merge,
            "raw_sales",
            ("2019-06-01", 25, "1", "8", LATER),
        ),
        (
            incremental.resent_files_upsert,
            "sales_files",
            (20, "a.csv", LATER, "2022-02-02,7,1,40"),
        ),
    ],
)
def test_rerun_ingests_new_rows(spark, scattered_dir, tmp_path, job, table, row):
    output = str(tmp_path / "out")
    job(spark, scattered_dir, output_dir=output)
    append_rows(tmp_path / "in", table, [row])
    result = job(spark, scattered_dir, output_dir=output)
    assert_matches_sql(result, scattered_dir, sql_definition(job.__name__))


@pytest.mark.parametrize(
    ("job", "table", "first", "later"),
    [
        (
            incremental.monthly_demand_merge,
            "raw_sales",
            [("2021-06-01", 1, "1", "5", LATER)],
            [("2021-06-02", 1, "1", "8", LATER), ("2021-05-02", 1, "1", "3", EARLIER)],
        ),
        (
            incremental.resent_files_upsert,
            "sales_files",
            [(1, "a.csv", LATER, "2022-02-02,1,1,10")],
            [
                (2, "b.csv", EARLIER, "2022-01-02,1,1,7"),
                (3, "a.csv", LATER, "2022-02-02,1,1,99"),
                (4, "a.csv", EARLIER, "2022-03-02,1,1,1"),
            ],
        ),
    ],
)
def test_rerun_ingests_rows_with_equal_or_earlier_timestamps(
    spark, tmp_path, writes, job, table, first, later
):
    data_dir = write_inputs(tmp_path / "in", menu_items=[(1, 1)], **{table: first})
    output = str(tmp_path / "out")
    job(spark, data_dir, output_dir=output)
    append_rows(tmp_path / "in", table, later)
    job(spark, data_dir, output_dir=output)
    writes.stop_after(0)
    assert_matches_sql(
        job(spark, data_dir, output_dir=output), data_dir, sql_definition(job.__name__)
    )


def test_merge_rejects_file_modified_after_ingestion(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    output = str(tmp_path / "out")
    assert incremental.monthly_demand_merge(
        spark, data_dir, output_dir=output
    ).isEmpty()
    next(tmp_path.glob("in/raw_sales.parquet/*")).write_bytes(b"other content")
    with pytest.raises(ValueError, match="has changed"):
        incremental.monthly_demand_merge(spark, data_dir, output_dir=output)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (demand.stream_monthly_demand, ["monthly_demand"]),
        (demand.stream_ses_level, ["monthly_units", "forecasts"]),
        (alerts.stream_forecast_alerts, ["loads", "alerts"]),
    ],
)
def test_single_item_batch_has_low_write_amplification(spark, tmp_path, job, tables):
    data_dir = write_series(
        tmp_path / "in", {item: [5] * 17 + [50] * 3 for item in range(200)}
    )
    job(spark, data_dir, output_dir=str(tmp_path / "out"))
    append_rows(tmp_path / "in", "raw_sales", [("2021-11-03", 7, "1", "8", LATER)])
    job(spark, data_dir, output_dir=str(tmp_path / "out"))
    for table in tables:
        n_stored, n_rewritten = (
            dataset(version).count_rows()
            for version in sorted(tmp_path.glob(f"out/{table}/v*"))
        )
        assert 0 < n_rewritten <= n_stored / 15

    # These items span nearly all partitions, but only their own rows should be written.
    append_rows(
        tmp_path / "in",
        "raw_sales",
        [("2021-12-03", item, "1", "8", LATER) for item in range(100)],
    )
    result = job(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert {
        dataset(max(tmp_path.glob(f"out/{table}/v*"))).count_rows() for table in tables
    } == {100}
    assert_same_rows(result, job(spark, data_dir).collect())


def test_late_arriving_file_updates_series_start(spark, scattered_dir, tmp_path):
    output = str(tmp_path / "out")
    demand.stream_ses_level(spark, scattered_dir, output_dir=output)
    append_rows(tmp_path / "in", "raw_sales", [("2015-06-01", 25, "1", "8", LATER)])
    result = demand.stream_ses_level(spark, scattered_dir, output_dir=output)
    assert result.filter("item_id = 25").first()["first_month"] == date(2015, 6, 1)
    assert_matches_sql(result, scattered_dir, sql_definition("smoothed_level"))


def test_stream_with_trigger_interval_ingests_new_files(spark, tmp_path, writes):
    sale = ("2021-06-01", 1, "1", "8", LATER)
    data_dir = write_inputs(tmp_path, raw_sales=[sale], menu_items=[(1, 1)])

    def await_writes(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            len(writes.paths) < count
            or spark.streams.active[0].status["isTriggerActive"]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.05)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            demand.stream_monthly_demand,
            spark,
            data_dir,
            pace=Pace(interval="1 second"),
        )
        try:
            await_writes(1)
            append_rows(tmp_path, "raw_sales", [sale])
            await_writes(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), [(2021, 6, 1, 1, 2, 16)])


def test_upsert_is_independent_of_batch_boundaries(spark, odd_dir):
    cutoffs = [datetime(2022, 2, 2), datetime(2022, 3, 3), datetime(2022, 4, 1)]
    result = incremental.resent_files_upsert(spark, odd_dir, cutoffs=cutoffs)
    assert_same_rows(result, run_sql(odd_dir, sql_definition("resent_files_upsert")))


def test_model_state_update_rejects_changed_training_cutoff(spark, odd_dir, tmp_path):
    short_timeline = Timeline.trained_through(date(2021, 9, 1), 1)
    incremental.model_state_update(
        spark, odd_dir, timeline=short_timeline, output_dir=str(tmp_path)
    )
    resumed = incremental.model_state_update(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(resumed, odd_dir, sql_definition("model_state_update"))
    with pytest.raises(ValueError, match="stored states"):
        incremental.model_state_update(
            spark, odd_dir, timeline=Timeline(horizon=2), output_dir=str(tmp_path)
        )


def test_plan_publishes_atomically_and_skips_completed_tables(
    spark, odd_dir, tmp_path, writes
):
    expected = publishing.baseline_plan(spark, odd_dir)
    output = str(tmp_path)

    def run():
        assert publishing.read_published_plan(spark, output).isEmpty()
        return publishing.baseline_plan(spark, odd_dir, output_dir=output)

    assert_same_rows(writes.finish_in_attempts(run, 1), expected)
    writes.stop_after(0)
    assert_same_rows(
        publishing.baseline_plan(spark, odd_dir, output_dir=output), expected
    )
    assert len(writes.paths) == len(set(writes.paths))


def test_plan_updates_when_input_or_horizon_changes(spark, scattered_dir, tmp_path):
    def count_months(**options) -> int:
        plan = publishing.baseline_plan(
            spark, scattered_dir, output_dir=str(tmp_path / "out"), **options
        )
        return plan.filter("item_id = 52").count()

    assert count_months() == 0
    append_rows(tmp_path / "in", "raw_sales", [("2021-06-01", 52, "1", "8", LATER)])
    assert (
        count_months(),
        count_months(timeline=Timeline(horizon=5)),
        count_months(),
    ) == (3, 5, 3)


def test_plan_validates_input_schemas(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    stores = spark.createDataFrame([("1",)], "store_id string")
    stores.write.parquet(f"{data_dir}/restaurants.parquet", mode="overwrite")
    expected_message = "store_id should be bigint but is string; store_name should be string but is missing"
    with pytest.raises(SchemaMismatch, match=expected_message):
        publishing.baseline_plan(spark, data_dir)
