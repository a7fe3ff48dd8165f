from __future__ import annotations

import os

import numpy as np
import pytest

from tests import odd_tables
from tests.support import to_tuples, run_sql, write_inputs
from tillcast.definitions import with_definitions
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    previous_values = []

    def set_conf(key: str, value: object) -> None:
        previous_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(previous_values):
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(samples) -> str:
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def series(data_dir) -> dict[int, np.ndarray]:
    """Return the full time series for each item, computed without Spark."""
    query = "-- uses: regular_series\nSELECT item_id, list(y ORDER BY t) FROM regular_series GROUP BY 1"
    return {
        item_id: np.array(ys)
        for item_id, ys in to_tuples(run_sql(data_dir, with_definitions(query)))
    }


@pytest.fixture(scope="session")
def training(series) -> dict[int, np.ndarray]:
    return {item_id: ys[:-3] for item_id, ys in series.items() if len(ys) > 3}


@pytest.fixture(scope="session")
def stores(data_dir) -> dict[int, int | None]:
    """Map each menu item ID to its store ID."""
    return dict(
        to_tuples(run_sql(data_dir, "SELECT item_id, store_id FROM menu_items"))
    )
