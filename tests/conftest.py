"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """The small copy with nulls, repeats and repeated keys, next to the scale folders."""
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    from marketspark.session import build_session

    work = tempfile.mkdtemp(prefix="marketspark-tests-")
    session = build_session(
        "local[4]",
        app_name="marketspark-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": f"{work}/warehouse",
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture()
def lake_root(tmp_path) -> str:
    return str(tmp_path / "lake")
