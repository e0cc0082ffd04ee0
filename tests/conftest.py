"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from vetlake.session import build_session


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="vetlake-test-")
    session = build_session(
        master="local[4]",
        app="vetlake-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": checkpoint,
              "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()
