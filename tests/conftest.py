"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os

import pytest

from viewtally.session import build_session


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "viewtally-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
              "spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_root(), "odd")
