"""Shared fixtures: a local UTC Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from marketlens.session import build_session

    session = build_session("marketlens-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4",
                                  "spark.checkpoint.dir": tempfile.mkdtemp(prefix="marketlens-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
