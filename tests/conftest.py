"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 (and odd).
"""

from __future__ import annotations

import os
import sys
import time

import pytest

from millrace.session import build_session

sys.path.insert(0, os.path.dirname(__file__))
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(work), "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
