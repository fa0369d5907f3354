"""Shared fixtures: a local session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from evpulse.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", app_name="evpulse-tests", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="evpulse-checkpoints-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
