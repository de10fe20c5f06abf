"""Shared fixtures: one local Spark session and the folder of landing-table scales.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from quay.session import build_session


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="quay-test-state-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="quay-tests",
                            extra={"spark.checkpoint.dir": state, "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")
