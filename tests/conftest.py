"""Shared fixtures: one local Spark session, and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from haulstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run locally with a fresh private checkpoint folder.
    folder = tempfile.mkdtemp(prefix="haulstar-test-checkpoints-")
    session = build_session(app_name="haulstar-tests", master="local[8]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": folder})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
