"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable; tests that read it are skipped when it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from caseload.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A fresh folder per run: no test passes on the stored tables of an earlier one.
    folder = tempfile.mkdtemp(prefix="caseload-tests-")
    session = build_session("local[4]", shuffle_partitions=8, spark_checkpoint_dir=folder)
    session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    """A fresh folder per test (never reused, never cleared)."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
