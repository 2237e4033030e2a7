"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))



@pytest.fixture(scope="session")
def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from strata.config import build_session

    session = build_session("local[4]", 8, app_name="strata-tests", extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="strata-shared-"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="strata-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch() -> Path:
    """A fresh folder for this test run's files."""
    return Path(tempfile.mkdtemp(prefix="strata-test-"))
