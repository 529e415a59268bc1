"""Shared fixtures: a session-scoped local SparkSession, the sample data directory and temporary tables."""

import os
from pathlib import Path

import pytest

from siloscope.session import build_session
from siloscope.sources.store import TableStore
from tests.support import LOCAL_SETTINGS, FixtureTables


@pytest.fixture(scope="session")
def spark():
    session = build_session("siloscope-tests", "local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def tables(spark, tmp_path):
    """Return empty input tables for a test to populate with ``tables.put``."""
    return FixtureTables.empty(spark, tmp_path / "tables")
