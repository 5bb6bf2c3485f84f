"""Shared fixtures: one local Spark session, the test-table folders, and a
DuckDB connection over the same tables for reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from podiumcast.session import local_session
from row_checks import duck_for


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="podiumcast-tests-")
    session = local_session(
        app_name="podiumcast-tests",
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duck_for(sf001)
    yield con
    con.close()
