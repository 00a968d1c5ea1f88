"""Shared fixtures: one local session and fresh folders."""

from __future__ import annotations

import tempfile

import pytest

from callsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, extra={
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callsight-test-"))
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="callsight-run-")
