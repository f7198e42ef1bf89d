"""Shared fixtures: a local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "riskloom-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="riskloom-test-")
