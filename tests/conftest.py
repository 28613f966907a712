"""Shared fixtures: one local Spark session and the folders of stored tables."""

from __future__ import annotations

import os

import pytest

from moodflow.session import local_session


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="moodflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return tables_dir("sf0.01")
