"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app_name="tillroll-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
