"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from focuslens.session import build_session


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "focuslens-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tables():
    return data_dir()
