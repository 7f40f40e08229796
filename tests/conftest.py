"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from mercurate.session import build_session


def data_dir(scale: str) -> str:
    """Folder of sample tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "mercurate-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="mercurate-wh-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return odd_dir()
