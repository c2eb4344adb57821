"""Shared fixtures: one local Spark session (UTC, AQE on) and the test-data folders."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from orderwright.session import build_local_session

# Collected timestamps are rendered in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session("orderwright-tests", cores="4")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
