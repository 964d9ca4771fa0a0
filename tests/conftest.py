"""Shared fixtures: one local Spark session for the whole run and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from atopica.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", partitions=4, app="atopica-tests", driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("atopica.storage.dir", str(tmp_path_factory.mktemp("storage")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")
