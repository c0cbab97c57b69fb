"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from mercato.session import build_session


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local folder stands in for the shared
    # checkpoint folder when the session has none configured.
    extra = {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"}
    session = build_session("local[8]", "mercato-tests", **extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercato-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")
