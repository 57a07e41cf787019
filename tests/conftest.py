"""Shared fixtures: one local SparkSession and the landed test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from arbiscope.session import build_session


def data_root(scale: str = "sf0.001") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="arbiscope-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Only a session without a configured checkpoint folder gets a scratch one.
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="arbiscope-tests-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")
