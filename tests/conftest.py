"""Shared fixtures: a local Spark session with its own scratch warehouse."""

from __future__ import annotations

import os
import tempfile

import pytest

from sublife.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="sublife-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(
        "local[4]", "sublife-tests", shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    yield s
    s.stop()


