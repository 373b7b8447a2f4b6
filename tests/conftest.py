"""Shared fixtures: one local Spark session for the whole run and the test
table folders, taken from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
os.environ["TZ"] = "UTC"
time.tzset()
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from finlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="finlake-tests-")
    session = build_session("local[4]", "finlake-tests", shuffle_partitions=8, extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    # Use the shared folder the environment names; only where none is named,
    # register a folder of this test run.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
