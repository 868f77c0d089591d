"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tablewright import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tablewright-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tw-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with NULLs, repeated rows and repeated keys; falls back to the smallest scale."""
    odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tw-case-")
