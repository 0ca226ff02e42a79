"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from biblioflow.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the upload tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # Plans of the whole-catalog graph conversions are large; the default
    # 1 GiB driver heap leaves little room to serialise their tasks.
    session = build_session("local[4]", shuffle_partitions=4, spark_driver_memory="4g")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="biblioflow-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A fresh scratch folder for tests that write files."""
    return tempfile.mkdtemp(prefix="biblioflow-scratch-")
