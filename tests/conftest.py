"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from paymatch.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("paymatch-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rdd")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder name below the shared folder for one test."""
    from paymatch.session import shared_dir
    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"


@pytest.fixture()
def local_scratch() -> str:
    """A fresh local folder for files the test writes itself."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
