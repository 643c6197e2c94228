"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("bugsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a scratch folder stands in for the shared checkpoint folder.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="bugsift-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{tables_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{tables_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{tables_root()}/odd"
