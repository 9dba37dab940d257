"""Shared fixtures: a local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("wavefold-tests")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("wavefold.mart.root", os.path.join(scratch, "marts"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def oracle_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-case-", dir="/tmp")
