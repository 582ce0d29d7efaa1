"""Shared fixtures: a local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is read from the
TEST_DATA_DIR environment variable.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("orderflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-test-ckpt-"))
    yield s
    s.stop()
