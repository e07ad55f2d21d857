from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="keelson-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("keelson-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = os.path.join(scratch, "checkpoints")
        session.conf.set("spark.checkpoint.dir", ckpt)
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
