import os
import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tellerlens.sources.warehouse import Warehouse
from tests import banks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark returns timestamps in the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "namespace")
    )


@pytest.fixture(scope="session")
def sample_bank():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_bank(tmp_path_factory):
    return banks.write(tmp_path_factory.mktemp("messy"), banks.messy())


@pytest.fixture(scope="session")
def small_bank(tmp_path_factory):
    return banks.write(tmp_path_factory.mktemp("small"), banks.SMALL_BANK)


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory):
    return banks.write(tmp_path_factory.mktemp("empty"), {})
