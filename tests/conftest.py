"""Shared fixtures for the Spark session and the test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cinetally.operators.skew import HOT_KEY_ROWS_SETTING
from cinetally.session import build_session, scoped_settings
from tests.support.data import write_data_folder
from tests.support.odd_data import build_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a time zone far from UTC, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "50",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest supplied data folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A supplied data folder that is large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A synthetic data folder of edge cases: nulls, duplicates, hot keys and malformed lines."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())
