"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from airledger.settings import ExportSettings
from airledger.sources.tables import ParquetFolderSource
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session that retries failed tasks once and uses a DST time zone, which must not affect results."""
    options = {
        # Tests run thousands of plans once each, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=options).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_options(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_values = {}

    def set_options(options):
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def recorded():
    """Return the folder containing the sample recordings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of small edge-case tables with ties, boundary values and malformed data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a folder in which every table exists but has no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a ``ParquetFolderSource`` from lists of rows."""
    return lambda **tables: ParquetFolderSource(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def export(tmp_path):
    """Return default export settings that write to the test's temporary folder."""
    return ExportSettings(str(tmp_path / "export"))
