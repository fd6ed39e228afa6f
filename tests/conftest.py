"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from candlemill.session import build_local_session, temporarily
from candlemill.sources.tables import TableReader
from tests.awkward_tables import generate_edge_case_tables
from tests.building import CLUSTER_LIKE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone far from UTC, so accidental time zone conversions show up as wrong dates.

    Failed tasks are retried, as on a cluster.
    """
    settings = {
        "spark.master": "local[8, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Plan the test's queries as they would be planned for large data."""
    with temporarily(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the folder containing the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the small edge-case tables and return their folder."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def bare_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of tables that are empty except for the source registry, configs and list headers."""
    tables = generate_edge_case_tables(seed=7)
    metadata_tables = {
        name: tables[name] for name in ("source_registry", "config_files", "list_files")
    }
    return write_tables(tmp_path_factory.mktemp("bare"), metadata_tables)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_folder: str) -> TableReader:
    """Return a reader for the edge-case tables."""
    return TableReader(spark, awkward_folder)
