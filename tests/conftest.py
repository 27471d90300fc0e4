"""Shared fixtures for Spark sessions, datasets and empty tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from meterhouse.operators.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from meterhouse.session import get_session
from meterhouse.sources.locations import Location
from meterhouse.sources.tables import VersionedTable
from meterhouse.sources.warehouse import Warehouse
from tests.builders import trips
from tests.odd_dataset import write_empty_dataset, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Create a session with low broadcast and group size limits, so small inputs exercise the large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MAX_GROUP_ROWS.setting, 4)
    session.conf.set(MAX_BROADCAST_ROWS.setting, 1)
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the realistic sample, edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample dataset sf0.01",
            pytrace=False,
        )
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_edge_case_dataset(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, datasets) -> str:
    """Parametrize a test over each dataset directory."""
    return datasets[request.param]


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return an empty location whose name contains characters that need URI escaping."""
    return Location(spark, str(tmp_path / "a b+c%20"))


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse")


@pytest.fixture
def table(warehouse) -> VersionedTable:
    return warehouse.table("tests.trips")
