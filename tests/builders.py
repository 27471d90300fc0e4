"""Builders for small test inputs, and helpers for inspecting output files. All trips are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.sources.datasets import (
    DELIVERY,
    DROPOFF,
    PICKUP,
    RAW_TRIP_SCHEMA,
    TRIP_CHANGE_SCHEMA,
)
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.locations import Location
from meterhouse.sources.segments import list_segment_files
from meterhouse.sources.tables import VersionedTable


class Crash(Exception):
    """A simulated job failure."""


def crash(*_arguments, **_keywords) -> None:
    """Raise ``Crash``. Patch this over a step to inject a failure there."""
    raise Crash


def make_trip(pickup: str = "2025-01-15 10:00", **overrides) -> dict:
    """Build a valid ten-minute trip delivered in its pickup month, then apply ``overrides``."""
    start = datetime.fromisoformat(pickup)
    time_fields = {
        DELIVERY: pickup[:7],
        PICKUP: start,
        DROPOFF: start + timedelta(minutes=10),
    }
    return (
        time_fields
        | {
            "medallion_id": 1,
            "trip_distance": 2.0,
            "fare_amount": 10.0,
            "tip_amount": 2.0,
        }
        | overrides
    )


def make_trip_change(
    change_id: int, day: int, change_type: str, trip_fields: dict
) -> dict:
    """Build a trip change record dated the given day of May 2025."""
    return {
        "change_id": change_id,
        "changed_at": datetime(2025, 5, day),
        "change_type": change_type,
        **trip_fields,
    }


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a single-partition DataFrame of raw trips. Omitted columns are null."""
    return _make_dataframe(spark, rows, RAW_TRIP_SCHEMA)


def make_change_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of change feed records."""
    return _make_dataframe(spark, rows, TRIP_CHANGE_SCHEMA)


def make_single_zone_lookup(spark: SparkSession) -> DataFrame:
    """Build a zone lookup containing only location ID 1."""
    return spark.sql(
        "SELECT 1L AS location_id, 'North' AS borough, 'Harbour' AS zone_name, 'Yellow' AS service_zone"
    )


def values(df: DataFrame, column: str = "fare_amount") -> list:
    """Collect one column as a sorted list."""
    return sorted(df.select(column).toArrow()[0].to_pylist())


def local_path(location: Location | str) -> Path:
    """Convert a local file system location to a ``Path``."""
    return Path(str(location).removeprefix("file:"))


def live_files(table: VersionedTable) -> set[Path]:
    """Return the data files of the table's current version."""
    files_df = list_segment_files(table.spark, table.snapshot().segments)
    return set(map(local_path, values(files_df, "object_path")))


def list_parquet_files(location: Location) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(local_path(location).rglob("*.parquet"))


def _make_dataframe(spark: SparkSession, rows: tuple[dict, ...], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    ).coalesce(1)
