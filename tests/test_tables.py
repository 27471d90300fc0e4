"""Tests for versioned tables: atomic commits, time travel, and schema and layout changes."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.catalog.stored import build_commit_log
from meterhouse.lifecycle.compaction import rewrite_all
from meterhouse.lifecycle.loads import append_deliveries
from meterhouse.lifecycle.maintenance import expire_versions
from meterhouse.plans.models import BY_PICKUP_MONTH
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.ledger import damaged_files
from meterhouse.sources.schemas import SchemaMismatch
from meterhouse.sources.snapshots import ConcurrentWrite, UnknownVersion
from meterhouse.sources.tables import (
    VERSION,
    MissingTable,
    NotAppendOnly,
    VersionedTable,
)
from tests.builders import list_parquet_files, live_files, make_trip, trips, values
from tests.comparison import assert_same_rows, collect_rows


def make_batch(spark: SparkSession, *ids: int | None) -> DataFrame:
    return create_small_df(
        spark, [(row_id, f"n{row_id}") for row_id in ids], "id int, name string"
    ).coalesce(1)


@pytest.fixture
def orders(table) -> VersionedTable:
    return table.create(StructType.fromDDL("id int NOT NULL, name string"))


def test_snapshot_is_isolated_from_later_writes(spark, orders):
    first_snapshot = orders.append(make_batch(spark, 1, 1))
    initial_df = orders.read()
    orders.append(make_batch(spark, 2))
    orders.replace(make_batch(spark, 3))
    assert (
        values(initial_df, "id")
        == values(orders.read(first_snapshot.version), "id")
        == [1, 1]
    )
    assert values(VersionedTable(orders.location).read(), "id") == [3]
    assert [snapshot.operation for snapshot in orders.history()] == [
        "append",
        "append",
        "overwrite",
    ]


def test_staged_rows_are_invisible_until_committed(spark, orders):
    staged = orders.stage(make_batch(spark, 1))
    assert orders.read().isEmpty()
    orders.append_segments(staged)
    assert values(orders.read(), "id") == [1]


def test_failed_write_creates_no_version(spark, orders):
    with pytest.raises(PySparkException, match="Required column id"):
        orders.append(make_batch(spark, 1, None))
    assert list(orders.history()) == [] and orders.read().isEmpty()


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "name", "1 AS extra"], ["CAST(id AS bigint) AS id", "name"]],
)
def test_append_rejects_schema_mismatch(spark, orders, columns):
    with pytest.raises(SchemaMismatch):
        orders.append(make_batch(spark, 1).selectExpr(*columns))


def test_commit_on_stale_snapshot_raises_concurrent_write(spark, orders):
    base_snapshot = orders.snapshot()
    staged = orders.stage(make_batch(spark, 1))
    VersionedTable(orders.location).append(make_batch(spark, 2))
    with pytest.raises(ConcurrentWrite):
        orders.commit("overwrite", base_snapshot, add=staged, keep=())
    assert values(orders.read(), "id") == [2]


def test_unknown_versions_and_tables_raise_errors(warehouse, orders):
    with pytest.raises(UnknownVersion):
        orders.read(1)
    with pytest.raises(MissingTable):
        warehouse.fact.read()
    with pytest.raises(ValueError, match="namespace.table"):
        warehouse.table("../elsewhere")


def test_time_travel_distinguishes_expired_version_from_empty_table(spark, orders):
    for month in (1, 2):
        orders.append(make_batch(spark, month), at=datetime(2025, month, 1))
    expire_versions(orders, datetime(2025, 3, 1))
    assert (
        orders.snapshot_at(datetime(2024, 12, 15)) is None
        and orders.snapshot_at(datetime(2025, 2, 15)).version == 2
    )
    with pytest.raises(UnknownVersion, match="expired"):
        orders.snapshot_at(datetime(2025, 1, 15))


def test_missing_file_keeps_stats_in_commit_log_and_is_reported_as_damaged(
    spark, table
):
    trips_df = trips(
        spark, make_trip(), make_trip("2025-01-20 10:00"), make_trip("2025-02-15 10:00")
    )
    append_deliveries(table.create(trips_df.schema), trips_df)
    january_file = min(live_files(table))
    january_file.unlink()
    assert_same_rows(
        build_commit_log([table]).file_log.select(
            "snapshot_id", "record_count", "max_pickup"
        ),
        [(1, 2, datetime(2025, 1, 20, 10)), (2, 1, datetime(2025, 2, 15, 10))],
    )
    assert collect_rows(damaged_files(table).drop("file_size")) == [
        (f"file:{january_file}", 2, None)
    ]


def test_drop_preserves_data_files_and_recreated_table_is_empty(
    spark, warehouse, orders
):
    snapshot = orders.append(make_batch(spark, 1))
    files = list_parquet_files(orders.location)
    orders.drop()
    assert (
        warehouse.table_names() == [] and list_parquet_files(orders.location) == files
    )
    assert orders.create(snapshot.schema).read().isEmpty()
    with pytest.raises(UnknownVersion):
        orders.read(snapshot.version)


def test_rollback_writes_no_data_and_retains_bad_version(spark, orders):
    good_snapshot = orders.append(make_batch(spark, 1))
    bad_snapshot = orders.append(make_batch(spark, 1))
    files = list_parquet_files(orders.location)
    assert orders.rollback(good_snapshot.version).parent == good_snapshot.version
    assert list_parquet_files(orders.location) == files
    orders.append(make_batch(spark, 2))
    assert (
        values(orders.read(), "id"),
        values(orders.read(bad_snapshot.version), "id"),
    ) == ([1, 2], [1, 1])


def test_incremental_read_allows_compaction_but_rejects_overwrite(spark, orders):
    orders.append(make_batch(spark, 1))
    orders.append(make_batch(spark, 2))
    rewrite_all(orders)
    orders.append(make_batch(spark, 3))
    assert_same_rows(
        orders.read_appended(after=1).select("id", VERSION), [(2, 2), (3, 4)]
    )
    assert len(orders.read_appended(after=1, through=3).inputFiles()) == 1
    orders.replace(make_batch(spark, 4))
    with pytest.raises(NotAppendOnly):
        orders.read_appended(after=1)
