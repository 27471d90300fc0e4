"""Tests that table maintenance preserves all rows and deletes only unreferenced files owned by the current run."""

import os
import shutil
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from meterhouse.lifecycle.compaction import compact, measure_compaction
from meterhouse.lifecycle.maintenance import MaintenancePolicy, maintain
from meterhouse.operators.rewrite import delete_keys
from meterhouse.plans.models import BY_PICKUP_MONTH
from meterhouse.sources.file_tasks import remove_files
from meterhouse.sources.locations import Location
from meterhouse.sources.scratch import RunFolder
from meterhouse.sources.snapshots import MovedTable, UnknownVersion
from meterhouse.sources.tables import VersionedTable
from tests.builders import (
    list_parquet_files,
    live_files,
    local_path,
    make_trip,
    trips,
    values,
)
from tests.comparison import assert_same_rows, collect_rows

KEEP_ONLY_CURRENT = MaintenancePolicy(retention=timedelta(0))


def write_fragmented_table(table: VersionedTable) -> VersionedTable:
    """Write two table versions, leaving two files for January and one for February."""
    table.replace(
        trips(
            table.spark, make_trip(), make_trip("2025-02-15 10:00", fare_amount=20.0)
        ),
        BY_PICKUP_MONTH,
    )
    table.append(trips(table.spark, make_trip()))
    return table


def create_orphan_file(
    table: VersionedTable, age: timedelta, name: str = "leftover.parquet"
) -> Path:
    """Simulate a failed write by creating an uncommitted copy of a data file with the given age."""
    orphan_path = local_path(table.new_data_folder()) / name
    orphan_path.parent.mkdir(parents=True)
    shutil.copy(min(live_files(table)), orphan_path)
    os.utime(orphan_path, (time.time() - age.total_seconds(),) * 2)
    return orphan_path


def test_maintenance_deletes_only_expired_files_and_old_orphans_from_owned_table(spark):
    run_folder = RunFolder(spark)
    table = write_fragmented_table(VersionedTable(run_folder / "trips"))
    create_orphan_file(table, timedelta(weeks=1))
    in_progress_file = create_orphan_file(table, timedelta(0))

    report = maintain(table, KEEP_ONLY_CURRENT, owner=run_folder)
    file_counts_df = report.partitions.select(
        "partition", "files_before", "files_after"
    )
    assert_same_rows(file_counts_df, [("2025-01-01", 2, 1), ("2025-02-01", 1, 1)])
    assert values(report.removable_files, "reason") == ["expired", "expired", "orphan"]
    assert list_parquet_files(table.data_folder) == live_files(table) | {
        in_progress_file
    }
    assert values(table.read()) == [10.0, 10.0, 20.0]
    with pytest.raises(UnknownVersion, match="expired"):
        table.read(1)

    current_snapshot = table.snapshot()
    assert maintain(
        table, KEEP_ONLY_CURRENT, owner=run_folder
    ).removable_files.isEmpty()
    assert table.snapshot() == current_snapshot


def test_retention_period_starts_when_version_is_superseded(spark, table):
    table.replace(trips(spark, make_trip()), at=datetime(2020, 1, 1))
    pre_compaction_snapshot = table.append(
        trips(spark, make_trip()), at=datetime(2020, 2, 1)
    )
    assert maintain(table, MaintenancePolicy()).removable_files.isEmpty()
    assert [snapshot.operation for snapshot in table.history()] == ["append", "compact"]
    assert values(table.read(pre_compaction_snapshot.version)) == [10.0, 10.0]


def test_old_empty_and_temporary_files_are_deleted_as_orphans(spark):
    run_folder = RunFolder(spark)
    table = VersionedTable(run_folder / "trips").replace(trips(spark, make_trip()))
    in_progress_file = create_orphan_file(
        table, timedelta(0), "_temporary/0/attempt/part.parquet"
    )
    old_files = [
        create_orphan_file(table, timedelta(weeks=1), name)
        for name in ("_temporary/0/part.parquet", "empty.parquet")
    ]
    old_files[1].write_bytes(b"")
    for path in local_path(table.data_folder).rglob("*"):
        if path != in_progress_file:
            os.utime(path, (1_741_487_400, 1_741_487_400))
    removable_df = maintain(
        table, MaintenancePolicy(), owner=run_folder
    ).removable_files
    assert (
        collect_rows(removable_df.select("reason", "modified_at"))
        == [("orphan", datetime(2025, 3, 9, 2, 30))] * 2
    )
    assert list_parquet_files(table.data_folder) == live_files(table) | {
        in_progress_file
    }


def test_rewritten_folder_becomes_removable_when_no_version_references_it(spark, table):
    original_files = live_files(table.replace(spark.range(0, 4, numPartitions=2)))
    delete_keys(table, spark.range(1))
    no_compaction_policy = MaintenancePolicy(target_file_bytes=1)
    assert maintain(table, no_compaction_policy).removable_files.isEmpty()
    removable_df = maintain(
        table, no_compaction_policy, now=datetime(2999, 1, 1)
    ).removable_files
    assert list(map(local_path, values(removable_df, "object_path"))) == sorted(
        original_files - live_files(table)
    )


def test_maintenance_rejects_moved_table_instead_of_treating_files_as_orphans(
    spark, tmp_path, table
):
    (tmp_path / "alias").symlink_to(local_path(write_fragmented_table(table).location))
    with pytest.raises(MovedTable):
        maintain(
            VersionedTable(Location(spark, str(tmp_path / "alias"))), KEEP_ONLY_CURRENT
        )


def test_maintenance_reports_but_does_not_delete_files_of_unowned_table(spark, table):
    original_files = list_parquet_files(write_fragmented_table(table).data_folder)
    with pytest.raises(PermissionError):
        maintain(table, KEEP_ONLY_CURRENT, owner=RunFolder(spark))
    for _ in range(2):
        assert values(maintain(table, KEEP_ONLY_CURRENT).removable_files, "reason") == [
            "expired",
            "expired",
        ]
    assert original_files < list_parquet_files(table.data_folder)


@pytest.mark.parametrize("path", ["other/file", "own-not/file", "own/../file"])
def test_remove_files_rejects_paths_outside_owned_folder(tmp_path, path):
    with pytest.raises(PermissionError):
        remove_files(f"file:{tmp_path}/own", [(f"file:{tmp_path}/{path}",)])


def test_compaction_respects_target_size_and_skips_large_files(spark, table):
    target_bytes = 200_000
    large_files = live_files(
        table.replace(
            spark.range(0, 10_000, numPartitions=1).selectExpr("xxhash64(id) AS number")
        )
    )
    table.append(
        spark.range(0, 60_000, numPartitions=20).selectExpr("xxhash64(id) AS number")
    )
    expected_numbers = values(table.read(), "number")
    compacted = compact(table, target_bytes)
    compacted_files = live_files(table) - large_files
    assert large_files < live_files(table) and len(compacted_files) == 3
    assert all(
        target_bytes / 2 < path.stat().st_size <= target_bytes
        for path in compacted_files
    )
    assert values(table.read(), "number") == expected_numbers
    assert compact(table, target_bytes) == compacted


def test_compaction_skips_large_folder_with_single_small_file(spark, table):
    def make_numbers_df(num_rows: int, num_partitions: int):
        return spark.range(0, num_rows, numPartitions=num_partitions).selectExpr(
            "xxhash64(id) AS number"
        )

    original_files = live_files(
        table.replace(make_numbers_df(40_000, 2).union(make_numbers_df(1, 1)))
    )
    table.append(make_numbers_df(10_000, 5))
    compact(table, target_bytes=200_000)
    assert (
        len(original_files) == 3
        and original_files < live_files(table)
        and len(live_files(table)) == 4
    )


def test_measure_compaction_reports_before_and_after_metrics(table):
    metrics_df = measure_compaction(
        write_fragmented_table(table), lambda df: df.groupBy().count(), repeats=1
    )
    assert collect_rows(metrics_df.select("stage", "file_count", "row_count")) == [
        ("before", 3, 3),
        ("after", 2, 3),
    ]
    assert min(values(metrics_df, "query_seconds")) > 0
