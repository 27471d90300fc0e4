"""Tests for queries on small datasets with hand-computed results. All trips, tables and paths are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import DataFrame

from meterhouse.catalog.landed import update_registry_entries
from meterhouse.catalog.queries import find_restore_points, registry_entries
from meterhouse.lifecycle.queries import (
    publish_held_delivery,
    refresh_marts_after_rollback,
)
from meterhouse.sources.frames import create_small_df
from tests.builders import make_trip, trips, values
from tests.comparison import assert_same_rows


@pytest.fixture
def dataset(folder):
    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write_tables


def test_refresh_after_rollback_restores_clears_or_skips_each_month(spark, dataset):
    delivered_df = trips(
        spark,
        make_trip(),
        make_trip("2024-06-01 10:00", load_month="2025-01", fare_amount=6.0),
        make_trip("2025-02-15 10:00", fare_amount=20.0),
        make_trip("2025-03-15 10:00"),
        make_trip("2024-06-02 10:00", load_month="2025-03", fare_amount=-1.0),
    )
    reissued_df = trips(spark, *[make_trip("2025-02-15 10:00", fare_amount=21.0)] * 2)
    expected_in_both_layers = [
        (date(2025, 1, 1), 1, 1, 10.0, False),
        (date(2025, 2, 1), 2, 1, 20.0, True),
        (date(2025, 3, 1), 1, 0, None, True),
    ]
    assert_same_rows(
        refresh_marts_after_rollback(
            spark, dataset(taxi_trips=delivered_df, reissued_trips=reissued_df)
        ),
        [
            *(
                (layer, *row)
                for layer in ("staging", "fact")
                for row in expected_in_both_layers
            ),
            ("staging", date(2024, 6, 1), 2, 1, 6.0, True),
            ("fact", date(2024, 6, 1), 1, 1, 6.0, False),
        ],
    )


def test_held_deliveries_are_published_last(spark, dataset):
    delivered_df = trips(
        spark,
        make_trip(),
        make_trip(fare_amount=0.0),
        make_trip("2025-02-15 10:00", fare_amount=0.0),
        make_trip("2025-03-15 10:00", fare_amount=30.0),
    )
    assert_same_rows(
        publish_held_delivery(spark, dataset(taxi_trips=delivered_df)),
        [
            ("2025-03", False, 1, 1, 1, 1, 30.0),
            ("2025-01", True, 2, 1, 1, 2, 40.0),
            ("2025-02", True, 3, 1, 0, 2, 40.0),
        ],
    )


def test_registry_entries_include_landed_files_and_rerun_adds_no_entries(
    spark, dataset, warehouse
):
    registered_path, new_path, bad_registry_path, no_registry_path = (
        f"landing/{name}.parquet" for name in ("a/1", "a/2", "b/1", "c/1")
    )
    objects_df = create_small_df(
        spark,
        zip(
            [
                registered_path,
                new_path,
                bad_registry_path,
                no_registry_path,
                "landing/a/3.tmp",
            ]
        ),
        "object_path string",
    )
    registry_rows = [
        ("a", json.dumps([registered_path, registered_path, "gone é"])),
        ("b", "[1]"),
    ]
    registries_df = create_small_df(
        spark, registry_rows, "table_name string, body string"
    )
    assert_same_rows(
        registry_entries(
            spark, dataset(store_objects=objects_df, file_registries=registries_df)
        ),
        [
            ("a", registered_path, False),
            ("a", "gone é", False),
            ("a", new_path, True),
            ("c", no_registry_path, True),
        ],
    )
    entries_table = warehouse.table("catalog.entries")
    unreadable_table = warehouse.table("review.unreadable")
    for _ in range(2):
        update_registry_entries(
            objects_df, registries_df, entries_table, unreadable_table
        )
    assert values(entries_table.read(), "is_new") == [False] * 4
    assert_same_rows(unreadable_table.read(), registry_rows[1:])


def test_restore_point_can_be_newer_than_corrupt_version(spark, dataset):
    snapshots = [
        (1, "a", 1),
        (2, "a", 2),
        (3, "a", 2),
        (4, "a", 5),
        (5, "b", 1),
        (6, "c", 1),
    ]
    log_rows = [
        (1, "lost", "add", 1, 10),
        (2, "whole", "add", 7, 10),
        (2, "lost", "add", 1, 10),
        (3, "lost", "remove", 1, 10),
        (4, "short", "add", 2, 10),
        (5, "lost", "add", 3, 10),
        (99, "short", "remove", 2, 10),
    ]
    log_schema = "snapshot_id long, file_path string, file_action string, record_count long, file_size long"
    data_dir = dataset(
        table_snapshots=create_small_df(
            spark, snapshots, "snapshot_id long, table_name string, version_no long"
        ),
        file_log=create_small_df(spark, log_rows, log_schema),
        store_objects=create_small_df(
            spark, [("whole", 10), ("short", 9)], "object_path string, size_bytes long"
        ),
    )
    expected = [
        ("a", 5, 1, 2, 2, 9, 7),
        ("b", 1, 1, 1, None, 3, None),
        ("c", 1, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(find_restore_points(spark, data_dir), expected)
