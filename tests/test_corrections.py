"""Tests that deletes, merges, reloads and audits change the correct rows and rewrite only affected partitions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.catalog.history import get_snapshot_files
from meterhouse.catalog.stored import build_commit_log
from meterhouse.lifecycle import corrections, loads
from meterhouse.operators.rewrite import replace_partitions, upsert
from meterhouse.plans.marts import write_facts
from meterhouse.plans.models import BY_DELIVERY, BY_PICKUP_MONTH
from meterhouse.sources.datasets import TRIP_KEY
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.layouts import Layout
from meterhouse.sources.locations import Location
from meterhouse.sources.tables import VersionedTable
from tests.builders import (
    Crash,
    make_trip_change,
    make_change_feed,
    list_parquet_files,
    live_files,
    make_trip,
    trips,
    values,
)
from tests.comparison import assert_same_rows

JANUARY_TRIPS = [
    make_trip(medallion_id=cab, fare_amount=float(cab)) for cab in (1, 2, 3, 4)
]
FEBRUARY_TRIP = make_trip("2025-02-15 10:00", fare_amount=20.0)


def write_in_two_tasks(table: VersionedTable) -> VersionedTable:
    """Overwrite the table with two files in the January partition and one in the February partition."""
    trips_df = trips(table.spark, *JANUARY_TRIPS, FEBRUARY_TRIP)
    return table.replace(
        trips_df.repartitionById(2, trips_df.medallion_id.cast("int")), BY_PICKUP_MONTH
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_delete_rewrites_only_affected_partition_and_is_idempotent(
    request, folder, session
):
    spark = request.getfixturevalue(session)
    table = write_in_two_tasks(VersionedTable(Location(spark, str(folder))))
    original_files = live_files(table)
    deletes_df = make_change_feed(
        spark,
        make_trip_change(1, 1, "delete", JANUARY_TRIPS[0]),
        make_trip_change(2, 1, "delete", make_trip(medallion_id=None)),
    )
    snapshot = corrections.delete_voided(table, deletes_df)
    assert values(table.read()) == [2.0, 3.0, 4.0, 20.0]
    assert values(table.read(snapshot.parent)) == [1.0, 2.0, 3.0, 4.0, 20.0]
    assert len(original_files) == 3 and [
        path.parent.name[-10:] for path in original_files & live_files(table)
    ] == ["2025-02-01"]
    assert corrections.delete_voided(table, deletes_df).version == snapshot.version


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(
    request, folder, session
):
    spark = request.getfixturevalue(session)
    march_trip = make_trip("2025-03-15 10:00", extra=1.0)
    updated_trip = make_trip("2025-03-15 10:00", tolls_amount=1.0)
    table = VersionedTable(Location(spark, str(folder)))
    table.replace(
        trips(spark, make_trip(), make_trip(), FEBRUARY_TRIP, march_trip),
        BY_PICKUP_MONTH,
    )
    original_files = live_files(table)
    source_df = trips(spark, make_trip(), FEBRUARY_TRIP, updated_trip)
    snapshot = upsert(table, source_df, TRIP_KEY)
    assert_same_rows(table.read(), source_df)
    assert [path.parent.name[-10:] for path in original_files & live_files(table)] == [
        "2025-02-01"
    ]
    files_after_upsert = list_parquet_files(table.location)
    assert (
        upsert(table, source_df, TRIP_KEY).version == snapshot.version
        and list_parquet_files(table.location) == files_after_upsert
    )


def test_commit_log_tracks_rewrites_and_rollbacks(spark, warehouse, table):
    corrections.delete_voided(
        write_in_two_tasks(table),
        make_change_feed(spark, make_trip_change(1, 1, "delete", JANUARY_TRIPS[0])),
    )
    table.rollback(1)
    numbers_table = warehouse.table("tests.numbers").replace(
        spark.range(0, 7, numPartitions=1)
    )
    files_df = get_snapshot_files(build_commit_log([table, numbers_table]))
    assert_same_rows(
        files_df.groupBy("table_name", "version_no").sum("record_count"),
        [
            ("tests.trips", 1, 5),
            ("tests.trips", 2, 4),
            ("tests.trips", 3, 5),
            ("tests.numbers", 1, 7),
        ],
    )


def test_merge_applies_latest_valid_change_and_preserves_other_partitions(spark, table):
    write_facts(
        table,
        trips(spark, make_trip(), make_trip(), FEBRUARY_TRIP),
        also=corrections.KEYED_FACT_COLUMNS,
    )
    february_files = {
        path for path in live_files(table) if "2025-02" in path.parent.name
    }
    changes_df = make_change_feed(
        spark,
        make_trip_change(1, 2, "upsert", make_trip(fare_amount=12.0)),
        make_trip_change(2, 1, "upsert", make_trip(fare_amount=11.0)),
        make_trip_change(3, 3, "upsert", make_trip(fare_amount=-1.0)),
        make_trip_change(
            4, 1, "upsert", make_trip("2025-03-15 10:00", fare_amount=30.0)
        ),
    )
    corrections.merge_corrections(table, changes_df)
    assert values(table.read()) == [12.0, 20.0, 30.0]
    assert february_files and february_files < live_files(table)


@pytest.mark.parametrize("layout", [BY_DELIVERY, BY_PICKUP_MONTH, None])
def test_reload_replaces_rows_by_load_month_not_pickup_month(spark, table, layout):
    late_february_trip = make_trip(
        "2025-02-28 23:00", load_month="2025-03", fare_amount=30.0
    )
    table.replace(trips(spark, make_trip(), FEBRUARY_TRIP, late_february_trip), layout)
    loads.reload_deliveries(
        table,
        trips(
            spark, make_trip("2025-01-31 23:00", load_month="2025-02", fare_amount=21.0)
        ),
    )
    assert values(table.read()) == [10.0, 21.0, 30.0]


def test_reload_facts_preserves_unaffected_files_and_clears_emptied_partition(
    spark, table
):
    late_january_trip = make_trip(
        "2025-01-31 23:00", load_month="2025-02", fare_amount=21.0
    )
    trips_df = trips(
        spark,
        make_trip(),
        late_january_trip,
        FEBRUARY_TRIP,
        make_trip("2025-03-15 10:00"),
    ).repartition(2)
    original_files = live_files(write_facts(table, trips_df, also=["load_month"]))
    affected_partitions = loads.reload_facts(
        table, trips(spark, FEBRUARY_TRIP | {"fare_amount": -1.0})
    )
    assert affected_partitions == {"2025-01-01", "2025-02-01"}
    assert values(table.read(), "load_month") == ["2025-01", "2025-03"]
    assert live_files(table) < original_files


def test_replace_partitions_handles_nulls_and_special_characters(spark, table):
    layout = Layout("name", "value")
    schema = "name string, edition int"
    names = [None, "a/b=c", "é %41+", "kept"]
    table.replace(create_small_df(spark, [(name, 1) for name in names], schema), layout)
    replace_partitions(
        table,
        create_small_df(spark, [(names[1], 2)], schema),
        layout,
        also_clear={None, names[2]},
    )
    assert_same_rows(table.read(), [(names[1], 2), ("kept", 1)])


def test_held_batch_is_not_published_until_approved(spark, warehouse):
    fact_table = warehouse.fact
    held_table = warehouse.table("audit.held")
    audit_table = warehouse.table("audit.deliveries")
    raw_df = trips(spark, make_trip(), make_trip(fare_amount=-1.0), FEBRUARY_TRIP)
    for _ in range(2):
        loads.audit_and_publish(raw_df, fact_table, held_table, audit_table)
        assert (values(fact_table.read()), values(held_table.read())) == (
            [20.0],
            [10.0],
        )
    for _ in range(2):
        loads.publish_held(fact_table, held_table, "2025-01")
        assert values(fact_table.read()) == [10.0, 20.0]
    with pytest.raises(LookupError):
        loads.publish_held(fact_table, held_table, "2025-03")


def test_approving_empty_batch_is_idempotent_after_post_commit_crash(
    monkeypatch, spark, warehouse
):
    fact_table = warehouse.fact
    held_table = warehouse.table("audit.held")
    loads.audit_and_publish(
        trips(spark, make_trip(fare_amount=-1.0)),
        fact_table,
        held_table,
        warehouse.table("audit.deliveries"),
    )

    def commit_and_crash(*args, **kwargs):
        VersionedTable.commit(fact_table, *args, **kwargs)
        raise Crash

    monkeypatch.setattr(fact_table, "commit", commit_and_crash)
    with pytest.raises(Crash):
        loads.publish_held(fact_table, held_table, "2025-01")
    loads.publish_held(VersionedTable(fact_table.location), held_table, "2025-01")
    assert [snapshot.summary for snapshot in fact_table.history()] == [
        {"load_month": "2025-01", "approved": True}
    ]
