"""Streaming jobs match the batch result across crashes, restarts and out-of-order data."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from meterhouse.lifecycle.corrections import apply_changes
from meterhouse.plans.models import BY_PICKUP_MONTH
from meterhouse.sources.datasets import RAW_TRIP_SCHEMA, TRIP_KEY
from meterhouse.sources.frames import create_small_df
from meterhouse.streaming import jobs
from meterhouse.streaming.arrivals import FileStream
from tests.builders import (
    Crash,
    make_trip_change,
    make_change_feed,
    crash,
    make_trip,
    trips,
    values,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def deliveries(folder) -> FileStream:
    return FileStream(folder / "inbox", RAW_TRIP_SCHEMA, folder / "checkpoint")


def append_to_inbox(stream: FileStream, df: DataFrame) -> None:
    df.write.mode("append").parquet(str(stream.inbox))


def test_mart_refresh_is_idempotent_after_crash_between_commits(
    monkeypatch, spark, warehouse, deliveries
):
    staging, fact = warehouse.staging, warehouse.fact
    append_to_inbox(deliveries, trips(spark, make_trip()))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(fact, "commit", crash)
        jobs.start_mart_refresh(deliveries, staging, fact).awaitTermination()
    assert (values(staging.read()), values(fact.read())) == ([10.0], [])

    append_to_inbox(
        deliveries,
        trips(
            spark, make_trip("2024-01-01 00:00", load_month="2025-02", fare_amount=20.0)
        ),
    )
    for _ in range(2):
        jobs.start_mart_refresh(deliveries, staging, fact).awaitTermination()
        assert values(staging.read()) == values(fact.read()) == [10.0, 20.0]
        assert len(list(fact.history())) == 2


def test_mart_refresh_rejects_reprocessing_after_checkpoint_loss(
    spark, folder, warehouse, deliveries
):
    append_to_inbox(deliveries, trips(spark, make_trip()))
    jobs.start_mart_refresh(
        deliveries, warehouse.staging, warehouse.fact
    ).awaitTermination()
    reset_stream = replace(deliveries, checkpoint=folder / "new checkpoint")
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        jobs.start_mart_refresh(
            reset_stream, warehouse.staging, warehouse.fact
        ).awaitTermination()
    assert values(warehouse.fact.read()) == [10.0]


def test_future_timestamp_does_not_drop_late_trips(spark, table, deliveries):
    zones_df = create_small_df(
        spark, [(1, "Quay")], "location_id bigint, borough string"
    )
    for batch in (
        [make_trip(pu_location_id=1), make_trip("2099-01-01 00:00")],
        [make_trip("2025-01-15 10:49", pu_location_id=1)],
    ):
        append_to_inbox(deliveries, trips(spark, *batch))
        jobs.start_hourly_windows(deliveries, zones_df, table).awaitTermination()
    assert_same_rows(
        table.read(),
        [
            (datetime(2025, 1, 15, 10), "Quay", 2, 20.0, 4.0),
            (datetime(2099, 1, 1), None, 1, 10.0, 2.0),
        ],
    )


def test_job_overrides_state_partitions_without_changing_session_config(
    spark, table, deliveries
):
    append_to_inbox(deliveries, trips(spark, make_trip()))
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = jobs.start_load_monitor(replace(deliveries, partitions=2), table)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions


def test_running_job_processes_new_files_without_restart(spark, folder, table):
    deliveries = FileStream(
        folder / "inbox",
        RAW_TRIP_SCHEMA,
        folder / "checkpoint",
        interval="100 milliseconds",
    )
    deliveries.inbox.make_folder()
    query = jobs.start_deduplication(deliveries, table)
    try:
        for month, fares in (("2025-01", [10.0]), ("2025-09", [10.0, 11.0])):
            append_to_inbox(
                deliveries,
                trips(
                    spark,
                    *(
                        make_trip(load_month=month, fare_amount=fare)
                        for fare in fares * 2
                    )
                ),
            )
            query.processAllAvailable()
            assert values(table.read()) == fares
    finally:
        query.stop()


def test_stale_upsert_does_not_restore_deleted_trip(spark, warehouse, table):
    table.replace(
        trips(spark, make_trip(), make_trip()).select(*TRIP_KEY, "fare_amount"),
        BY_PICKUP_MONTH,
    )
    audit_table = warehouse.table("audit.applied")
    for change, expected_fares in (
        (make_trip_change(1, 5, "delete", make_trip()), []),
        (make_trip_change(2, 4, "upsert", make_trip(fare_amount=11.0)), []),
        (make_trip_change(3, 5, "upsert", make_trip(fare_amount=12.0)), [12.0]),
        (make_trip_change(1, 5, "delete", make_trip()), [12.0]),
    ):
        apply_changes(table, audit_table, make_change_feed(spark, change))
        assert values(table.read()) == expected_fares


def test_apply_changes_is_idempotent_after_failed_audit_commit(
    monkeypatch, spark, warehouse, table
):
    table.replace(
        trips(spark, make_trip()).select(*TRIP_KEY, "fare_amount"), BY_PICKUP_MONTH
    )
    audit_table = warehouse.table("audit.applied")
    changes_df = make_change_feed(
        spark, make_trip_change(1, 1, "upsert", make_trip(fare_amount=11.0))
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(audit_table, "commit", crash)
        apply_changes(table, audit_table, changes_df)
    apply_changes(table, audit_table, changes_df)
    assert values(table.read()) == [11.0]
