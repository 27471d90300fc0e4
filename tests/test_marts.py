"""Tests for building, refreshing, validating and publishing the data marts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit
from meterhouse.lifecycle.corrections import delete_voided
from meterhouse.lifecycle.loads import reload_deliveries
from meterhouse.plans import marts
from meterhouse.plans.incremental import refresh_table
from meterhouse.plans.models import BY_DELIVERY, calendar, fact_rows, staged_trips
from meterhouse.plans.zones import update_zone_history, build_zone_history
from meterhouse.quality.checks import DataTestsFailed
from meterhouse.sources.datasets import PICKUP
from meterhouse.sources.frames import create_small_df
from tests.builders import (
    make_trip_change,
    make_change_feed,
    make_single_zone_lookup,
    make_trip,
    trips,
    values,
)
from tests.comparison import assert_same_rows


def make_calendar_with_duplicates(spark):
    return calendar(spark).union(calendar(spark))


def test_build_retries_twice_and_overwrites_existing_tables(
    monkeypatch, spark, warehouse
):
    pending_errors = [OSError("The store is down")] * 5

    def flaky_calendar(session):
        if pending_errors:
            raise pending_errors.pop()
        return calendar(session)

    monkeypatch.setattr(marts, "calendar", flaky_calendar)
    warehouse.raw.replace(trips(spark, make_trip(), make_trip(fare_amount=-1.0)))
    with pytest.raises(OSError, match="store is down"):
        marts.build_marts(warehouse, retry_delay=timedelta(0))
    assert len(pending_errors) == 2
    assert (
        values(marts.build_marts(warehouse, retry_delay=timedelta(0)), "passed")
        == [True] * 7
    )
    assert (values(warehouse.staging.read()), values(warehouse.fact.read())) == (
        [-1.0, 10.0],
        [10.0],
    )


def test_refresh_revalidates_previously_failed_rows(spark, warehouse):
    warehouse.raw.replace(trips(spark, make_trip()))
    marts.build_marts(warehouse)
    warehouse.fact.append(
        warehouse.fact.read().withColumn(PICKUP, lit(None).cast("timestamp_ntz"))
    )
    for _ in range(2):
        with pytest.raises(DataTestsFailed, match=f"not_null on fct_trips.{PICKUP}"):
            marts.refresh_marts(warehouse)


def test_incremental_refresh_matches_full_rebuild_after_each_operation(
    spark, warehouse
):
    raw = warehouse.raw
    staging = warehouse.staging
    fact = warehouse.fact
    late_trip = make_trip("2025-01-31 23:00", load_month="2025-02", fare_amount=21.0)
    future_dated_trip = make_trip("2026-07-01 10:00", load_month="2025-02")
    operations = [
        lambda: raw.replace(
            trips(spark, make_trip(), make_trip(medallion_id=2)), BY_DELIVERY
        ),
        lambda: raw.append(
            trips(spark, late_trip, make_trip("2025-02-15 10:00"), future_dated_trip)
        ),
        lambda: reload_deliveries(raw, trips(spark, late_trip | {"fare_amount": 22.0})),
        lambda: delete_voided(
            raw, make_change_feed(spark, make_trip_change(1, 1, "delete", make_trip()))
        ),
        lambda: raw.rollback(2),
    ]
    for operation in operations:
        operation()
        refresh_table(staging, raw, staged_trips)
        refresh_table(fact, staging, fact_rows)
        assert_same_rows(fact.read(), fact_rows(raw.read()))
    refreshed_snapshot = fact.snapshot()
    refresh_table(fact, staging, fact_rows)
    assert fact.snapshot() == refreshed_snapshot
    assert [snapshot.operation for snapshot in fact.history()][:2] == [
        "overwrite",
        "append",
    ]


def test_strict_data_tests_fail_build_and_report_failing_rows(spark, warehouse):
    invalid_trips = [
        make_trip(fare_amount=-1.0),
        make_trip("2026-01-01 10:00"),
        make_trip(pu_location_id=2),
        *[make_trip(do_location_id=3)] * 2,
    ]
    raw_df = trips(spark, make_trip(pu_location_id=1), *invalid_trips)
    warehouse.raw.replace(raw_df.withColumn("payment_type", lit("card")))
    with pytest.raises(DataTestsFailed, match="contract on fct_trips") as exc_info:
        marts.build_marts(warehouse, make_single_zone_lookup(spark), marts.STRICT_TESTS)
    expected_failures = {
        None: 1,
        "fare_not_negative": 1,
        "pickup_date": 1,
        "pu_location_id": 1,
        "do_location_id": 2,
    }
    assert_same_rows(
        exc_info.value.report.filter("NOT passed").select("column_name", "failures"),
        expected_failures.items(),
    )
    models = marts.read_stored_models(warehouse)
    assert {
        test.column: test.failing_rows(models).count() for test in marts.STRICT_TESTS
    } == expected_failures


def test_refresh_runs_additional_data_tests_on_existing_rows(spark, warehouse):
    warehouse.raw.replace(trips(spark, make_trip(pu_location_id=2)))
    marts.build_marts(warehouse, make_single_zone_lookup(spark))
    warehouse.raw.append(trips(spark, make_trip(pu_location_id=3)))
    with pytest.raises(DataTestsFailed, match=r"pu_location_id \(2\)"):
        marts.refresh_marts(warehouse, more_tests=marts.STRICT_TESTS)


def test_zone_history_merges_late_arriving_extract_in_order(spark, table):
    def make_extracts(*observations: tuple[int, str]):
        rows = [
            (1, datetime(2025, 1, day), "North", zone_name, None)
            for day, zone_name in observations
        ]
        schema = "location_id long, extracted_at timestamp_ntz, borough string, zone_name string, service_zone string"
        return create_small_df(spark, rows, schema)

    for batch in ([(1, "A"), (15, "A")], [(8, "B")], [(8, "B")]):
        update_zone_history(table, make_extracts(*batch))
    assert_same_rows(
        table.read(), build_zone_history(make_extracts((1, "A"), (8, "B"), (15, "A")))
    )
    assert values(table.read().filter("is_current"), "zone_name") == ["A"]
