"""Tests for the boundary conditions of the cleaning rules and for the downstream models."""

import math
from datetime import date, datetime

import pytest

from meterhouse.plans import models, rules, zones
from meterhouse.quality.checks import DataTestsFailed
from meterhouse.reports.hourly import HourlySummary, hourly_report
from meterhouse.reports.metrics import metric_cube
from meterhouse.sources.datasets import DROPOFF, read_input
from tests.builders import make_trip, trips, values
from tests.comparison import assert_same_rows, collect_rows

# Pairs of (trip, first violated rule). The rule is None for valid trips.
BOUNDARY_CASES = [
    (make_trip(), None),
    (make_trip(**{DROPOFF: None}), "null_time"),
    (make_trip("2024-12-31 23:55"), "cross_year"),
    (make_trip(**{DROPOFF: datetime(2025, 1, 15, 10)}), None),
    (make_trip(**{DROPOFF: datetime(2025, 1, 15, 9, 59, 59, 999_999)}), "inverted"),
    (make_trip("2008-12-31 23:40"), "before_2009"),
    (make_trip("2009-01-01 00:00"), "before_2024"),
    (make_trip("2023-12-31 23:40", fare_amount=0.0), "fare"),
    (make_trip("2024-01-01 00:00"), None),
    (make_trip("2099-01-01 00:00"), None),
    (make_trip(fare_amount=500.0, trip_distance=100.0, tip_amount=0.0), None),
    (make_trip(fare_amount=500.01), "fare"),
    (make_trip(fare_amount=math.nan), "fare"),
    (make_trip(fare_amount=None), "fare"),
    (make_trip(trip_distance=0.0), "distance"),
    (make_trip(trip_distance=100.01), "distance"),
    (make_trip(tip_amount=-0.01), "tip"),
    (make_trip(tip_amount=None), "tip"),
    (make_trip(tip_amount=math.nan), None),
]


def test_each_trip_is_accepted_or_rejected_with_first_violated_rule(spark):
    raw_df = trips(
        spark,
        *(
            row | {"medallion_id": case_id}
            for case_id, (row, _) in enumerate(BOUNDARY_CASES)
        ),
    )
    rejected_rows = collect_rows(
        models.rejected_trips(raw_df).select("medallion_id", "reason")
    )
    valid_rows = [
        (case_id, None) for case_id in values(models.trip_facts(raw_df), "medallion_id")
    ]
    assert_same_rows(
        rejected_rows + valid_rows, enumerate(reason for _, reason in BOUNDARY_CASES)
    )


def test_rule_thresholds_are_configurable(spark):
    raw_df = trips(
        spark,
        make_trip(fare_amount=20.0),
        make_trip(fare_amount=21.0),
        make_trip("2020-01-01 00:00"),
    )
    assert values(
        models.enrich_trips(raw_df, rules.fact_rules(first_year=2020, max_fare=20))
    ) == [10.0, 20.0]


def test_staging_passes_unknown_columns_through(spark, table):
    raw_df = trips(spark, make_trip(), make_trip(load_month="2025-03")).selectExpr(
        "*", "7 AS airport_fee"
    )
    table.replace(
        models.staged_trips(models.repartition_by_month(raw_df)), models.BY_PICKUP_MONTH
    )
    assert_same_rows(table.read(), raw_df)


def test_calendar_includes_start_and_end_dates(spark):
    days = sorted(collect_rows(models.calendar(spark)))
    assert len(days) == 487
    assert days[0] == (date(2024, 1, 1), 2024, 1, 1, "Monday", False)
    assert days[-1] == (date(2025, 5, 1), 2025, 5, 1, "Thursday", False)


def test_hourly_report_averages_tip_percentages_and_excludes_tips_from_revenue(spark):
    raw_df = trips(
        spark,
        make_trip(fare_amount=10.0, tip_amount=5.0),
        make_trip(fare_amount=90.0, tip_amount=0.0),
    )
    assert collect_rows(hourly_report(models.trip_facts(raw_df))) == [
        (10, 2, 100.0, 25.0)
    ]


def test_reissued_delivery_without_valid_trips_clears_its_summary_rows(spark, table):
    summary = HourlySummary(table)
    summary.take_in(
        "2025-01", models.trip_facts(trips(spark, make_trip("2025-01-15 10:00")))
    )
    summary.take_in(
        "2025-02", models.trip_facts(trips(spark, make_trip("2025-02-15 11:00")))
    )
    summary.take_in(
        "2025-01", models.trip_facts(trips(spark, make_trip(fare_amount=-1.0)))
    )
    assert collect_rows(summary.report()) == [(11, 1, 10.0, 20.0)]


def test_metric_cube_selects_metrics_and_dimensions_by_name(spark):
    facts_df = models.trip_facts(
        trips(
            spark,
            make_trip("2025-01-04 10:00"),
            make_trip("2025-01-06 10:00", tip_amount=3.0),
        )
    )
    expected_by_day = [
        ("total", None, 5.0),
        ("day_name", "Saturday", 2.0),
        ("day_name", "Monday", 3.0),
    ]
    assert_same_rows(
        metric_cube(facts_df, ["total_tips"], ["day_name"]), expected_by_day
    )
    assert collect_rows(metric_cube(facts_df, ["trip_count"], [])) == [("total", 2)]
    with pytest.raises(ValueError, match="Unknown metrics"):
        metric_cube(facts_df, ["profit"], [])
    with pytest.raises(ValueError, match="Unknown dimensions"):
        metric_cube(facts_df, ["trip_count"], ["weather"])


def test_zone_dimension_rejects_duplicate_zones(spark, datasets, table):
    lookup_df = read_input(spark, datasets["odd"], "taxi_zones")
    with pytest.raises(DataTestsFailed):
        zones.build_zone_dimension(table, lookup_df.union(lookup_df))
    assert not table.exists()


def test_zone_history_update_is_idempotent(spark, datasets, table):
    extracts_df = read_input(spark, datasets["odd"], "zone_extracts")
    zones.update_zone_history(table, extracts_df)
    before_df = table.read()
    zones.update_zone_history(table, extracts_df)
    assert_same_rows(table.read(), before_df)
