"""Tests that the ML models avoid data leakage and handle degenerate input."""

from datetime import date

import pytest

from meterhouse.learning.clusters import cluster_zones, build_demand_profiles
from meterhouse.learning.forecast import forecast_week
from meterhouse.learning.tips import get_card_trips, with_tip_probability
from meterhouse.plans.models import trip_facts
from tests.builders import make_trip, trips, values
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("training_tips", "probability"),
    [([], 0.5), ([0.0, 0.0], 0.0), ([1.0, 2.0], 1.0), ([0.0, 1.0, 1.0, 1.0], 0.75)],
)
def test_predicts_training_tip_rate_for_identical_features_regardless_of_label(
    spark, training_tips, probability
):
    train_df, test_df = (
        get_card_trips(
            trip_facts(
                trips(
                    spark, *(make_trip(payment_type=1, tip_amount=tip) for tip in tips)
                )
            )
        )
        for tips in (training_tips, [0.0, 9.0])
    )
    scored_df = with_tip_probability(train_df, test_df)
    assert values(scored_df, "tip_probability") == pytest.approx(
        [probability] * 2, abs=0.01
    )


def test_forecast_repeats_weekly_pattern_without_target_week_leakage(spark):
    monday_trips = [
        make_trip(f"2025-01-{day:02d} 08:30", pu_location_id=1) for day in (6, 13, 20)
    ] * 2
    surge_trips = [
        make_trip("2025-01-28 09:00", pu_location_id=zone_id) for zone_id in (1, 2)
    ] * 50
    forecast_df = forecast_week(
        trip_facts(trips(spark, *monday_trips, *surge_trips)),
        date(2025, 1, 6),
        date(2025, 1, 27),
    )
    nonzero_df = forecast_df.filter("actual_trips + forecast_trips > 0")
    assert_same_rows(
        nonzero_df.selectExpr(
            "pu_location_id", "day(hour_start)", "actual_trips", "forecast_trips"
        ),
        [(1, 27, 0, 2.0), (1, 28, 50, 0.0)],
    )


@pytest.mark.parametrize(
    ("busy_hours", "clusters"),
    [
        ([8, 8], [1, 1]),
        ([8, 17, 8], [1, 2, 1]),
        ([8] * 40 + [9, 10, 11], [1] * 40 + [2, 3, 4]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, busy_hours, clusters):
    rows = [
        make_trip(f"2025-01-15 {hour:02d}:00", pu_location_id=zone_id)
        for zone_id, hour in enumerate(busy_hours)
    ]
    zones_df = cluster_zones(
        build_demand_profiles(trip_facts(trips(spark, *rows)), min_trips=1)
    )
    assert_same_rows(
        zones_df.select("pu_location_id", "cluster_no"), enumerate(clusters)
    )
