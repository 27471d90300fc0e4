"""Tests that check queries without an exact SQL reference against NumPy results or error bounds."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterhouse.catalog import queries as catalog
from meterhouse.ingest import queries as ingest
from meterhouse.learning import queries as learning
from meterhouse.quality import queries as quality
from meterhouse.quality.profiles import estimate_quantiles
from meterhouse.reports import queries as reports
from meterhouse.sources.datasets import DROPOFF, PICKUP, read_trips
from meterhouse.sqltext import resolve_uses
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement with ``stg_trips`` and ``trip_facts`` available and return its rows."""
    uses_directives = "-- uses: plans.stg_trips\n-- uses: plans.trip_facts\n"
    return (
        connect_duckdb(data_dir)
        .sql(resolve_uses(uses_directives + statement))
        .fetchall()
    )


def group_by_first_column(rows: list[tuple]) -> dict[object, np.ndarray]:
    """Group rows by their first column and return a matrix of the remaining columns for each key."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return {
        key: np.array(group_rows, dtype=float) for key, group_rows in groups.items()
    }


@pytest.mark.parametrize(
    ("query", "source", "size"),
    [
        (ingest.sample_export, "taxi_trips", 10_000),
        (quality.preview_trips, "stg_trips", 10),
    ],
)
def test_sample_is_subset_of_source(spark, data_dir, query, source, size):
    sample_df = query(spark, data_dir)
    source_counts = Counter(map(repr, select(data_dir, f"FROM {source}")))
    sample_counts = Counter(map(repr, collect_rows(sample_df)))
    assert sample_df.dtypes == read_trips(spark, data_dir).dtypes
    assert sample_counts.total() == min(size, source_counts.total())
    assert sample_counts <= source_counts


def test_layer_row_counts_tolerates_unreadable_table(spark, data_dir):
    raw_count, staged_count, fact_count = (
        len(select(data_dir, f"FROM {name}"))
        for name in ("taxi_trips", "stg_trips", "trip_facts")
    )
    expected = {
        "raw": raw_count,
        "staging": staged_count,
        "intermediate": fact_count,
        "marts": fact_count,
        "calendar": 487,
    }
    report = {
        layer: fields
        for layer, *fields in collect_rows(quality.layer_row_counts(spark, data_dir))
    }
    row_count, readable, error = report.pop("absent")
    assert (row_count, readable) == (None, False) and "no table" in error
    assert report == {layer: [count, True, None] for layer, count in expected.items()}


def test_contract_check_reports_all_violations(spark, data_dir):
    report = {
        (row.subject, row.column_name): row
        for row in quality.check_contract(spark, data_dir).collect()
    }
    assert len(report) == 28
    for (subject, column), row in report.items():
        if subject == "archive_trips" and column in (PICKUP, DROPOFF):
            assert (row.status, row.actual_type, row.null_count) == (
                "missing",
                None,
                None,
            )
            continue
        source = "trip_facts" if subject == "fct_trips" else subject
        assert [(row.null_count,)] == select(
            data_dir, f"SELECT count(*) FROM {source} WHERE {column} IS NULL"
        )
        has_narrower_type = subject == "archive_trips" and column in (
            "passenger_count",
            "payment_type",
            "trip_distance",
        )
        if has_narrower_type or subject == "text_trips":
            assert row.status == "wrong_type"
        else:
            assert row.status == (
                "has_nulls" if column == PICKUP and row.null_count else "ok"
            )


def test_quantile_estimates_are_within_rank_error_bounds(spark, data_dir):
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(quality.approx_measure_quantiles(spark, data_dir))
    }
    for measure in ("fare_amount", "trip_distance", "tip_amount"):
        valid_rows = select(
            data_dir,
            f"SELECT load_month, {measure} FROM stg_trips WHERE NOT isnan({measure})",
        )
        for month, amounts in group_by_first_column(valid_rows).items():
            for percentile in (1, 25, 50, 75, 99):
                count, estimate = estimates.pop((month, measure, percentile))
                assert count == len(amounts) and estimate in amounts
                assert (amounts < estimate).sum() <= (
                    percentile / 100 + 0.001
                ) * count + 1
                assert (amounts <= estimate).sum() >= (
                    percentile / 100 - 0.001
                ) * count - 1
    assert not estimates


def test_two_level_quantile_merge_weights_skewed_partitions_by_row_count(spark):
    skewed_df = spark.range(0, 240_000, numPartitions=12).selectExpr(
        "'2025-01' AS load_month",
        "if(id < 60000 OR id % 50 = 0, id, NULL) AS fare_amount",
    )
    amounts = np.array(
        [fare for fare in range(240_000) if fare < 60_000 or fare % 50 == 0]
    )
    estimates = estimate_quantiles(
        skewed_df, ["fare_amount"], range(101), tasks_per_merge=2
    ).collect()
    assert sorted(row.percent for row in estimates) == list(range(101))
    for row in estimates:
        assert row.value_count == len(amounts) and row.estimate in amounts
        assert abs((amounts <= row.estimate).mean() - row.percent / 100) <= 0.001


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = select(
        data_dir,
        f"""SELECT coalesce(load_month, 'all'), count(*), count(DISTINCT medallion_id),
                   count(DISTINCT pu_location_id || ' ' || do_location_id),
                   count(DISTINCT medallion_id || ' ' || {PICKUP})
            FROM taxi_trips GROUP BY ROLLUP (load_month)""",
    )
    estimates = collect_rows(quality.approx_distinct_profile(spark, data_dir))
    for estimate, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sampled_demand_is_within_six_standard_errors(spark, data_dir):
    fares_by_hour = group_by_first_column(
        select(data_dir, "SELECT pickup_hour, fare_amount FROM trip_facts")
    )
    estimates = sorted(collect_rows(reports.approx_hourly_demand(spark, data_dir)))
    assert [hour for hour, *_ in estimates] == list(range(24))
    for hour, sample_count, trip_count, revenue in estimates:
        fares = fares_by_hour.get(hour, np.empty(0))
        assert trip_count == 10 * sample_count
        assert abs(trip_count - len(fares)) <= 18 * len(fares) ** 0.5
        assert abs(revenue - fares.sum()) <= 18 * (fares**2).sum() ** 0.5


def test_outlier_trimming_matches_numpy(spark, data_dir):
    expected = []
    for zone, rates in group_by_first_column(
        select(data_dir, "SELECT pu_location_id, fare_per_mile FROM trip_facts")
    ).items():
        inliers, passes = rates, 0
        while (
            passes < 10
            and (
                outlier_mask := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~outlier_mask]
            passes = passes + 1
        expected.append(
            (
                zone,
                len(rates),
                len(inliers),
                passes,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    assert_same_rows(quality.trim_fare_outliers(spark, data_dir), expected)


def test_tip_regression_matches_numpy(spark, data_dir):
    observations_sql = """
        SELECT pickup_hour, 1, trip_distance, trip_duration_minutes, coalesce(payment_type = 1, false), tip_pct
        FROM trip_facts WHERE isfinite(tip_amount)
    """
    expected = []
    for hour, matrix in group_by_first_column(
        select(data_dir, observations_sql)
    ).items():
        features, labels = matrix[:, :-1], matrix[:, -1]
        coefficients, _, rank, _ = np.linalg.lstsq(features, labels, rcond=None)
        fit = (
            [*coefficients, np.sqrt(np.mean((labels - features @ coefficients) ** 2))]
            if rank == 4
            else [None] * 5
        )
        if len(matrix) >= 30:
            expected.append((hour, len(matrix), *fit))
    assert_same_rows(learning.tip_regression(spark, data_dir), expected)


def test_tip_propensity_scores_all_card_trips_in_holdout_period(spark, data_dir):
    card_trips_sql = f"FROM trip_facts WHERE payment_type = 1 AND {PICKUP}"
    columns = f"medallion_id, {PICKUP}, trip_distance, fare_amount, tip_amount <> 0"
    predictions = collect_rows(learning.tip_propensity(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in predictions],
        select(data_dir, f"SELECT {columns} {card_trips_sql} >= '2025-04-01'"),
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)

    train_labels = select(
        data_dir, f"SELECT tip_amount <> 0 {card_trips_sql} < '2025-04-01'"
    )
    if len(train_labels) >= 10_000:
        labels, probabilities = np.array(
            [row[-2:] for row in predictions], dtype=float
        ).T
        assert np.mean((probabilities - labels) ** 2) <= 0.95 * np.mean(
            (np.mean(train_labels) - labels) ** 2
        )


def test_forecast_covers_all_zones_and_outperforms_naive_baselines(spark, data_dir):
    train_start = datetime(2025, 1, 1)
    forecast_start = datetime(2025, 4, 24)
    zone_hour_sql = f"SELECT pu_location_id AS zone, date_trunc('hour', {PICKUP}) FROM trip_facts WHERE zone IS NOT NULL"
    hourly_counts = Counter(select(data_dir, zone_hour_sql))
    train_counts = Counter(
        zone
        for zone, hour in hourly_counts.elements()
        if train_start <= hour < forecast_start
    )
    zone_hours = [
        (zone, forecast_start + timedelta(hours=offset))
        for zone in sorted(train_counts)
        for offset in range(168)
    ]
    forecast = sorted(collect_rows(learning.demand_forecast(spark, data_dir)))
    assert [row[:3] for row in forecast] == [
        (*zone_hour, hourly_counts[zone_hour]) for zone_hour in zone_hours
    ]
    assert all(0 <= row[3] < float("inf") for row in forecast)

    if train_counts.total() >= 20_000:
        actual, predicted = np.array([row[2:] for row in forecast]).T
        seasonal_naive = np.array(
            [
                hourly_counts[zone, hour - timedelta(weeks=1)]
                for zone, hour in zone_hours
            ]
        )
        zone_mean = np.array([train_counts[zone] for zone, _ in zone_hours]) / (
            (forecast_start - train_start).days * 24
        )
        baseline_errors = [
            np.sum((baseline - actual) ** 2) for baseline in (seasonal_naive, zone_mean)
        ]
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
        assert np.sum((predicted - actual) ** 2) <= min(
            0.75 * max(baseline_errors), min(baseline_errors)
        )


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    trips = select(
        data_dir,
        "SELECT pu_location_id AS zone, pickup_hour FROM trip_facts WHERE zone IS NOT NULL",
    )
    hourly_counts = {
        zone: np.bincount(hours[:, 0].astype(int), minlength=24)
        for zone, hours in group_by_first_column(trips).items()
    }
    profiles = {
        zone: counts / counts.sum()
        for zone, counts in hourly_counts.items()
        if counts.sum() >= 20
    }
    result = sorted(collect_rows(learning.zone_demand_clusters(spark, data_dir)))
    assert [row[:3] for row in result] == [
        (zone, hourly_counts[zone].sum(), hourly_counts[zone].argmax())
        for zone in sorted(profiles)
    ]

    clusters = group_by_first_column(
        [(cluster, *profiles[zone]) for zone, _, _, cluster, _ in result]
    )
    assert list(clusters) == list(
        range(1, min(4, len(set(map(tuple, profiles.values())))) + 1)
    )
    for zone, _, _, cluster, distance in result:
        distances = {
            cluster_id: np.sum((profiles[zone] - rows.mean(axis=0)) ** 2)
            for cluster_id, rows in clusters.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-6


def test_stored_table_history_reports_row_count_per_version(spark, data_dir):
    delivered_counts, reissued_counts = (
        dict(
            select(
                data_dir,
                f"SELECT load_month, count(*) FROM {name} GROUP BY 1 ORDER BY 1",
            )
        )
        for name in ("taxi_trips", "reissued_trips")
    )
    expected_appends = [
        ("append", False, total) for total in np.cumsum(list(delivered_counts.values()))
    ]
    history_df = catalog.stored_table_history(spark, data_dir).orderBy("version_no")
    assert collect_rows(
        history_df.select("operation", "is_current", "total_records")
    ) == [
        *expected_appends,
        ("overwrite", True, sum((delivered_counts | reissued_counts).values())),
    ]
