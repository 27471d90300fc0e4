"""Queries that fit tipping and demand models on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.functions.wallclock import timestamp_ntz_lit
from meterhouse.learning import tips
from meterhouse.learning.clusters import cluster_zones, build_demand_profiles
from meterhouse.learning.forecast import forecast_week
from meterhouse.plans.models import trip_facts
from meterhouse.sources.datasets import PICKUP, TRIP_KEY, read_trips


def tip_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tip share on distance, duration and card payment for each hour of the day."""
    return tips.fit_tip_share_regressions(trip_facts(read_trips(spark, data_dir)))


def tip_propensity(
    spark: SparkSession, data_dir: str, scoring_start: date = date(2025, 4, 1)
) -> DataFrame:
    """Train a tip classifier on card trips before ``scoring_start`` and score the remaining card trips."""
    trips_df = tips.get_card_trips(trip_facts(read_trips(spark, data_dir)))
    in_scoring_period = col(PICKUP) >= timestamp_ntz_lit(scoring_start)
    scored_df = tips.with_tip_probability(
        trips_df.filter(~in_scoring_period), trips_df.filter(in_scoring_period)
    )
    return scored_df.select(
        *TRIP_KEY, "trip_distance", "fare_amount", "tipped", "tip_probability"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2025, 1, 1),
    forecast_start: date = date(2025, 4, 24),
) -> DataFrame:
    """Forecast one week of hourly demand per pickup zone from the preceding weeks, with actuals for comparison."""
    return forecast_week(
        trip_facts(read_trips(spark, data_dir)), history_start, forecast_start
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by their hourly demand profiles."""
    return cluster_zones(build_demand_profiles(trip_facts(read_trips(spark, data_dir))))
