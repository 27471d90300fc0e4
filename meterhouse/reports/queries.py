"""Demand, revenue and tipping reports, computed from a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from meterhouse.plans.models import calendar, trip_facts
from meterhouse.plans.rules import CHECKED_COLUMNS
from meterhouse.reports import demand, hourly, tipping
from meterhouse.reports.editions import ingest_and_publish_reports
from meterhouse.reports.metrics import metric_cube
from meterhouse.sources.datasets import DELIVERY, read_input, read_trips
from meterhouse.sources.scratch import RunFolder
from meterhouse.sources.warehouse import Warehouse


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, revenue and tipping by hour of day."""
    return hourly.hourly_report(_load_facts(spark, data_dir))


def approx_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand and revenue by hour of day from a 10% random sample of trips, for quick exploration."""
    return hourly.sampled_hourly_demand(read_trips(spark, data_dir))


def metrics_by(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = (
        "trip_count",
        "total_revenue",
        "avg_trip_distance",
        "avg_tip_pct",
    ),
    dimensions: Sequence[str] = ("pickup_month", "is_weekend", "payment_type"),
) -> DataFrame:
    """Compute the named metrics, such as total revenue, for every combination of the given dimensions."""
    return metric_cube(_load_facts(spark, data_dir), metrics, dimensions)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, revenue and tipping for each day of the calendar dimension, with a trailing 7-day trip count."""
    return demand.demand_by_day(_load_facts(spark, data_dir), calendar(spark))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand and revenue by weekday and hour to identify weekly peaks."""
    return demand.demand_by_hour_of_week(_load_facts(spark, data_dir))


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three busiest hours of the day in each pickup zone."""
    return demand.peak_hours(
        _load_facts(spark, data_dir), read_input(spark, data_dir, "taxi_zones")
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten busiest routes between zones in each hour of the day, with revenue, duration and fare per mile."""
    return demand.top_routes(_load_facts(spark, data_dir))


def tipping_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tipping by payment type and trip distance for each hour of the day."""
    return tipping.tips_by_payment_and_distance(_load_facts(spark, data_dir))


def hourly_tip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tip rate percentiles by hour. Unlike the mean, these are robust to outliers."""
    return tipping.hourly_percentiles(_load_facts(spark, data_dir))


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_facts(read_trips(spark, data_dir))
