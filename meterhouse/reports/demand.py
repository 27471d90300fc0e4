"""Trip demand reports by time and location.

Each report aggregates trips first. Window functions then run over calendar days, hours of the week or other
aggregated rows, so a busy zone or hour does not cause data skew.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, rank, try_divide

from meterhouse.functions.wallclock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    add_hours,
    day_name,
    hour_of_week,
    timestamp_ntz_lit,
)
from meterhouse.operators.ranking import top_n_per_group
from meterhouse.reports.metrics import metric_expressions
from meterhouse.sources.datasets import PICKUP

_REFERENCE_MONDAY = date(2024, 1, 1)
_NO_TRIP_DEFAULTS = {"trip_count": 0, "total_revenue": 0.0}


def demand_by_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return trip, revenue and tip metrics for every calendar day, with a trailing seven-day trip count."""
    by_date = facts.groupBy(col("pickup_date").alias("date_key"))
    return (
        calendar.select("date_key", "day_name", "is_weekend")
        .join(
            by_date.agg(
                *metric_expressions("trip_count", "total_revenue", "avg_tip_pct")
            ),
            "date_key",
            "left",
        )
        .fillna(_NO_TRIP_DEFAULTS)
        .withColumn(
            "trips_7d",
            F.sum("trip_count").over(Window.orderBy("date_key").rowsBetween(-6, 0)),
        )
    )


def demand_by_hour_of_week(facts: DataFrame) -> DataFrame:
    """Return trip, revenue and tip metrics for all 168 hours of the week, with share of daily trips and demand rank."""
    by_hour = facts.groupBy(hour_of_week(col(PICKUP)).alias("id"))
    hour_spine = facts.sparkSession.range(
        0, HOURS_PER_WEEK, numPartitions=1
    ).withColumns(
        {
            "day_name": day_name(
                add_hours(timestamp_ntz_lit(_REFERENCE_MONDAY), col("id"))
            ),
            "pickup_hour": col("id") % HOURS_PER_DAY,
        }
    )
    return (
        hour_spine.join(
            by_hour.agg(
                *metric_expressions("trip_count", "total_revenue", "avg_tip_pct")
            ),
            "id",
            "left",
        )
        .drop("id")
        .fillna(_NO_TRIP_DEFAULTS)
        .withColumn(
            "day_share",
            try_divide(
                "trip_count", F.sum("trip_count").over(Window.partitionBy("day_name"))
            ),
        )
        .withColumn(
            "demand_rank",
            rank().over(Window.orderBy(desc("trip_count"))).cast("bigint"),
        )
    )


def peak_hours(facts: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` busiest hours of the day in each pickup zone, breaking ties by earliest hour."""
    zone_key = "pu_location_id"
    hourly_metrics = (
        facts.filter(col(zone_key).isNotNull())
        .groupBy(zone_key, "pickup_hour")
        .agg(*metric_expressions("trip_count", "total_revenue"))
        .withColumn(
            "zone_share",
            col("trip_count") / F.sum("trip_count").over(Window.partitionBy(zone_key)),
        )
    )
    return (
        top_n_per_group(
            hourly_metrics,
            [zone_key],
            [desc("trip_count"), asc("pickup_hour")],
            n,
            "peak_rank",
        )
        .join(
            zones.select(col("location_id").alias(zone_key), "zone_name"),
            zone_key,
            "left",
        )
        .select(
            zone_key,
            "peak_rank",
            "zone_name",
            "pickup_hour",
            "trip_count",
            "total_revenue",
            "zone_share",
        )
    )


def top_routes(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` busiest pickup/dropoff zone pairs per hour of the day, breaking ties by lowest zone IDs."""
    route_key = ["pu_location_id", "do_location_id"]
    metric_names = [
        "trip_count",
        "total_revenue",
        "avg_duration_minutes",
        "avg_fare_per_mile",
    ]
    routes = (
        facts.dropna(subset=route_key)
        .groupBy("pickup_hour", *route_key)
        .agg(*metric_expressions(*metric_names))
    )
    ranked = top_n_per_group(
        routes,
        ["pickup_hour"],
        [desc("trip_count"), *map(asc, route_key)],
        n,
        "route_rank",
    )
    return ranked.select("pickup_hour", "route_rank", *route_key, *metric_names)
