"""A one-week forecast of each pickup zone's hourly demand."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    hour,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.functions.wallclock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    add_hours,
    hours_between,
    is_weekend,
    timestamp_ntz_lit,
)
from meterhouse.sources.datasets import PICKUP
from meterhouse.sources.scratch import materialize

ZONE = "pu_location_id"

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85

# Smoothing priors: the expected trip count at which a zone's observed counts and the baseline get equal weight.
DAILY_PATTERN_PRIOR = 5
WEEKLY_PATTERN_PRIOR = 200


def forecast_week(
    facts_df: DataFrame, history_start: date, forecast_start: date
) -> DataFrame:
    """Forecast the 168 hours from ``forecast_start`` for each zone with trips since ``history_start``.

    The result has ``hour_start``, ``forecast_trips`` and, for comparison, the ``actual_trips`` from ``facts_df``.

    Each zone's baseline is its share of the citywide weekly pattern. It is scaled by two smoothed, zone-specific
    seasonal factors: one for the hour of day (weekdays and weekends separately), then one for the hour of week.
    Low-volume zones therefore shrink toward the citywide pattern, while high-volume zones keep their own.
    """
    counts_df = materialize(
        _count_by_hour_of_week(facts_df, history_start, forecast_start)
    )
    city_counts_df = counts_df.groupBy("slot").agg(F.sum("past").alias("city_past"))
    zones_df = counts_df.filter("has_history").select(ZONE).distinct()
    grid_df = (
        zones_df.withColumn(
            "slot", explode(sequence(lit(0).cast("bigint"), lit(HOURS_PER_WEEK - 1)))
        )
        .join(counts_df, [ZONE, "slot"], "left")
        .join(city_counts_df, "slot", "left")
        .fillna(0, ["past", "city_past", "actual_trips"])
        .withColumn(
            "hour_start", add_hours(timestamp_ntz_lit(forecast_start), col("slot"))
        )
    )

    zone_window = Window.partitionBy(ZONE)
    day_type_hour_window = Window.partitionBy(
        ZONE, is_weekend(col("hour_start")), hour("hour_start")
    )
    observed = col("past")
    expected = col("expected")
    baseline = col("city_past") * try_divide(
        F.sum(observed).over(zone_window), F.sum("city_past").over(zone_window)
    )
    daily_factor = _smoothed_ratio(
        F.sum(observed).over(day_type_hour_window),
        F.sum(expected).over(day_type_hour_window),
        DAILY_PATTERN_PRIOR,
    )
    weekly_factor = _smoothed_ratio(observed, expected, WEEKLY_PATTERN_PRIOR)
    forecast = zeroifnull(
        try_divide(
            expected * weekly_factor, _sum_week_weights(history_start, forecast_start)
        )
    )
    return (
        grid_df.withColumn("expected", baseline)
        .withColumn("expected", expected * daily_factor)
        .select(ZONE, "hour_start", "actual_trips", forecast.alias("forecast_trips"))
    )


def _count_by_hour_of_week(
    facts_df: DataFrame, history_start: date, forecast_start: date
) -> DataFrame:
    """Count trips per zone and hour of week: decay-weighted history (``past``) and actuals for the forecast week."""
    pickup, offset = col(PICKUP), col("offset")
    in_range = (pickup >= timestamp_ntz_lit(history_start)) & (
        pickup < timestamp_ntz_lit(forecast_start + timedelta(weeks=1))
    )
    df = facts_df.filter(in_range & col(ZONE).isNotNull())
    df = df.groupBy(
        ZONE, hours_between(timestamp_ntz_lit(forecast_start), pickup).alias("offset")
    ).count()
    weight = F.pow(lit(WEEKLY_DECAY), floor((-offset - 1) / HOURS_PER_WEEK))
    return df.groupBy(ZONE, pmod(offset, lit(HOURS_PER_WEEK)).alias("slot")).agg(
        F.sum(when(offset < 0, col("count") * weight)).alias("past"),
        F.sum(when(offset >= 0, col("count"))).alias("actual_trips"),
        bool_or(offset < 0).alias("has_history"),
    )


def _sum_week_weights(history_start: date, forecast_start: date) -> Column:
    """Sum the decay weights of the historical weeks that include each hour-of-week slot."""
    history_hours = (forecast_start - history_start).days * HOURS_PER_DAY
    num_weeks = floor((col("slot") + history_hours) / HOURS_PER_WEEK)
    return (1 - F.pow(lit(WEEKLY_DECAY), num_weeks)) / (1 - WEEKLY_DECAY)


def _smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    return (observed + prior) / (expected + prior)
