"""Monitors that detect stale, missing or duplicated data.

Trips are aggregated first, so window functions run over only one row per month or day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from meterhouse.functions.wallclock import (
    period_start,
    seconds_between,
    timestamp_ntz_lit,
)
from meterhouse.plans.models import calendar
from meterhouse.plans.rules import ALL_RULES, STAGING_RULES, passes
from meterhouse.sources.datasets import DELIVERY, PICKUP

# Alert threshold for the fraction of a delivery's rows rejected by the cleaning rules.
MAX_REJECTED_SHARE = 0.1


def measure_freshness(
    raw: DataFrame, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return each delivery's row count, change from the previous delivery, and age of its latest trip at month end.

    Pickups after month end are counted separately, so a bad timestamp cannot make a delivery look fresh.
    """
    pickup, delivery = col(PICKUP), col(DELIVERY)
    as_of = add_months(period_start(delivery), 1).cast("timestamp_ntz")
    # Pre-aggregate into daily buckets that end at midnight inclusive, so no bucket spans a month-end cutoff.
    daily_stats = raw.groupBy(
        delivery, expr(f"CAST({PICKUP} - INTERVAL 1 MICROSECOND AS date)")
    ).agg(count("*").alias("trips"), F.max(pickup).alias("newest"))
    delivery_stats = (
        daily_stats.withColumn("as_of", as_of)
        .groupBy(delivery, "as_of")
        .agg(
            expr("sum(trips) AS row_count"),
            expr("sum(if(newest > as_of, trips, 0)) AS future_rows"),
            expr("max(newest) FILTER (WHERE newest <= as_of) AS newest_pickup"),
        )
    )
    age = seconds_between(col("newest_pickup"), col("as_of"))
    return delivery_stats.select(
        delivery,
        "as_of",
        "row_count",
        (col("row_count") - lag("row_count").over(Window.orderBy(delivery))).alias(
            "row_change"
        ),
        "future_rows",
        "newest_pickup",
        age.alias("age_seconds"),
        coalesce(age <= max_age.total_seconds(), lit(False)).alias("is_fresh"),
    )


def volume_alerts(
    facts: DataFrame, start: date, end: date, weeks: int = 4, tolerance: float = 0.5
) -> DataFrame:
    """Compare each day's trip count with the mean for the same weekday over the preceding ``weeks`` weeks.

    ``status`` is low or high when the relative deviation exceeds ``tolerance``, and unknown without enough history.
    """
    in_period = (col(PICKUP) >= timestamp_ntz_lit(start)) & (
        col(PICKUP) < timestamp_ntz_lit(end + timedelta(days=1))
    )
    daily_counts = (
        facts.filter(in_period)
        .groupBy("pickup_date")
        .agg(count("*").alias("trip_count"))
    )
    date_spine = calendar(facts.sparkSession, start, end).selectExpr(
        "date_key AS pickup_date", "day_name"
    )
    lookback = (
        Window.partitionBy("day_name").orderBy("pickup_date").rowsBetween(-weeks, -1)
    )
    trip_count = col("trip_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "unknown")
        .when(trip_count < baseline * (1 - tolerance), "low")
        .when(trip_count > baseline * (1 + tolerance), "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, "pickup_date", "left")
        .fillna({"trip_count": 0})
        .withColumn(
            "baseline",
            when(count("*").over(lookback) == weeks, avg(trip_count).over(lookback)),
        )
        .select("pickup_date", trip_count, baseline, status.alias("status"))
    )


def rejection_rates(
    raw: DataFrame, max_rejected_share: float = MAX_REJECTED_SHARE
) -> DataFrame:
    """Count rows reaching each layer per delivery and vendor, and set ``alert`` if the rejection rate is too high."""
    return (
        raw.groupBy(DELIVERY, "vendor_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(passes(STAGING_RULES)).alias("staging_rows"),
            count_if(passes(ALL_RULES)).alias("fact_rows"),
        )
        .withColumn("rejected_share", expr("(raw_rows - fact_rows) / raw_rows"))
        .withColumn("alert", col("rejected_share") > max_rejected_share)
    )
