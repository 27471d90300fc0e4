"""Warehouse models as DataFrame transformations. The trip models are row-level, so they also support streaming."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    element_at,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    year,
)

from meterhouse.functions.measures import safe_ratio, trip_key
from meterhouse.functions.wallclock import (
    day_name,
    day_of,
    hour_of,
    is_weekend,
    minutes_between,
    period_start,
)
from meterhouse.operators.ranking import max_row_per_key
from meterhouse.plans.rules import (
    ALL_RULES,
    FACT_RULES,
    STAGING_RULES,
    Rule,
    first_failed_rule,
    passes,
)
from meterhouse.sources.datasets import DELIVERY, DROPOFF, PICKUP, TRIP_KEY
from meterhouse.sources.layouts import STRAY_FLAG, Layout

BY_DELIVERY = Layout(DELIVERY, "value")
BY_PICKUP_MONTH = Layout(PICKUP, "month")
BY_PICKUP_DAY = Layout(PICKUP, "day")

# The first and last day of the calendar dimension.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2025, 5, 1)

# The columns of the fact table, in order.
FACT_COLUMNS = (
    PICKUP,
    DROPOFF,
    "pickup_date",
    "pickup_hour",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tip_pct",
    "trip_duration_minutes",
    "fare_per_mile",
    "payment_type",
)


def staged_trips(raw: DataFrame, rules: Sequence[Rule] = STAGING_RULES) -> DataFrame:
    """Return the raw trips with valid timestamps, keeping all columns."""
    return raw.filter(passes(rules))


def enrich_trips(staged: DataFrame, rules: Sequence[Rule] = FACT_RULES) -> DataFrame:
    """Filter staged trips by ``rules`` and add duration, tip as a fraction of the fare, and fare per mile."""
    return staged.filter(passes(rules)).withColumns(
        {
            "trip_duration_minutes": minutes_between(col(PICKUP), col(DROPOFF)),
            "tip_pct": safe_ratio(col("tip_amount"), col("fare_amount")),
            "fare_per_mile": safe_ratio(col("fare_amount"), col("trip_distance")),
        }
    )


def trip_facts(trips: DataFrame) -> DataFrame:
    """Return the raw or staged trips that pass every rule, with all input and fact table columns."""
    pickup = col(PICKUP)
    enriched = enrich_trips(staged_trips(trips))
    return enriched.withColumns(
        {"pickup_date": day_of(pickup), "pickup_hour": hour_of(pickup)}
    )


def fact_rows(trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return fact table rows for raw or staged trips, with the ``also`` columns first. Duplicates are kept."""
    return trip_facts(trips).select(
        *also, *FACT_COLUMNS, *{STRAY_FLAG}.intersection(trips.columns)
    )


def repartition_by_month(trips: DataFrame) -> DataFrame:
    """Prepare trips for a write partitioned by pickup month, in one scan that shuffles about 1% of rows.

    Nearly all trips fall in their delivery month and can be written by the task that reads them. Late-arriving rows and
    clock errors add a few trips from many other months to every input split. These are marked with ``STRAY_FLAG`` so
    the table repartitions them on write. If there is no delivery column, all rows are shuffled.
    """
    if DELIVERY not in trips.columns:
        return BY_PICKUP_MONTH.gather(trips)
    return trips.withColumn(
        STRAY_FLAG, ~BY_PICKUP_MONTH.partition().eqNullSafe(period_start(col(DELIVERY)))
    )


def rejected_trips(raw: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Return the rejected raw trips, each with the ``layer`` and ``reason`` of the first rule it fails."""
    rule_index = col("_fault")
    layers = lit([rule.layer for rule in rules])
    reasons = lit([rule.name for rule in rules])
    rejected = raw.withColumn("_fault", first_failed_rule(rules)).filter(
        rule_index.isNotNull()
    )
    labels = {
        "layer": element_at(layers, rule_index),
        "reason": element_at(reasons, rule_index),
    }
    return rejected.withColumns(labels).drop("_fault")


def unique_trips(facts: DataFrame) -> DataFrame:
    """Deduplicate trips by medallion and pickup time, adding ``trip_key`` and a ``copies`` count.

    Keeps the row from the latest delivery, breaking ties by highest fare. Trips with a null key are dropped.
    """
    sort_columns = [DELIVERY, "fare_amount", "tip_amount", "trip_distance", DROPOFF]
    keyed = facts.dropna(subset=TRIP_KEY)
    keyed = keyed.select(
        *TRIP_KEY, DROPOFF, DELIVERY, "trip_distance", "fare_amount", "tip_amount"
    )
    # This aggregation sorts by key. Pickup time goes first because deliveries are already nearly sorted by it.
    deduplicated = max_row_per_key(
        keyed, [PICKUP, "medallion_id"], sort_columns, count_as="copies"
    )
    return deduplicated.select(trip_key(*map(col, TRIP_KEY)).alias("trip_key"), "*")


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension with one row per day from ``start`` to ``end``, inclusive."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1)
    return _with_date_parts(
        days.select(date_add(lit(start), col("id").cast("int")).alias("date_key"))
    )


def build_covering_calendar(
    facts: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension, extending the date range as needed to cover every pickup date in ``facts``."""
    days = sequence(
        least(F.min("pickup_date"), lit(start)),
        greatest(F.max("pickup_date"), lit(end)),
    )
    return _with_date_parts(
        facts.agg(days.alias("days")).select(explode("days").alias("date_key"))
    )


def _with_date_parts(days: DataFrame) -> DataFrame:
    day = col("date_key")
    return days.withColumns(
        {
            "year": year(day).cast("bigint"),
            "month": month(day).cast("bigint"),
            "day": F.day(day).cast("bigint"),
            "day_name": day_name(day),
            "is_weekend": is_weekend(day),
        }
    )
