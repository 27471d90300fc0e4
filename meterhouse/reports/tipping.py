"""Reports on tip frequency and tip rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from meterhouse.functions.measures import is_finite
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.reports.metrics import metric_expressions

# Inclusive upper bounds, in miles, of the short and medium distance bands.
SHORT_TRIP_MILES = 2
MEDIUM_TRIP_MILES = 10


def tips_by_payment_and_distance(facts: DataFrame) -> DataFrame:
    """Return tip frequency and mean tip percentage by pickup hour, payment type and distance band."""
    miles = col("trip_distance")
    has_tip = col("tip_amount") > 0
    band = (
        when(miles <= SHORT_TRIP_MILES, "short")
        .when(miles <= MEDIUM_TRIP_MILES, "medium")
        .otherwise("long")
    )
    return facts.groupBy(
        "pickup_hour", "payment_type", band.alias("distance_band")
    ).agg(
        *metric_expressions("trip_count"),
        (count_if(has_tip) / count("*")).alias("tipped_share"),
        *metric_expressions("avg_tip_pct"),
        (avg(when(has_tip, col("tip_pct"))) * 100).alias("tipped_avg_tip_pct"),
    )


def hourly_percentiles(
    facts: DataFrame, percents: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Return exact tip rate percentiles per pickup hour, excluding NaN and infinite tips."""
    percentiles = exact_percentiles(
        facts.filter(is_finite(col("tip_amount"))), ["pickup_hour"], "tip_pct", percents
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")
