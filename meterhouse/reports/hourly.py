"""Demand, revenue and tipping by hour of day, the warehouse's primary report."""

from collections.abc import Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from meterhouse.functions.wallclock import HOURS_PER_DAY
from meterhouse.operators.rewrite import replace_partitions
from meterhouse.plans.models import BY_DELIVERY, trip_facts
from meterhouse.reports.metrics import metric_expressions
from meterhouse.sources.datasets import DELIVERY
from meterhouse.sources.tables import VersionedTable


def hourly_report(facts: DataFrame) -> DataFrame:
    """Return trip count, fare revenue rounded to cents and mean tip percentage per pickup hour, sorted by hour."""
    return _report_from_sums(_hourly_sums(facts))


def sampled_hourly_demand(
    raw: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate trips and revenue for all 24 hours by sampling each fact row with probability ``1 / scale_factor``."""
    sample = (
        trip_facts(raw)
        .select("pickup_hour", "fare_amount")
        .sample(1 / scale_factor, seed)
    )
    sample_metrics = sample.groupBy("pickup_hour").agg(
        *metric_expressions("trip_count", "total_revenue")
    )
    hour_spine = raw.sparkSession.range(0, HOURS_PER_DAY, numPartitions=1).toDF(
        "pickup_hour"
    )
    return (
        hour_spine.join(sample_metrics, "pickup_hour", "left")
        .fillna(0)
        .selectExpr(
            "pickup_hour",
            "trip_count AS sampled_trips",
            f"trip_count * {scale_factor} AS est_trips",
            f"total_revenue * {scale_factor} AS est_revenue",
        )
    )


class HourlySummary:
    """Hourly aggregates stored per delivery, so the report updates incrementally without rereading other deliveries."""

    SCHEMA = f"{DELIVERY} string, pickup_hour bigint, trips bigint, fares double, tip_shares double"

    def __init__(self, table: VersionedTable):
        self.table = table.create(StructType.fromDDL(self.SCHEMA), BY_DELIVERY)

    def take_in(self, delivery: str, facts: DataFrame, **commit_options) -> None:
        """Overwrite the delivery's partition with hourly aggregates of ``facts``, or clear it if ``facts`` is empty."""
        sums = _hourly_sums(facts).withColumn(DELIVERY, lit(delivery))
        replace_partitions(
            self.table, sums, BY_DELIVERY, also_clear={delivery}, **commit_options
        )

    def report(self, deliveries: Set[str] | None = None) -> DataFrame:
        """Return the hourly report for the given deliveries (default: all stored deliveries)."""
        sums = self.table.read()
        return _report_from_sums(
            sums if deliveries is None else sums.filter(BY_DELIVERY.within(deliveries))
        )


def _hourly_sums(facts: DataFrame) -> DataFrame:
    return facts.groupBy("pickup_hour").agg(
        count("*").alias("trips"),
        F.sum("fare_amount").alias("fares"),
        F.sum("tip_pct").alias("tip_shares"),
    )


def _report_from_sums(sums: DataFrame) -> DataFrame:
    hourly_metrics = sums.groupBy("pickup_hour").agg(
        expr("sum(trips) AS trip_count"),
        expr("round(sum(fares), 2) AS total_revenue"),
        expr("round(sum(tip_shares) / sum(trips) * 100, 1) AS avg_tip_pct"),
    )
    return hourly_metrics.orderBy("pickup_hour")
