"""Metric and dimension definitions for the trip facts, shared by all reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    grouping,
    lit,
    nullif,
    when,
)

from meterhouse.functions.wallclock import day_name, is_weekend, month_of


@dataclass(frozen=True)
class Metric:
    """Sum or per-trip mean of a SQL expression, times ``scale``. The expression must be non-null for every fact row."""

    term: str
    is_mean: bool = False
    scale: int = 1

    def value(self, total: Column, trip_count: Column) -> Column:
        """Compute the metric from the sum of ``term`` and the trip count."""
        return (total / trip_count if self.is_mean else total) * self.scale


METRICS = {
    "trip_count": Metric("1"),
    # Revenue includes fares only, not tips or surcharges.
    "total_revenue": Metric("fare_amount"),
    "total_tips": Metric("tip_amount"),
    "avg_trip_distance": Metric("trip_distance", is_mean=True),
    # Mean of per-trip tip rates, which differs from total tips divided by total fares.
    "avg_tip_pct": Metric("tip_pct", is_mean=True, scale=100),
    "avg_duration_minutes": Metric("trip_duration_minutes", is_mean=True),
    "avg_fare_per_mile": Metric("fare_per_mile", is_mean=True),
}

DATE_DIMENSIONS: dict[str, Callable[[Column], Column]] = {
    "pickup_month": month_of,
    "day_name": day_name,
    "is_weekend": is_weekend,
}


def metric_expressions(*names: str) -> list[Column]:
    """Return the aggregate expressions for the named metrics."""
    return [
        metric.value(F.sum(expr(metric.term)), count("*")).alias(name)
        for name, metric in _resolve_metrics(names)
    ]


def metric_cube(
    facts: DataFrame, metric_names: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute metrics for every subset of ``dimensions``, labeled in ``grouped_by`` (``total`` for the grand total).

    Each dimension is a fact column or one of ``DATE_DIMENSIONS``. Trips are pre-aggregated at the finest grain, so
    only the aggregated rows are expanded across the grouping sets.
    """
    metrics = _resolve_metrics(metric_names)
    if unknown := set(dimensions) - DATE_DIMENSIONS.keys() - set(facts.columns):
        raise ValueError(f"Unknown dimensions: {sorted(unknown)}")
    derived = {
        name: derive(col("pickup_date"))
        for name, derive in DATE_DIMENSIONS.items()
        if name in dimensions
    }
    sums = (
        facts.withColumns(derived)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("_trips"),
            *(F.sum(expr(metric.term)).alias(name) for name, metric in metrics),
        )
    )
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    cube = (sums.cube(*dimensions) if dimensions else sums).agg(
        coalesce(nullif(grouping_label, lit("")), lit("total")).alias("grouped_by"),
        *(
            metric.value(F.sum(name), F.sum("_trips")).alias(name)
            for name, metric in metrics
        ),
    )
    return cube.select("grouped_by", *dimensions, *metric_names)


def _resolve_metrics(names: Sequence[str]) -> list[tuple[str, Metric]]:
    if unknown := set(names) - METRICS.keys():
        raise ValueError(
            f"Unknown metrics: {sorted(unknown)}; choose from {list(METRICS)}"
        )
    return [(name, METRICS[name]) for name in names]
