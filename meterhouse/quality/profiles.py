"""Data profiles that summarize the trip tables and show where rows are filtered out."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from meterhouse.functions.wallclock import month_of, months_between, period_start
from meterhouse.plans.rules import ALL_RULES, FIRST_FACT_YEAR, Rule
from meterhouse.sources.datasets import DELIVERY, DROPOFF, PICKUP
from meterhouse.sources.frames import create_small_df

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14

# Relative rank error is at most 1 / QUANTILE_ACCURACY from the sketch, plus 1 / QUANTILE_STEPS from discretization.
QUANTILE_ACCURACY, QUANTILE_STEPS = 5_000, 2_000

# Sketches are merged in two stages. This is the number of tasks per group in the first stage.
SKETCHES_PER_MERGE = 1_000


def row_counts(
    spark: SparkSession, layers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Count the rows in each layer. A failed read is reported in ``error`` and does not stop the other layers.

    Layers that share a reader are counted once.
    """
    results = []
    cached_count = cache(lambda reader: reader().count())
    for layer, reader in layers.items():
        try:
            results.append((layer, cached_count(reader), True, None))
        except (
            PySparkException,
            Py4JJavaError,
            LookupError,
            OSError,
            ValueError,
        ) as error:
            results.append((layer, None, False, f"{type(error).__name__}: {error}"))
    return create_small_df(
        spark, results, "layer string, row_count bigint, readable boolean, error string"
    )


def value_ranges(trips: DataFrame) -> DataFrame:
    """Return one row with the min and max fare, distance, tip and pickup time, and counts of invalid values."""
    return trips.selectExpr(
        "count(*) AS row_count",
        "min(fare_amount) AS min_fare",
        "max(fare_amount) AS max_fare",
        "min(trip_distance) AS min_dist",
        "max(trip_distance) AS max_dist",
        "min(tip_amount) AS min_tip",
        "max(tip_amount) AS max_tip",
        "sum(if(fare_amount <= 0, 1, 0)) AS zero_or_neg_fare_count",
        "sum(if(trip_distance <= 0, 1, 0)) AS zero_dist_count",
        "sum(if(tip_amount < 0, 1, 0)) AS neg_tip_count",
        f"min({PICKUP}) AS min_pickup",
        f"max({PICKUP}) AS max_pickup",
        f"count_if({PICKUP} < TIMESTAMP_NTZ '{FIRST_FACT_YEAR}-01-01') AS before_{FIRST_FACT_YEAR}_count",
    )


def earliest_negative_duration_trips(trips: DataFrame, size: int = 20) -> DataFrame:
    """Return the pickup and dropoff times of the earliest ``size`` trips with a negative duration."""
    return (
        trips.filter(col(PICKUP) > col(DROPOFF))
        .select(PICKUP, DROPOFF)
        .orderBy(PICKUP, DROPOFF)
        .limit(size)
    )


def rule_funnel(raw: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """For each delivery and cleaning rule, count the rows that violate it, are first rejected by it, and remain.

    Each row's violations are encoded as a bitmask, and rows are pre-aggregated by bitmask.
    """
    violation_mask = sum(
        shiftleft(rule.is_broken().cast("bigint"), bit)
        for bit, rule in enumerate(rules)
    )
    return (
        raw.groupBy(DELIVERY, violation_mask.alias("faults"))
        .agg(count("*").alias("trips"))
        .select(
            "*", posexplode(lit([rule.name for rule in rules])).alias("bit", "rule")
        )
        .withColumn("faults_so_far", expr("faults & (shiftleft(2L, bit) - 1)"))
        .groupBy(DELIVERY, expr("bit + 1L AS rule_no"), "rule")
        .agg(
            expr("sum(getbit(faults, bit) * trips) AS matching_rows"),
            expr(
                "sum(if(faults_so_far = shiftleft(1L, bit), trips, 0)) AS removed_rows"
            ),
            expr("sum(if(faults_so_far = 0, trips, 0)) AS remaining_rows"),
        )
    )


def pickup_months_by_delivery(raw: DataFrame) -> DataFrame:
    """Return the row count, share of the delivery and lateness in months for each delivery and pickup month."""
    counts = raw.groupBy(DELIVERY, month_of(col(PICKUP)).alias("pickup_month")).agg(
        count("*").alias("row_count")
    )
    return counts.withColumns(
        {
            "share": col("row_count")
            / F.sum("row_count").over(Window.partitionBy(DELIVERY)),
            "months_late": months_between(
                col("pickup_month"), period_start(col(DELIVERY))
            ),
        }
    )


def estimate_quantiles(
    trips: DataFrame,
    measures: Sequence[str],
    percents: Sequence[int],
    tasks_per_merge: int = SKETCHES_PER_MERGE,
) -> DataFrame:
    """Estimate quantiles of each measure per delivery using mergeable sketches. Nulls and NaN are ignored.

    Sketches are merged in groups of ``tasks_per_merge`` tasks and reduced to evenly spaced quantiles, weighted by the
    group's value count. Estimates are selected from these weighted quantiles, so no single task merges all sketches.
    """
    fractions = expr(
        f"array({', '.join(f'{(step + 1) / QUANTILE_STEPS}D' for step in range(QUANTILE_STEPS))})"
    )

    def summarize_measure(measure: str) -> Column:
        value = when(~isnan(measure), col(measure).cast("double"))
        quantiles = percentile_approx(value, fractions, QUANTILE_ACCURACY)
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("weight"),
            quantiles.alias("steps"),
        )

    by_measure = Window.partitionBy(DELIVERY, "measure")
    running_weight, total_weight = (
        F.sum("weight").over(window)
        for window in (by_measure.orderBy("step"), by_measure)
    )
    return (
        trips.withColumn("_tasks", _merge_group(tasks_per_merge))
        .groupBy(DELIVERY, "_tasks")
        .agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select(DELIVERY, inline("summaries"))
        .select(DELIVERY, "measure", "weight", explode("steps").alias("step"))
        .withColumns({"reached": running_weight, "total": total_weight})
        .withColumn("percent", explode(lit(list(percents)).cast("array<bigint>")))
        .filter("100 * reached >= percent * total")
        .groupBy(DELIVERY, "measure", "percent")
        .agg(
            expr(f"max(total) div {QUANTILE_STEPS} AS value_count"),
            F.min("step").alias("estimate"),
        )
    )


def estimate_distinct_counts(
    trips: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each named key per delivery, plus an ``all`` row for the whole table.

    Keys containing a null are ignored. The overall estimate merges the per-delivery sketches to avoid a second scan.
    """

    def build_sketch(columns: Sequence[str]) -> Column:
        all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), SKETCH_BITS)

    sketches = (
        trips.withColumn("_tasks", _merge_group(SKETCHES_PER_MERGE))
        .groupBy(DELIVERY, "_tasks")
        .agg(
            count("*").alias("row_count"),
            *(build_sketch(columns).alias(name) for name, columns in keys.items()),
        )
        .groupBy(DELIVERY)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in keys),
        )
    )
    overall = sketches.agg(
        lit("all").alias(DELIVERY),
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    return sketches.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in keys}
    )


def _merge_group(tasks_per_merge: int) -> Column:
    return floor(spark_partition_id() / tasks_per_merge)
