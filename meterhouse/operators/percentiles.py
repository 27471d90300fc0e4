"""Exact percentiles that, unlike Spark's ``percentile``, avoid collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    signum,
    when,
)

from meterhouse.operators.joins import lookup_join
from meterhouse.sources.scratch import materialize

# The smallest positive double is 2 ** -1074, so this offset makes the log2 of any nonzero magnitude positive.
_LOG_OFFSET = 1075

# Buckets per power of two. Each histogram level has at most a few million entries, regardless of the values.
_COARSE, _FINE = 2**9, 2**30


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``value_count`` and a ``p<percent>`` column for each requested percent (1 to 100).

    Uses the nearest-rank method without interpolation: percentile P of n values has rank ``ceil(P * n / 100)`` in
    ascending order. Values must be finite and non-null. They are counted by coarse bucket, then by fine bucket within
    the coarse bucket containing the target rank, and finally by distinct value within that fine bucket.
    """
    value = col("value")
    counts = materialize(
        df.groupBy(*keys, col(column).alias("value")).agg(count("*").alias("weight"))
    )
    counts = counts.withColumns(
        {"coarse": _bucket(value, _COARSE), "fine": _bucket(value, _FINE)}
    )

    histogram = (
        counts.groupBy(*keys, "coarse")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("value_count", F.sum("weight").over(Window.partitionBy(*keys)))
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("position", expr("(percent * value_count + 99) div 100"))
    )
    target_buckets = _narrow_to_target_buckets(histogram, keys, "coarse")
    for parent_level, child_level in (("coarse", "fine"), ("fine", "value")):
        histogram = (
            lookup_join(
                counts,
                materialize(target_buckets),
                [*keys, parent_level],
                "inner",
                nulls_match=True,
            )
            .groupBy(*keys, "value_count", "percent", "position", child_level)
            .agg(F.sum("weight").alias("weight"))
        )
        target_buckets = _narrow_to_target_buckets(histogram, keys, child_level)

    percentile_cols = [
        F.max(when(col("percent") == percent, value)).alias(f"p{percent}")
        for percent in percents
    ]
    return target_buckets.groupBy(*keys, "value_count").agg(*percentile_cols)


def _bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    return when(value == 0, 0).otherwise(
        floor(signum(value) * (log2(F.abs(value)) + _LOG_OFFSET) * resolution)
    )


def _narrow_to_target_buckets(
    histogram: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Keep the bucket containing each target rank, and make the rank relative to the start of that bucket."""
    rank_offset = F.sum("weight").over(
        Window.partitionBy(*keys, "percent").orderBy(bucket_col)
    ) - col("weight")
    relative_ranks = histogram.withColumn("position", col("position") - rank_offset)
    return relative_ranks.filter("position BETWEEN 1 AND weight").drop("weight")
