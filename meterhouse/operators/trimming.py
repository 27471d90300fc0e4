"""Iterative outlier removal (sigma clipping)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    sqrt,
)

from meterhouse.operators.joins import lookup_join
from meterhouse.sources.scratch import LoopState, materialize

# Prevents rounding error from removing a value that lies exactly on the threshold.
TOLERANCE = 1e-9


def trim_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    n_sigma: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Return trimmed statistics per group: ``row_count``, ``kept_count``, ``passes``, ``mean``, ``low`` and ``high``.

    Each pass removes values more than ``n_sigma`` population standard deviations from the mean of the remaining
    values. ``passes`` counts the passes that removed something. The remaining values always form a range, so the loop
    state is one row per group, and each pass scans the distinct values instead of the input rows.
    """

    def is_outlier(name: str) -> Column:
        return F.abs(col(name) - col("mean")) > n_sigma * col("deviation") + TOLERANCE

    value_counts = materialize(
        df.groupBy(*keys, col(column).alias("value")).agg(count("*").alias("weight"))
    )
    counters = {"row_count": col("kept_count"), "passes": lit(0).cast("bigint")}
    state = LoopState()
    stats = state.replace(_weighted_stats(value_counts, keys).withColumns(counters))
    has_outliers = is_outlier("low") | is_outlier("high")
    is_inlier = expr("value BETWEEN low AND high") & ~is_outlier("value")
    for _ in range(max_passes):
        unconverged = stats.filter(has_outliers).withColumn("passes", col("passes") + 1)
        if unconverged.isEmpty():
            break
        inliers = lookup_join(
            value_counts, unconverged, keys, "inner", nulls_match=True
        ).filter(is_inlier)
        stats = state.replace(
            stats.filter(~has_outliers).unionByName(
                _weighted_stats(inliers, [*keys, *counters])
            )
        )
    return stats.select(
        *keys, "row_count", "kept_count", "passes", "mean", "low", "high"
    )


def _weighted_stats(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, range, mean and population standard deviation of weighted values."""
    value, weight = col("value"), col("weight")
    mean = F.sum(weight * value) / F.sum(weight)
    # Spark accumulates covariances around running means, so unlike a sum of squares this is numerically stable when
    # the spread is tiny relative to the mean.
    variance = (
        covar_pop(weight * value, value) - mean * covar_pop(weight, value)
    ) / avg(weight)
    return value_counts.groupBy(*keys).agg(
        F.sum(weight).alias("kept_count"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        least(greatest(mean, F.min(value)), F.max(value)).alias("mean"),
        sqrt(greatest(variance, lit(0.0))).alias("deviation"),
    )
