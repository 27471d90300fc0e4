"""Row-level comparison of two copies of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two sides, with ``left_count`` and ``right_count``.

    Null equals null, NaN equals NaN and 0.0 equals -0.0. A single aggregation computes the diff in both directions.
    """
    combined = left.withColumn("_on_left", lit(True)).unionByName(
        right.withColumn("_on_left", lit(False))
    )
    return (
        combined.groupBy(*left.columns)
        .agg(
            expr("count_if(_on_left) AS left_count"),
            expr("count_if(NOT _on_left) AS right_count"),
        )
        .filter("left_count <> right_count")
    )
