"""Select the top-ranked rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the row with the greatest ``by`` values for each key, optionally with the key's row count.

    The remaining columns break ties, so the result is deterministic across task retries. Using an aggregation instead
    of a window reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    sort_columns = [*by, *(name for name in df.columns if name not in (*keys, *by))]
    counts = [count("*").alias(count_as)] if count_as else []
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_winner"), *counts
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return max_rows.select(*columns, *([count_as] if count_as else []))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_as: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark also applies the group limit before the shuffle."""
    ranked = df.withColumn(
        rank_as, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_as) <= n).withColumn(
        rank_as, col(rank_as).cast("bigint")
    )
