"""File listings as DataFrames, so that listing, copying and validation are distributed across executors."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, substr

from meterhouse.sources.file_tasks import LISTING_SCHEMA, list_folders
from meterhouse.sources.frames import create_small_df


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return one row per file at or under ``paths``, including empty files, hidden files and failed-write leftovers.

    The columns are ``root`` (the input path), ``object_path``, ``size_bytes`` and ``modified_at`` (UTC).
    The direct children of each path are listed first, then repartitioned and listed recursively in parallel.
    """
    roots_df = create_small_df(
        spark, [(path, path, None, None) for path in paths], LISTING_SCHEMA
    )
    top_level_df = roots_df.mapInArrow(partial(list_folders, False), LISTING_SCHEMA)
    repartitioned_df = top_level_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.mapInArrow(partial(list_folders, True), LISTING_SCHEMA)


def relative_file_path() -> Column:
    """Return a listed file's path relative to its root, or an empty string if the root is the file itself."""
    return substr(col("object_path"), length("root") + 2)


def is_hidden() -> Column:
    """Return a predicate for files Spark skips when reading the root, such as ``_SUCCESS`` and ``_temporary/*``."""
    return relative_file_path().rlike(r"(\A|/)(\.|_[^/=]*(/|\z))")
