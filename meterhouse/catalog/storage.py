"""Object store inventory and reconciliation against table metadata.

``objects`` is a listing with a unique ``object_path``, ``size_bytes`` and ``modified_at``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from meterhouse.catalog.commits import TABLE_FILE, CommitLog
from meterhouse.functions.paths import (
    extract_table_subdir,
    extract_bucket,
    extract_table_name,
)
from meterhouse.functions.wallclock import timestamp_ntz_lit

# Maps a path suffix to its file type.
KIND_BY_SUFFIX = {".metadata.json": "metadata", ".avro": "manifest", ".parquet": "data"}


def build_inventory(objects: DataFrame) -> DataFrame:
    """Return the object count, total bytes, latest modification time and max path per bucket, table and file type."""
    path = col("object_path")
    kind = coalesce(
        *(when(path.endswith(suffix), kind) for suffix, kind in KIND_BY_SUFFIX.items()),
        lit("other")
    )
    return objects.groupBy(
        extract_bucket(path).alias("bucket"),
        extract_table_name(path).alias("table_name"),
        kind.alias("kind"),
    ).agg(
        count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("newest_modified"),
        F.max(path).alias("last_path"),
    )


def find_orphan_files(
    objects: DataFrame, log: CommitLog, listed_at: datetime, min_age: timedelta
) -> DataFrame:
    """Return objects in the warehouse's data directories that no snapshot has ever referenced.

    Objects newer than ``min_age`` at listing time are excluded, as their commit may still be in progress.
    """
    path = col("object_path")
    in_data_dir = path.startswith("warehouse/") & path.rlike(r"\Awarehouse/[^/]+/data/")
    candidates = objects.filter(
        in_data_dir & (col("modified_at") < timestamp_ntz_lit(listed_at - min_age))
    )
    referenced = log.events().selectExpr("file_path AS object_path").distinct()
    return candidates.join(referenced, "object_path", "left_anti").select(
        path, extract_table_name(path).alias("table_name"), "size_bytes", "modified_at"
    )


def damaged_files(objects: DataFrame, log: CommitLog) -> DataFrame:
    """Return currently live files that are missing from the object store or whose size differs from the log."""
    object_sizes = objects.selectExpr("object_path AS file_path", "size_bytes")
    return (
        log.current_files(["record_count", "file_size"])
        .join(object_sizes, "file_path", "left")
        .filter("NOT size_bytes <=> file_size")
        .withColumn(
            "problem", expr("if(size_bytes IS NULL, 'missing', 'size_mismatch')")
        )
        .select(*TABLE_FILE, "problem", "record_count", "file_size", "size_bytes")
    )


def summarize_storage_usage(objects: DataFrame, log: CommitLog) -> DataFrame:
    """Return each table's object count and total bytes by ``usage``: live, history, metadata or unreferenced."""
    path = col("object_path")
    logged_files = log.last_events().selectExpr("file_path AS object_path", "is_add")
    usage = (
        when(col("live"), "live")
        .when(col("live").isNotNull(), "history")
        .when(extract_table_subdir(path) == "metadata", "metadata")
        .otherwise("unreferenced")
    )
    table_bytes = F.sum("total_bytes").over(Window.partitionBy("table_name"))
    return (
        objects.unionByName(logged_files, allowMissingColumns=True)
        .groupBy(path)
        .agg(F.max("size_bytes").alias("size_bytes"), bool_or("is_add").alias("live"))
        .filter("size_bytes IS NOT NULL")
        .groupBy(extract_table_name(path).alias("table_name"), usage.alias("usage"))
        .agg(count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn("byte_share", try_divide("total_bytes", table_bytes))
    )
