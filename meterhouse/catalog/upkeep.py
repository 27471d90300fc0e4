"""Dry-run maintenance plans for all tables in a data lake. No files are modified."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.catalog.commits import TABLE, TABLE_FILE, CommitLog
from meterhouse.functions.wallclock import timestamp_ntz_lit
from meterhouse.lifecycle.compaction import SMALL_FILES_PER_TARGET, TARGET_FILE_BYTES
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import lead_struct, lag_struct, running_sum
from meterhouse.sources.scratch import materialize


def expired_snapshots(log: CommitLog, now: datetime, retention: timedelta) -> DataFrame:
    """Return untagged snapshots older than ``retention``, excluding each table's current snapshot."""
    superseded = log.order.add(log.snapshots, later=lead_struct("version_no")).filter(
        "later IS NOT NULL"
    )
    return superseded.filter(~_is_protected(now - retention)).select(
        "snapshot_id", *TABLE, "version_no", "committed_at"
    )


def expired_files(log: CommitLog, now: datetime, retention: timedelta) -> DataFrame:
    """Return files that are live in an expired snapshot but not in any retained snapshot of any table.

    ``last_version`` is the last table version that referenced the file. A file is ``deletable`` only if it is under
    that table's own directory, which excludes landed files.

    A file is live from an add until its next log entry. Comparing the running count of protected snapshots at those
    two points shows whether one falls in between, without a range join between files and snapshots.
    """
    protected = _is_protected(now - retention).cast("int")
    timeline = log.order.add(
        log.snapshots,
        protected_so_far=running_sum(protected),
        earlier=lag_struct("version_no"),
    )
    timeline = timeline.withColumn(
        "protected_before", col("protected_so_far") - protected
    )
    file_ranges = log.file_order.add(
        log.events(timeline), ending=lead_struct("protected_before", "earlier")
    )
    files = materialize(
        file_ranges.filter("is_add")
        .groupBy(*TABLE_FILE)
        .agg(
            expr(
                "bool_or(ending IS NULL OR ending.protected_before > protected_before) AS needed"
            ),
            expr("max(ending.earlier.version_no) AS last_version"),
            expr("max_by(file_size, version_no) AS file_size"),
        )
    )
    retained_paths = files.filter("needed").select("file_path").distinct()
    return lookup_join(
        files.filter("NOT needed"), retained_paths, ["file_path"], "left_anti"
    ).selectExpr(
        *TABLE_FILE,
        "last_version",
        "file_size",
        "startswith(file_path, 'warehouse/' || table_name || '/') AS deletable",
    )


def find_small_file_partitions(
    log: CommitLog, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return partitions with at least two small live files, and their estimated file counts after compaction."""
    is_small = f"file_size < {target_bytes // SMALL_FILES_PER_TARGET}"
    return (
        log.current_files(["partition_month", "file_size", "record_count"])
        .groupBy(*TABLE, "partition_month")
        .agg(
            expr("count(*) AS live_files"),
            expr(f"count_if({is_small}) AS small_files"),
            expr(f"sum(file_size) FILTER (WHERE {is_small}) AS small_bytes"),
            expr(f"sum(record_count) FILTER (WHERE {is_small}) AS small_records"),
        )
        .filter("small_files > 1")
        .withColumn(
            "target_files",
            expr(f"greatest((small_bytes + {target_bytes - 1}) div {target_bytes}, 1)"),
        )
        .withColumn("files_after", expr("live_files - small_files + target_files"))
    )


def plan_restore_actions(
    log: CommitLog, objects: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the add and remove actions that would restore each table to its latest version committed by ``as_of``.

    ``object_exists`` indicates whether the file is still in storage. Tables created after ``as_of`` produce no rows.
    """
    target_versions = (
        log.snapshots.filter(col("committed_at") <= timestamp_ntz_lit(as_of))
        .groupBy(*TABLE)
        .agg(F.max("version_no").alias("target_version"))
    )
    as_of_filter = "FILTER (WHERE version_no <= target_version)"
    existing_files = objects.selectExpr("object_path AS file_path", "true AS stored")
    return (
        log.events(lookup_join(log.snapshots, target_versions, TABLE, "inner"))
        .groupBy(*TABLE_FILE, "target_version")
        .agg(
            expr("max_by(is_add, version_no) AS live_now"),
            expr("max_by(record_count, version_no) AS records_now"),
            expr(
                f"coalesce(max_by(is_add, version_no) {as_of_filter}, false) AS live_then"
            ),
            expr(f"max_by(record_count, version_no) {as_of_filter} AS records_then"),
        )
        .filter("live_now <> live_then")
        .join(existing_files, "file_path", "left")
        .selectExpr(
            *TABLE_FILE,
            "target_version",
            "if(live_then, 'add', 'remove') AS file_action",
            "if(live_then, records_then, records_now) AS record_count",
            "stored IS NOT NULL AS object_exists",
        )
    )


def estimate_file_skipping(log: CommitLog, start: datetime, end: datetime) -> DataFrame:
    """Estimate how much of each table a query for pickups in ``[start, end)`` must scan, using file min/max stats."""
    skippable = (col("max_pickup") < timestamp_ntz_lit(start)) | (
        col("min_pickup") >= timestamp_ntz_lit(end)
    )
    return (
        log.current_files(["file_size", "min_pickup", "max_pickup"])
        .withColumn("needed", ~skippable.eqNullSafe(True))
        .groupBy(*TABLE)
        .agg(
            expr("count(*) AS live_files"),
            expr("sum(file_size) AS live_bytes"),
            expr("count_if(needed) AS needed_files"),
            expr("sum(if(needed, file_size, 0)) AS needed_bytes"),
        )
        .withColumn(
            "skipped_share", expr("try_divide(live_bytes - needed_bytes, live_bytes)")
        )
    )


def _is_protected(cutoff: datetime) -> Column:
    return (col("committed_at") >= timestamp_ntz_lit(cutoff)) | expr(
        "(array_size(tags) > 0) IS TRUE"
    )
