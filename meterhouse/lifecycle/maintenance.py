"""Scheduled table maintenance: compaction, version expiration, and detection of expired and orphan files."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from meterhouse.functions.paths import extract_parent_dir
from meterhouse.functions.wallclock import timestamp_ntz_lit
from meterhouse.lifecycle.compaction import TARGET_FILE_BYTES, compact
from meterhouse.lifecycle.inspection import get_partition_sizes
from meterhouse.sources.files import is_hidden, list_files
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.scratch import RunFolder
from meterhouse.sources.tables import VersionedTable, utc_now

# Auxiliary files that Hadoop writes alongside the data: _SUCCESS markers and CRC checksums.
_AUXILIARY_FILE_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc)\z"


@dataclass(frozen=True)
class MaintenancePolicy:
    """Compaction and retention settings for table maintenance.

    Attributes:
        target_file_bytes: Target file size when compacting small files.
        retention: How long a version stays readable after it is superseded.
        min_orphan_age: Minimum age for an unreferenced file to count as an orphan rather than an in-progress write.
    """

    target_file_bytes: int = TARGET_FILE_BYTES
    retention: timedelta = timedelta(days=30)
    min_orphan_age: timedelta = timedelta(days=3)


@dataclass(frozen=True)
class MaintenanceReport:
    """Per-partition file counts and sizes before and after a maintenance run, and the files eligible for deletion."""

    partitions: DataFrame
    removable_files: DataFrame


def maintain(
    table: VersionedTable,
    policy: MaintenancePolicy,
    now: datetime | None = None,
    owner: RunFolder | None = None,
) -> MaintenanceReport:
    """Compact a table, expire its old versions, and list the files in its directory that are no longer needed.

    Both parts of the report are stored under the table's ``maintenance`` directory. The listed files are deleted
    only if the table is inside the ``owner`` run directory, meaning this run created them. Otherwise they are only
    reported, so they can be reviewed and removed with the storage system's bulk delete.
    """
    if owner and not owner.holds(table.location):
        raise PermissionError(f"{table.location} was not made by this run")
    before = get_partition_sizes(table)
    compact(table, policy.target_file_bytes)
    now = now or utc_now()
    stats = _compare_partition_sizes(before, get_partition_sizes(table)).withColumn(
        "maintained_at", timestamp_ntz_lit(now)
    )
    runs_table = VersionedTable(table.location / "maintenance" / "runs").create(
        stats.schema.toNullable()
    )
    runs_table.append(stats)

    expire_versions(table, now - policy.retention)
    removable_table = VersionedTable(table.location / "maintenance" / "removable_files")
    removable_table.replace(
        removable_files(table, now - policy.min_orphan_age).hint("rebalance")
    )
    if owner:
        owner.remove(removable_table.read())
    return MaintenanceReport(runs_table.read_last_write(), removable_table.read())


def expire_versions(table: VersionedTable, cutoff: datetime) -> None:
    """Expire versions superseded at or before ``cutoff``, preserving time travel from ``cutoff`` onwards."""
    for snapshot, next_snapshot in pairwise(table.history()):
        if next_snapshot.committed_at <= cutoff:
            table.log.expire(snapshot.version)


def removable_files(table: VersionedTable, orphan_cutoff: datetime) -> DataFrame:
    """List files in the table's data directory that no retained version references, each with a ``reason``.

    The reason is ``expired`` for files in segments of expired versions. Other unreferenced files, such as empty
    files or those left under ``_temporary`` by an aborted write, are marked ``orphan`` and listed only if last
    modified before ``orphan_cutoff``. Landing files are stored elsewhere and are never included.
    """
    statuses = {
        segment.path: "expired"
        for snapshot in table.log.expired()
        for segment in snapshot.segments
    }
    statuses |= {
        segment.path: "live"
        for snapshot in table.history()
        for segment in snapshot.segments
    }
    path, status = col("object_path"), col("use")
    is_live = status.eqNullSafe("live") & ~is_hidden() & (col("size_bytes") > 0)
    is_before_cutoff = col("modified_at") < timestamp_ntz_lit(orphan_cutoff)
    reason = when(status == "expired", "expired").when(
        ~is_live & is_before_cutoff, "orphan"
    )
    return (
        list_files(table.spark, str(table.data_folder))
        .filter(~path.rlike(_AUXILIARY_FILE_PATTERN))
        .withColumn("folder", extract_parent_dir(path))
        .join(
            create_small_df(table.spark, statuses.items(), "folder string, use string"),
            "folder",
            "left",
        )
        .select(path, "size_bytes", "modified_at", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _compare_partition_sizes(before: DataFrame, after: DataFrame) -> DataFrame:
    sizes = before.selectExpr(
        "partition", "files AS files_before", "bytes AS bytes_before"
    ).unionByName(
        after.selectExpr("partition", "files AS files_after", "bytes AS bytes_after"),
        allowMissingColumns=True,
    )
    return sizes.groupBy("partition").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in sizes.columns[1:])
    )
