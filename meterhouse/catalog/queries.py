"""Data lake metadata reports that read their inputs from a dataset directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from meterhouse.catalog import history, landed, storage, upkeep
from meterhouse.catalog.commits import CommitLog
from meterhouse.catalog.lineage import compute_lineage
from meterhouse.catalog.recovery import restore_points
from meterhouse.catalog.stored import build_commit_log
from meterhouse.lifecycle.loads import append_deliveries, reload_deliveries
from meterhouse.plans.models import BY_DELIVERY
from meterhouse.sources.datasets import read_input, read_trips
from meterhouse.sources.warehouse import Warehouse

# Default as-of timestamp for the reports, which also implies the latest month due.
LISTED_AT = datetime(2025, 5, 1)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that are not yet marked as loaded in their table's registry."""
    return landed.find_unregistered_files(
        _read_objects(spark, data_dir), _read_registries(spark, data_dir)
    )


def update_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all landed files as loaded, write each registry as a sorted JSON array, and return the readable ones."""
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table("catalog.file_registries")
    quarantine = warehouse.table("review.unreadable_registries")
    landed.mark_all_loaded(
        _read_objects(spark, data_dir),
        _read_registries(spark, data_dir),
        target,
        quarantine,
    )
    readable = (
        target.read()
        .filter("added_count IS NOT NULL")
        .withColumn("paths", from_json("body", "array<string>"))
    )
    return readable.selectExpr(
        "table_name",
        "paths",
        "CAST(size(paths) AS bigint) AS path_count",
        "added_count",
    )


def registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all landed files as loaded, and write the readable registries as one row per table and path."""
    warehouse = Warehouse.temporary(spark)
    target = warehouse.table("catalog.registry_entries")
    quarantine = warehouse.table("review.unreadable_registries")
    landed.update_registry_entries(
        _read_objects(spark, data_dir),
        _read_registries(spark, data_dir),
        target,
        quarantine,
    )
    return target.read()


def audit_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between registries and their tables, such as those left by a crash between the two writes."""
    return landed.find_registry_discrepancies(
        _read_registries(spark, data_dir), _read_commit_log(spark, data_dir)
    )


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical files landed under different paths, which a path-based registry would load twice."""
    return landed.find_duplicate_files(_read_objects(spark, data_dir))


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the object store by bucket, table and file type."""
    return storage.build_inventory(_read_objects(spark, data_dir))


def orphan_files(
    spark: SparkSession,
    data_dir: str,
    listed_at: datetime = LISTED_AT,
    min_age: timedelta = timedelta(days=3),
) -> DataFrame:
    """Record old data files that no snapshot references in a review table. Nothing is deleted."""
    orphans = storage.find_orphan_files(
        _read_objects(spark, data_dir),
        _read_commit_log(spark, data_dir),
        listed_at,
        min_age,
    )
    return (
        Warehouse.temporary(spark).table("review.orphan_files").replace(orphans).read()
    )


def missing_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in current snapshots that are missing from the object store or have a size mismatch."""
    return storage.damaged_files(
        _read_objects(spark, data_dir), _read_commit_log(spark, data_dir)
    )


def find_restore_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's latest fully readable version to use as a recovery target."""
    return restore_points(
        _read_commit_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def storage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's bytes into live, history, metadata and unreferenced to show reclaimable storage."""
    return storage.summarize_storage_usage(
        _read_objects(spark, data_dir), _read_commit_log(spark, data_dir)
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's snapshots with their commit time, operation and size, and flag the current one."""
    return history.get_snapshot_history(_read_commit_log(spark, data_dir))


def stored_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original and reissued deliveries into a table, and list its versions with actual file and row counts."""
    trips = read_trips(spark, data_dir)
    raw = Warehouse.temporary(spark).raw.create(trips.schema, BY_DELIVERY)
    append_deliveries(raw, trips)
    reload_deliveries(raw, read_input(spark, data_dir, "reissued_trips"))
    versions = history.get_snapshot_history(build_commit_log([raw]))
    return versions.select(
        "table_name",
        "version_no",
        "operation",
        "is_current",
        "total_files",
        "total_records",
    )


def version_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files in each snapshot with their row counts."""
    return history.get_snapshot_files(_read_commit_log(spark, data_dir))


def version_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, existing and deleted files in each snapshot."""
    return history.count_file_changes(_read_commit_log(spark, data_dir))


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot's ancestry, and show which are no longer ancestors of the current one after a rollback."""
    return compute_lineage(read_input(spark, data_dir, "table_snapshots"))


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals of live and retained files and bytes for each table."""
    return history.compute_daily_growth(_read_commit_log(spark, data_dir))


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LISTED_AT,
    retention: timedelta = timedelta(days=30),
) -> DataFrame:
    """Record expired snapshots and the files that only they reference in review tables. Nothing is deleted."""
    log = _read_commit_log(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.table("review.expired_snapshots").replace(
        upkeep.expired_snapshots(log, now, retention)
    )
    return (
        warehouse.table("review.expired_files")
        .replace(upkeep.expired_files(log, now, retention))
        .read()
    )


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions with multiple small files, and estimate their file counts after compaction."""
    return upkeep.find_small_file_partitions(_read_commit_log(spark, data_dir))


def compaction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each past compaction changed file and byte totals, and whether it preserved the row count."""
    return history.summarize_compactions(_read_commit_log(spark, data_dir))


def rollback_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Plan the file changes needed to restore every table to ``as_of``, and check whether the files still exist."""
    return upkeep.plan_restore_actions(
        _read_commit_log(spark, data_dir), _read_objects(spark, data_dir), as_of
    )


def file_skipping_report(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 1),
    end: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Estimate how much of each table a one-month query must scan, to identify tables with a poor data layout."""
    return upkeep.estimate_file_skipping(_read_commit_log(spark, data_dir), start, end)


def _read_commit_log(spark: SparkSession, data_dir: str) -> CommitLog:
    return CommitLog(
        read_input(spark, data_dir, "table_snapshots"),
        read_input(spark, data_dir, "file_log"),
    )


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "store_objects")


def _read_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "file_registries")
