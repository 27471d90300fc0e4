"""Table history reports: the contents and changes of each snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from meterhouse.catalog.commits import TABLE, TABLE_FILE, CommitLog
from meterhouse.functions.wallclock import day_of
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import lead_struct, group_size, running_sum

SNAPSHOT = ["snapshot_id", "table_name", "version_no"]

# Number of consecutive snapshots collected into one row for the range join between files and snapshots.
PAGE_SIZE = 64


def get_snapshot_history(log: CommitLog) -> DataFrame:
    """Return each snapshot with its commit time, operation, size, ``superseded_at`` and ``is_current``."""
    return log.order.add(
        log.totals(), successor=lead_struct("committed_at")
    ).selectExpr(
        *SNAPSHOT,
        "committed_at",
        "operation",
        "successor IS NULL AS is_current",
        "successor.committed_at AS superseded_at",
        "live_files AS total_files",
        "live_records AS total_records",
    )


def count_file_changes(log: CommitLog) -> DataFrame:
    """Count the added, existing and deleted files in each snapshot."""
    return log.totals().selectExpr(
        *SNAPSHOT,
        "added_files AS added_files_count",
        "live_files - added_files AS existing_files_count",
        "added_files - live_files_change AS deleted_files_count",
    )


def compute_daily_growth(log: CommitLog) -> DataFrame:
    """Return live and retained file and byte totals per table and commit date, as of that day's highest version."""
    metrics = ("live_files", "live_bytes", "retained_files", "retained_bytes")
    return (
        log.totals()
        .groupBy(*TABLE, day_of(col("committed_at")).alias("commit_date"))
        .agg(
            count("*").alias("commits"),
            F.max("version_no").alias("version_no"),
            *(max_by(metric, "version_no").alias(metric) for metric in metrics),
        )
    )


def summarize_compactions(log: CommitLog) -> DataFrame:
    """Return file and byte totals before and after each compaction, and whether the row count was preserved."""
    compactions = log.totals().filter("operation = 'compact'")
    return compactions.selectExpr(
        *SNAPSHOT,
        "live_files - live_files_change AS files_before",
        "live_files AS files_after",
        "live_bytes - live_bytes_change AS bytes_before",
        "live_bytes AS bytes_after",
        "live_records_change = 0 AS rows_preserved",
    )


def get_snapshot_files(log: CommitLog) -> DataFrame:
    """Return one row per snapshot and live file, with the version that added the file.

    Each table's snapshots are indexed from 0, so a file is live over a range of indexes. Each range is joined to the
    snapshot pages it overlaps, and each page is sliced to that range. This binned range join generates only matching
    pairs and avoids shuffling the result, which is far larger than the log.
    """
    ranked = log.order.add(
        log.snapshots.select(*SNAPSHOT),
        number=running_sum(lit(1)),
        commits=group_size(),
    )
    indexed = ranked.withColumn("number", col("number") - 1)
    pages = indexed.groupBy(*TABLE, expr(f"number div {PAGE_SIZE} AS page")).agg(
        expr("sort_array(collect_list(struct(version_no, snapshot_id))) AS snapshots")
    )
    live_ranges = (
        log.file_order.add(log.events(indexed), later=lead_struct("number"))
        .filter("is_add")
        .selectExpr(
            *TABLE_FILE,
            "record_count",
            "version_no AS added_version",
            "number AS first",
            "coalesce(later.number, commits) - 1 AS last",
        )
        .withColumn(
            "page",
            expr(f"explode(sequence(first div {PAGE_SIZE}, last div {PAGE_SIZE}))"),
        )
        .withColumn(
            "start", expr(f"CAST(greatest(first - page * {PAGE_SIZE}, 0) AS int)")
        )
        .withColumn(
            "stop",
            expr(f"CAST(least(last + 1 - page * {PAGE_SIZE}, {PAGE_SIZE}) AS int)"),
        )
    )
    return (
        lookup_join(live_ranges, pages, [*TABLE, "page"], "inner")
        .select(
            "*", expr("inline(slice(snapshots, start + 1, greatest(stop - start, 0)))")
        )
        .select(*SNAPSHOT, "file_path", "record_count", "added_version")
    )
