"""Build a commit log from this library's versioned tables, so the data lake reports also work on a warehouse."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from meterhouse.catalog.commits import CommitLog
from meterhouse.sources.frames import create_small_df, union_all
from meterhouse.sources.ledger import get_file_records
from meterhouse.sources.segments import Segment
from meterhouse.sources.tables import VersionedTable

_VERSIONS_PER_TABLE = 10**10


def build_commit_log(tables: Sequence[VersionedTable]) -> CommitLog:
    """Build a log of the readable versions and file changes of one or more tables, without scanning their data."""
    id_offsets = {
        table: lit(index * _VERSIONS_PER_TABLE) for index, table in enumerate(tables)
    }
    return CommitLog(
        union_all(
            _build_snapshots(table, id_offset)
            for table, id_offset in id_offsets.items()
        ),
        union_all(
            _build_file_log(table, id_offset) for table, id_offset in id_offsets.items()
        ),
    )


def _build_snapshots(table: VersionedTable, id_offset: Column) -> DataFrame:
    commits = [
        (commit.version, commit.parent, commit.committed_at, commit.operation)
        for commit in table.history()
    ]
    schema = (
        "version_no bigint, parent bigint, committed_at timestamp_ntz, operation string"
    )
    return create_small_df(table.spark, commits, schema).select(
        (id_offset + col("version_no")).alias("snapshot_id"),
        lit(table.name).alias("table_name"),
        "version_no",
        (id_offset + col("parent")).alias("parent_id"),
        "committed_at",
        "operation",
        lit(None).cast("array<string>").alias("tags"),
    )


def _build_file_log(table: VersionedTable, id_offset: Column) -> DataFrame:
    changes = list(_iter_segment_changes(table))
    segment_log = create_small_df(
        table.spark,
        [
            (version, action, segment.path, segment.partition)
            for version, action, segment in changes
        ],
        "version_no bigint, file_action string, segment_path string, partition string",
    )
    return segment_log.join(
        get_file_records(table, (segment for *_, segment in changes)), "segment_path"
    ).select(
        (id_offset + col("version_no")).alias("snapshot_id"),
        "file_path",
        "file_action",
        expr("left(partition, 7) AS partition_month"),
        "record_count",
        "file_size",
        "min_pickup",
        "max_pickup",
    )


def _iter_segment_changes(table: VersionedTable) -> Iterator[tuple[int, str, Segment]]:
    """Yield ``(version, action, segment)`` for each segment that a version added or removed."""
    previous = {}
    for snapshot in table.history():
        current = {segment.path: segment for segment in snapshot.segments}
        yield from (
            (snapshot.version, "add", current[path])
            for path in current.keys() - previous.keys()
        )
        yield from (
            (snapshot.version, "remove", previous[path])
            for path in previous.keys() - current.keys()
        )
        previous = current
