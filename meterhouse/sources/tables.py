"""Versioned Parquet tables.

Spark writes each batch of rows to a new directory under ``data/``. A commit then lists the live directories in one
new file under ``metadata/``. Writes are therefore atomic to readers, earlier versions stay readable, and a job that
fails midway leaves only orphan files. Each table is meant to have one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from itertools import chain, islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterhouse.functions.wallclock import timestamp_ntz_lit
from meterhouse.sources.layouts import STRAY_FLAG, Layout
from meterhouse.sources.locations import Location
from meterhouse.sources.schemas import conform_to_schema
from meterhouse.sources.segments import (
    Segment,
    SegmentIndex,
    partition_folders,
    read_segments,
    segments_in,
    write_partitioned,
    write_with_strays,
)
from meterhouse.sources.snapshots import Snapshot, SnapshotLog

VERSION = "version_no"

# Operations that change neither a table's rows nor its columns.
_ROW_PRESERVING_OPERATIONS = ("compact", "alter_layout")


class MissingTable(LookupError):
    """The table was never created, or has been dropped."""


class NotAppendOnly(RuntimeError):
    """Rows were updated or deleted in a version range, so reading only its appends would be incorrect."""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching commit and file timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class VersionedTable:
    """A handle to the table in one directory. Handles see each other's commits, so any number may be open.

    Write methods forward extra keyword arguments to ``commit``. Each task writes one file per table partition it has
    rows for. To avoid small files, repartition scattered rows with ``Layout.gather`` first, or mark them with
    ``STRAY_FLAG`` if there are only a few.
    """

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self.data_folder = location / "data"
        self.log = SnapshotLog(location / "metadata")

    @property
    def name(self) -> str:
        """The names of the table's folder and of the one above it, as ``namespace.table``."""
        return ".".join(str(self.location).split("/")[-2:])

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        latest = self.log.latest()
        return latest is not None and latest.operation != "drop"

    def create(
        self, schema: StructType, layout: Layout | None = None
    ) -> VersionedTable:
        """Create an empty table if none exists. An existing table and its schema are left unchanged."""
        if not self.exists():
            dropped = self.log.latest()
            self.log.add(
                Snapshot(
                    dropped.version + 1 if dropped else 0,
                    None,
                    utc_now(),
                    "create",
                    schema,
                    layout,
                )
            )
        return self

    def drop(self) -> None:
        """Drop the table and expire its snapshots. No files are deleted."""
        self.commit("drop", self.snapshot(), keep=())
        for snapshot in self.log.readable():
            self.log.expire(snapshot.version)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a version, by default the current one."""
        if version is not None:
            return self.log.get(version)
        latest = self.log.latest()
        if latest is None or latest.operation == "drop":
            raise MissingTable(f"There is no table at {self.location}")
        return latest

    def snapshot_at(self, as_of: datetime) -> Snapshot | None:
        """Return the latest snapshot committed at or before ``as_of``, or ``None`` if nothing had been written yet.

        Raises ``UnknownVersion`` if that version has expired.
        """

        def iter_versions_as_of(snapshots: Iterator[Snapshot]) -> Iterator[int]:
            writes = (
                snapshot for snapshot in snapshots if snapshot.operation != "create"
            )
            return (
                snapshot.version
                for snapshot in writes
                if snapshot.committed_at <= as_of
            )

        latest_readable = islice(
            iter_versions_as_of(self.log.readable(newest_first=True)), 1
        )
        version = max(
            chain(latest_readable, iter_versions_as_of(self.log.expired())),
            default=None,
        )
        return None if version is None else self.log.get(version)

    def history(self) -> Iterator[Snapshot]:
        """Lazily iterate over the readable snapshots after the table's creation, oldest first."""
        return (
            snapshot
            for snapshot in self.log.readable()
            if snapshot.operation != "create"
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the current one. Later commits do not affect the returned DataFrame."""
        snapshot = self.snapshot(version)
        return read_segments(self.spark, snapshot.segments, snapshot.schema)

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        snapshot = self.snapshot()
        return read_segments(self.spark, snapshot.added, snapshot.schema)

    def read_written_since(self, version: int | None) -> DataFrame:
        """Read the current segments that are not in ``version``, or all rows if that version is not found."""
        current = self.snapshot()
        earlier = self.log.find(version)
        seen = set(earlier.segments if earlier else ())
        return read_segments(
            self.spark,
            (seg for seg in current.segments if seg not in seen),
            current.schema,
        )

    def read_staged(self, segments: Iterable[Segment]) -> DataFrame:
        """Read segments written by ``stage``, whether or not they have been committed."""
        return read_segments(self.spark, segments, self.snapshot().schema)

    def read_range(self, column: str, start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``start <= column < end``, pruning out-of-range partitions before listing files."""

        def should_scan(segment: Segment) -> bool:
            layout = segment.layout
            can_prune = (
                layout is not None and layout.by_time and layout.column == column
            )
            return not can_prune or layout.overlaps(segment.partition, start, end)

        snapshot = self.snapshot()
        df = read_segments(
            self.spark, filter(should_scan, snapshot.segments), snapshot.schema
        )
        return df.filter(
            (col(column) >= timestamp_ntz_lit(start))
            & (col(column) < timestamp_ntz_lit(end))
        )

    def appended_segments(
        self, after: int, through: int | None = None
    ) -> list[Segment]:
        """Return the segments appended between versions ``after`` (exclusive) and ``through`` (inclusive).

        Compactions and layout changes are skipped. Any other non-append operation raises ``NotAppendOnly``.
        """
        end_snapshot = self.snapshot(through)
        if after > end_snapshot.version:
            raise ValueError(
                f"Version {after} comes after version {end_snapshot.version}"
            )
        appended = []
        for snapshot in map(self.snapshot, range(after + 1, end_snapshot.version + 1)):
            if snapshot.operation == "append":
                appended += snapshot.added
            elif snapshot.operation not in _ROW_PRESERVING_OPERATIONS:
                raise NotAppendOnly(
                    f"Version {snapshot.version} of {self.location} is of type {snapshot.operation}"
                )
        return appended

    def read_appended(self, after: int, through: int | None = None) -> DataFrame:
        """Read ``appended_segments``, tagging each row with the ``VERSION`` that added it."""
        end_snapshot = self.snapshot(through)
        appended = self.appended_segments(after, end_snapshot.version)
        df = read_segments(self.spark, appended, end_snapshot.schema, with_file=True)
        versions = [(segment, segment.version) for segment in appended]
        return SegmentIndex(self.spark, appended).label(
            df, versions, f"{VERSION} bigint"
        )

    def new_data_folder(self) -> Location:
        """Return a unique output location for one write."""
        return self.data_folder / uuid.uuid4().hex

    def write_segments(self, df: DataFrame, layout: Layout | None) -> list[Segment]:
        """Write ``df`` to a new data directory with the given layout, without enforcing the table schema."""
        folders = self._write(
            df, [], layout, [f"`{name}`" for name in df.columns if name != STRAY_FLAG]
        )
        return [
            segment for folder in folders for segment in segments_in(folder, layout)
        ]

    def stage(self, df: DataFrame) -> list[Segment]:
        """Write segments that stay invisible to readers until committed. ``df`` must conform to the table schema."""
        snapshot = self.snapshot()
        return self.write_segments(
            conform_to_schema(df, snapshot.schema, also=[STRAY_FLAG]), snapshot.layout
        )

    def stage_batches(self, df: DataFrame, by: str) -> dict[str | None, list[Segment]]:
        """Stage one batch per value of the column ``by`` in a single pass. The table need not have that column."""
        snapshot = self.snapshot()
        batch_layout = Layout("staged_batch", "value")
        columns = snapshot.schema.names
        df = df.withColumn(batch_layout.column, col(by))
        df = conform_to_schema(
            df if by in columns else df.drop(by),
            snapshot.schema,
            also=[batch_layout.column, STRAY_FLAG],
        )
        segments_by_batch = defaultdict(list)
        for folder in self._write(df, [batch_layout], snapshot.layout, columns):
            for batch_key, batch_folder in partition_folders(
                folder, batch_layout
            ).items():
                segments_by_batch[batch_key] += segments_in(
                    batch_folder, snapshot.layout
                )
        return dict(segments_by_batch)

    def commit(
        self,
        operation: str,
        base: Snapshot,
        *,
        add: Iterable[Segment] = (),
        keep: Iterable[Segment] | None = None,
        at: datetime | None = None,
        progress: Mapping[str, Any] | None = None,
        summary: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit the version after ``base``, made of the segments in ``keep`` (by default all of them) and ``add``.

        Raises ``ConcurrentWrite`` if ``base`` is no longer current. See ``Snapshot`` for ``progress`` and ``summary``.
        """
        version = base.version + 1
        added = (replace(segment, version=version) for segment in add)
        snapshot = replace(
            base,
            version=version,
            parent=base.version,
            committed_at=at or utc_now(),
            operation=operation,
            segments=(*(base.segments if keep is None else keep), *added),
            progress={**base.progress, **(progress or {})},
            summary=summary or {},
        )
        self.log.add(snapshot)
        return snapshot

    def append_segments(self, segments: Iterable[Segment], **commit_kwargs) -> Snapshot:
        """Append already written segments without copying their data."""
        return self.commit("append", self.snapshot(), add=segments, **commit_kwargs)

    def append(self, df: DataFrame, **commit_kwargs) -> Snapshot:
        """Append ``df`` to the table."""
        return self.append_segments(self.stage(df), **commit_kwargs)

    def replace(
        self, df: DataFrame, layout: Layout | None = None, **commit_kwargs
    ) -> VersionedTable:
        """Overwrite the table with ``df``, using its schema and the given layout. Create the table if it is missing."""
        previous = self.log.latest()
        schema = df.drop(STRAY_FLAG).schema.toNullable()
        segments = self.write_segments(df, layout)
        base = (
            previous
            if previous and previous.operation != "drop"
            else self.create(schema, layout).snapshot()
        )
        updated_base = replace(base, schema=schema, layout=layout, progress={})
        self.commit("overwrite", updated_base, add=segments, keep=(), **commit_kwargs)
        return self

    def rollback(self, version: int) -> Snapshot:
        """Restore an earlier version as a new commit. No data is written and no history is lost."""
        next_version = self.snapshot().version + 1
        restored = replace(
            self.snapshot(version),
            version=next_version,
            parent=version,
            committed_at=utc_now(),
            operation="rollback",
            summary={},
        )
        self.log.add(restored)
        return restored

    def _write(
        self,
        df: DataFrame,
        outer_layouts: list[Layout],
        layout: Layout | None,
        columns: list[str],
    ) -> list[Location]:
        folder = self.new_data_folder()
        layouts = [*outer_layouts, layout] if layout else outer_layouts
        if layout and STRAY_FLAG in df.columns:
            return write_with_strays(df, folder, layouts, columns)
        write_partitioned(df, folder, layouts, columns)
        return [folder]
