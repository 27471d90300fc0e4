"""A table's snapshot log: one small JSON file per version, listing that version's segments."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql.types import StructType

from meterhouse.sources.layouts import Layout
from meterhouse.sources.locations import Location
from meterhouse.sources.segments import Segment


class UnknownVersion(LookupError):
    """Raised when a version was never committed or has expired."""


class MovedTable(LookupError):
    """Raised when a table is opened at a different path from the one recorded in its snapshots."""


class ConcurrentWrite(RuntimeError):
    """Raised when another writer committed first. The failed commit changed nothing, so the job is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """The state of a table after a commit.

    Attributes:
        version: The commit sequence number. A new table starts empty at version 0.
        parent: The base version of this commit. For a rollback, this is the restored version.
        committed_at: Wall-clock commit time in UTC, unless overridden by the writer.
        operation: The commit type, such as ``append``, ``overwrite``, ``compact`` or ``rollback``.
        schema: The table schema. Non-nullable columns are enforced on new rows.
        layout: The partition layout for new rows.
        segments: The directories that contain the table's data.
        progress: Bookmarks of the jobs that write to the table. They are committed atomically with the data and
            carried forward to later versions, so a rerun can determine what it has already written.
        summary: Metadata specific to this commit.
    """

    version: int
    parent: int | None
    committed_at: datetime
    operation: str
    schema: StructType
    layout: Layout | None = None
    segments: tuple[Segment, ...] = ()
    progress: Mapping[str, Any] = field(default_factory=dict)
    summary: Mapping[str, Any] = field(default_factory=dict)

    @property
    def added(self) -> list[Segment]:
        """The segments added by this commit."""
        return [segment for segment in self.segments if segment.version == self.version]

    @property
    def partition_bytes(self) -> Counter[str | None]:
        """The size in bytes of each partition in the current layout, counting only files the table wrote."""
        sizes = Counter()
        for segment in self.segments:
            if segment.layout == self.layout:
                sizes[segment.partition] += segment.size_bytes or 0
        return sizes


class SnapshotLog:
    """An append-only log of snapshots in one directory. Log files are never modified or deleted."""

    def __init__(self, log_dir: Location):
        self._folder = log_dir
        self._expired = log_dir / "expired"
        self._latest: Snapshot | None = None

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot committed by any writer, or ``None`` if the log is empty."""
        if (
            self._latest is None
            or (self._folder / _file_name(self._latest.version + 1)).exists()
        ):
            file_names = [
                name for name in self._folder.names() if name.endswith(".json")
            ]
            self._latest = self._read(file_names[-1]) if file_names else None
        return self._latest

    def get(self, version: int) -> Snapshot:
        """Return the snapshot for ``version``. Raises ``UnknownVersion`` if it is missing or expired."""
        if not (self._folder / _file_name(version)).exists():
            raise UnknownVersion(f"{self._folder} has no version {version}")
        if (self._expired / _file_name(version)).exists():
            raise UnknownVersion(f"Version {version} in {self._folder} has expired")
        return self._read(_file_name(version))

    def find(self, version: int | None) -> Snapshot | None:
        """Return the snapshot for ``version``, or ``None`` if the version is unspecified, missing or expired."""
        try:
            return None if version is None else self.get(version)
        except UnknownVersion:
            return None

    def readable(self, newest_first: bool = False) -> Iterator[Snapshot]:
        """Iterate over unexpired snapshots, loading each lazily."""
        expired_names = set(self._expired.names())
        file_names = [
            name
            for name in self._folder.names()
            if name.endswith(".json") and name not in expired_names
        ]
        return map(self._read, sorted(file_names, reverse=newest_first))

    def expired(self) -> Iterator[Snapshot]:
        """Iterate over expired snapshots. Their data files may have been deleted."""
        return map(self._read, self._expired.names())

    def add(self, snapshot: Snapshot) -> None:
        """Commit a snapshot, making it visible to readers atomically."""
        payload = json.dumps(
            {"log_folder": str(self._folder), "snapshot": _encode_snapshot(snapshot)}
        )
        try:
            self._folder.create_file(_file_name(snapshot.version), payload)
        except FileExistsError as error:
            raise ConcurrentWrite(f"Another writer has committed {error}") from error
        self._latest = _decode_snapshot(json.loads(payload)["snapshot"])

    def expire(self, version: int) -> None:
        """Mark a version as expired, making files that only it references eligible for deletion."""
        self._expired.create_file(_file_name(version), "{}")

    def _read(self, file_name: str) -> Snapshot:
        entry = json.loads((self._folder / file_name).read_text())
        # Snapshots store absolute paths. At any other table path, every live file would appear orphaned.
        if entry["log_folder"] != str(self._folder):
            raise MovedTable(
                f"{self._folder} was written as {entry['log_folder']}, and has to be opened as that"
            )
        return _decode_snapshot(entry["snapshot"])


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


def _encode_snapshot(snapshot: Snapshot) -> dict:
    encoded_fields = {
        "committed_at": snapshot.committed_at.isoformat(),
        "schema": snapshot.schema.jsonValue(),
    }
    return asdict(snapshot) | encoded_fields


def _decode_snapshot(stored: dict) -> Snapshot:
    decoded_fields = {
        "committed_at": datetime.fromisoformat(stored["committed_at"]),
        "schema": StructType.fromJson(stored["schema"]),
        "layout": stored["layout"] and Layout(**stored["layout"]),
        "segments": tuple(map(_decode_segment, stored["segments"])),
    }
    return Snapshot(**stored | decoded_fields)


def _decode_segment(stored: dict) -> Segment:
    decoded_fields = {
        "layout": stored["layout"] and Layout(**stored["layout"]),
        "stored_names": tuple(map(tuple, stored["stored_names"])),
    }
    return Segment(**stored | decoded_fields)
