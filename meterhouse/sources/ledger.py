"""A ledger of per-file statistics, recorded at load time and stored as Parquet alongside the table.

Executors read the statistics from Parquet footers. No rows are scanned and no file names are collected to the driver.
"""

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from meterhouse.sources.datasets import PICKUP
from meterhouse.sources.file_tasks import FILE_RECORD_SCHEMA, describe_files
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.segments import Segment, list_segment_files
from meterhouse.sources.tables import VersionedTable


def record_files(table: VersionedTable, segments: Iterable[Segment]) -> None:
    """Record the path, size, row count and min/max pickup time of each file in ``segments``."""
    if segments := list(segments):
        files_df = list_segment_files(table.spark, segments)
        records_df = files_df.mapInArrow(
            partial(describe_files, PICKUP), FILE_RECORD_SCHEMA
        )
        records_df.write.parquet(str(table.location / "files" / uuid.uuid4().hex))


def get_file_records(table: VersionedTable, segments: Iterable[Segment]) -> DataFrame:
    """Return the file records for ``segments``, first backfilling any segments missing from the ledger."""
    segments_by_path = {segment.path: segment for segment in segments}
    paths_df = create_small_df(
        table.spark, [(path,) for path in segments_by_path], "segment_path string"
    )
    unrecorded_paths = paths_df.subtract(
        _read_ledger(table).select("segment_path").distinct()
    ).collect()
    record_files(table, (segments_by_path[path] for (path,) in unrecorded_paths))
    return (
        _read_ledger(table)
        .join(paths_df, "segment_path", "left_semi")
        .dropDuplicates(["file_path"])
    )


def damaged_files(table: VersionedTable) -> DataFrame:
    """Return the current version's recorded files that are missing or whose size differs from the ledger."""
    segments = table.snapshot().segments
    existing_df = list_segment_files(table.spark, segments).selectExpr(
        "object_path AS file_path", "size_bytes"
    )
    files_df = get_file_records(table, segments).join(existing_df, "file_path", "left")
    return files_df.filter("NOT size_bytes <=> file_size").select(
        "file_path", "record_count", "file_size", "size_bytes"
    )


def _read_ledger(table: VersionedTable) -> DataFrame:
    ledger_dir = table.location / "files"
    ledger_dir.make_folder()
    return (
        table.spark.read.schema(FILE_RECORD_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(str(ledger_dir))
    )
