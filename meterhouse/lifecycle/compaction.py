"""Compact the small files produced by frequent appends."""

import math
import time
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from meterhouse.lifecycle.inspection import get_partition_sizes
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.layouts import Layout
from meterhouse.sources.segments import Segment, list_segment_files, read_segments
from meterhouse.sources.snapshots import Snapshot
from meterhouse.sources.tables import VersionedTable

TARGET_FILE_BYTES = 128 * 2**20

# A file counts as small if it is below the target size divided by this value.
SMALL_FILES_PER_TARGET = 4


class _SegmentStats(NamedTuple):
    segment: Segment
    small_files: int
    size_bytes: int


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
    """Merge small files toward the target size until each partition has at most one, then commit a single version.

    Segments are always rewritten in full, and those without small files are skipped. If there is nothing
    to merge, nothing is committed.
    """
    base_snapshot = pending_snapshot = table.snapshot()
    for layout in {segment.layout for segment in base_snapshot.segments}:
        # Repeat because tiny files can shrink so much when merged that the output files are still small.
        while merged_snapshot := _merge_small_files(
            table, pending_snapshot, layout, target_bytes
        ):
            pending_snapshot = merged_snapshot
    if pending_snapshot is base_snapshot:
        return base_snapshot
    new_segments = [
        segment for segment in pending_snapshot.segments if segment.version is None
    ]
    unchanged_segments = [
        segment for segment in pending_snapshot.segments if segment.version is not None
    ]
    return table.commit(
        "compact", base_snapshot, add=new_segments, keep=unchanged_segments
    )


def rewrite_all(table: VersionedTable) -> Snapshot:
    """Rewrite all rows using the table's current schema and partition layout.

    Unpartitioned tables are not shuffled, as the scan already packs small files into evenly sized splits.
    """
    base_snapshot = table.snapshot()
    df = table.read(base_snapshot.version)
    return table.commit(
        "compact",
        base_snapshot,
        add=table.stage(
            base_snapshot.layout.gather(df) if base_snapshot.layout else df
        ),
        keep=(),
    )


def measure_compaction(
    table: VersionedTable,
    query: Callable[[DataFrame], DataFrame],
    target_bytes: int = TARGET_FILE_BYTES,
    repeats: int = 2,
) -> DataFrame:
    """Compact a table and report its file count, size, row count and fastest ``query`` runtime before and after."""

    def time_query() -> float:
        start_time = time.perf_counter()
        query(table.read()).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    def collect_metrics(stage: str) -> tuple:
        file_count, total_bytes = (
            get_partition_sizes(table).agg(F.sum("files"), F.sum("bytes")).first()
        )
        return (
            stage,
            file_count or 0,
            total_bytes or 0,
            table.read().count(),
            min(time_query() for _ in range(repeats)),
        )

    metrics_before = collect_metrics("before")
    compact(table, target_bytes)
    schema = "stage string, file_count bigint, total_bytes bigint, row_count bigint, query_seconds double"
    return create_small_df(
        table.spark, [metrics_before, collect_metrics("after")], schema
    )


def _merge_small_files(
    table: VersionedTable, snapshot: Snapshot, layout: Layout | None, target_bytes: int
) -> Snapshot | None:
    """Merge one layout's small files and return an uncommitted snapshot, or ``None`` if no partition has several."""
    segments_by_path = {
        segment.path: segment
        for segment in snapshot.segments
        if segment.layout == layout
    }
    small_file_threshold = target_bytes / SMALL_FILES_PER_TARGET
    files_by_segment = list_segment_files(
        table.spark, segments_by_path.values()
    ).groupBy("segment_path")
    stats_by_partition = defaultdict(list)
    stats_df = files_by_segment.agg(
        count_if(col("size_bytes") < small_file_threshold), F.sum("size_bytes")
    )
    for path, small_file_count, size_bytes in stats_df.collect():
        if small_file_count:
            stats_by_partition[segments_by_path[path].partition or ""].append(
                _SegmentStats(segments_by_path[path], small_file_count, size_bytes)
            )

    source_segments, file_counts = [], {}
    for partition, segment_stats in stats_by_partition.items():
        if candidates := _select_compaction_candidates(
            segment_stats, small_file_threshold
        ):
            source_segments += [stats.segment for stats in candidates]
            file_counts[partition] = math.ceil(
                sum(stats.size_bytes for stats in candidates) / target_bytes
            )
    if not source_segments:
        return None
    merged_segments = _write_files(
        table,
        read_segments(table.spark, source_segments, snapshot.schema),
        layout,
        file_counts,
    )
    return replace(
        snapshot,
        segments=(
            *(
                segment
                for segment in snapshot.segments
                if segment not in source_segments
            ),
            *merged_segments,
        ),
    )


def _select_compaction_candidates(
    segment_stats: list[_SegmentStats], small_file_threshold: float
) -> list[_SegmentStats]:
    """Select which of a partition's segments with small files to merge, so that at most one small file remains.

    The largest is skipped if it has only one small file and the others, if any, total at least the size threshold.
    """
    *others, largest = sorted(segment_stats, key=lambda stats: stats.size_bytes)
    if largest.small_files == 1 and (
        not others or sum(stats.size_bytes for stats in others) >= small_file_threshold
    ):
        return others
    return segment_stats


def _write_files(
    table: VersionedTable,
    df: DataFrame,
    layout: Layout | None,
    file_counts: dict[str, int],
) -> list[Segment]:
    """Write each partition's rows evenly into the given number of files, with one task per file."""
    task_offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = zip(file_counts, file_counts.values(), task_offsets, strict=False)
    task_ranges_df = create_small_df(
        table.spark, task_ranges, "_partition string, _files int, _first_task int"
    )
    partition_key = (
        coalesce(layout.partition().cast("string"), lit("")) if layout else lit("")
    )
    # File scan order is deterministic, so a retried task generates the same row IDs.
    keyed_df = df.withColumns(
        {"_partition": partition_key, "_row": xxhash64(monotonically_increasing_id())}
    )
    task_id = expr("CAST(_first_task + pmod(_row, _files) AS int)")
    repartitioned_df = (
        keyed_df.join(task_ranges_df, "_partition")
        .repartitionById(sum(file_counts.values()), task_id)
        .select(*df.columns)
    )
    return table.write_segments(
        (
            repartitioned_df.sortWithinPartitions(layout.column)
            if layout
            else repartitioned_df
        ),
        layout,
    )
