"""Incremental refresh of trip tables, at a cost proportional to the change rather than the table size.

Models must be row-level transformations that leave the pickup and delivery columns unchanged. The output is
partitioned by pickup month, and the source version is recorded in the same commit.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.paths import extract_partition_month
from meterhouse.operators.rewrite import replace_partitions
from meterhouse.plans.models import BY_DELIVERY, BY_PICKUP_MONTH, repartition_by_month
from meterhouse.sources.datasets import DELIVERY
from meterhouse.sources.segments import FILE_URI, Segment, read_segments
from meterhouse.sources.snapshots import Snapshot, UnknownVersion
from meterhouse.sources.tables import NotAppendOnly, VersionedTable

Model = Callable[[DataFrame], DataFrame]

SOURCE_VERSION = "source_version"

_CHANGED_DELIVERIES = "changed_deliveries"
_MONTH_FOLDER = re.compile(r"/year=[0-9]{4}/month=[0-9]{2}(/|$)")


def rebuild_table(
    target: VersionedTable,
    source: VersionedTable,
    model: Model,
    version: int | None = None,
) -> None:
    """Overwrite ``target`` with ``model`` applied to a version of ``source`` (the current one by default)."""
    requested = source.snapshot(version)
    df = model(_read_by_pickup_month(source.spark, requested.segments, requested))
    target.replace(df, BY_PICKUP_MONTH, progress={SOURCE_VERSION: requested.version})


def refresh_table(
    target: VersionedTable,
    source: VersionedTable,
    model: Model,
    version: int | None = None,
) -> None:
    """Incrementally update ``target`` to match the result of ``rebuild_table``, writing as little as possible.

    Append-only source changes are transformed and appended. Otherwise the affected deliveries are recomputed, or the
    affected pickup months if the target has no delivery column. The refresh is idempotent.
    Falls back to a full rebuild if the source schema has changed or the last processed version has expired.
    """
    requested = source.snapshot(version)
    processed = (
        source.log.find(target.snapshot().progress.get(SOURCE_VERSION))
        if target.exists()
        else None
    )
    if processed is None or processed.schema != requested.schema:
        rebuild_table(target, source, model, requested.version)
    elif processed.version != requested.version:
        if (appended := _appended_segments(source, processed, requested)) is not None:
            df = model(_read_by_pickup_month(source.spark, appended, requested))
            target.append(df, progress={SOURCE_VERSION: requested.version})
        else:
            _recompute_changed_partitions(target, model, processed, requested)


def _read_by_pickup_month(
    spark: SparkSession, segments: Sequence[Segment], snapshot: Snapshot
) -> DataFrame:
    """Read source segments for a write partitioned by pickup month. Landed files do not need a delivery column."""
    if snapshot.layout == BY_PICKUP_MONTH:
        return read_segments(spark, segments, snapshot.schema)
    if DELIVERY in snapshot.schema.names or not all(
        _MONTH_FOLDER.search(segment.path) for segment in segments
    ):
        return repartition_by_month(read_segments(spark, segments, snapshot.schema))
    trips = read_segments(spark, segments, snapshot.schema, with_file=True)
    return repartition_by_month(
        trips.withColumn(DELIVERY, extract_partition_month(trips[FILE_URI]))
    ).drop(DELIVERY, FILE_URI)


def _appended_segments(
    source: VersionedTable, processed: Snapshot, requested: Snapshot
) -> list[Segment] | None:
    """Return the segments appended between two snapshots, or None unless the changes are known to be append-only."""
    if processed.version > requested.version:
        return None
    try:
        return source.appended_segments(processed.version, requested.version)
    except (NotAppendOnly, UnknownVersion):
        return None


def _recompute_changed_partitions(
    target: VersionedTable, model: Model, processed: Snapshot, requested: Snapshot
) -> None:
    """Overwrite the ``target`` partitions that depend on segments that differ between two source snapshots.

    Those segments may also contain unchanged rows, which are skipped if the source commit lists the changed deliveries.
    """
    by = BY_DELIVERY if DELIVERY in target.snapshot().schema.names else BY_PICKUP_MONTH
    changed = read_segments(
        target.spark,
        set(processed.segments) ^ set(requested.segments),
        requested.schema,
    )
    if (
        requested.parent == processed.version
        and _CHANGED_DELIVERIES in requested.summary
    ):
        changed = changed.filter(
            BY_DELIVERY.within(set(requested.summary[_CHANGED_DELIVERIES]))
        )
    affected = set(by.row_counts(model(changed)))
    inputs = [
        segment
        for segment in requested.segments
        if segment.layout != by or segment.partition in affected
    ]
    df = model(
        _read_by_pickup_month(target.spark, inputs, requested).filter(
            by.within(affected)
        )
    )
    summary = (
        {_CHANGED_DELIVERIES: sorted(affected, key=str)} if by == BY_DELIVERY else {}
    )
    replace_partitions(
        target,
        df,
        by,
        also_clear=affected,
        progress={SOURCE_VERSION: requested.version},
        summary=summary,
    )
