"""Copy-on-write deletes, upserts and partition overwrites for versioned tables.

Each operation first finds the segments that contain affected rows. It rewrites those in full, leaves the others
untouched, and applies the change in a single commit.
"""

from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode_outer,
    isnull,
    struct,
    when,
    xxhash64,
)

from meterhouse.operators.joins import lookup_join
from meterhouse.operators.limits import MAX_BROADCAST_ROWS
from meterhouse.sources.layouts import STRAY_FLAG, Layout, find_large_partitions
from meterhouse.sources.schemas import conform_to_schema
from meterhouse.sources.scratch import materialize
from meterhouse.sources.segments import FILE_URI, Segment, SegmentIndex, read_segments
from meterhouse.sources.snapshots import Snapshot
from meterhouse.sources.tables import VersionedTable


def delete_keys(table: VersionedTable, keys: DataFrame) -> Snapshot:
    """Delete rows that match ``keys`` on all of its columns. Nothing is committed if no rows match."""
    return replace_keys(table, materialize(keys.dropna().distinct()), [], "delete")


def upsert(table: VersionedTable, rows: DataFrame, on: Sequence[str]) -> Snapshot:
    """Insert ``rows``, replacing all existing rows with the same key. Incoming keys must be unique and non-null.

    A row identical to the only existing row for its key is skipped. Nothing is committed if every row is skipped.
    """
    base = table.snapshot()
    incoming = materialize(conform_to_schema(rows, base.schema))
    change = _KeyedChange(table, base, incoming.select(*on))
    row_hash = _digest(base.schema.names)
    existing = (
        change.stored_rows(row_hash.alias("_digest"))
        .groupBy(*on)
        .agg(
            when(count("*") == 1, F.max("_digest")).alias("_only_row"),
            collect_set(change.candidates.folder_of_row()).alias("_folders"),
        )
    )
    upserts = materialize(
        incoming.join(existing, list(on), "left").filter(
            ~col("_only_row").eqNullSafe(row_hash)
        )
    )
    segment_uris = [
        uri for (uri,) in upserts.select(explode_outer("_folders")).distinct().collect()
    ]
    if not segment_uris:
        return base
    staged = table.stage(change.arranged(upserts.select(*base.schema.names)))
    return change.commit(
        "merge", change.candidates.at(segment_uris), upserts.select(*on), staged
    )


def replace_keys(
    table: VersionedTable, keys: DataFrame, staged: Sequence[Segment], operation: str
) -> Snapshot:
    """Delete rows matching ``keys`` and add ``staged`` segments. ``keys`` must be distinct and is read repeatedly."""
    base = table.snapshot()
    change = _KeyedChange(table, base, keys)
    affected = change.candidates.holding(change.stored_rows())
    return (
        change.commit(operation, affected, keys, staged) if affected or staged else base
    )


def replace_partitions(
    table: VersionedTable,
    rows: DataFrame,
    by: Layout,
    also_clear: Set[str | None] = frozenset(),
    **commit_kwargs,
) -> Snapshot:
    """Overwrite the partitions present in ``rows`` and clear those in ``also_clear``.

    Segments written with the layout ``by`` are replaced without being read. Others are scanned for affected rows.
    """
    base = table.snapshot()
    added = table.stage(rows)
    if base.layout == by:
        partitions = {segment.partition for segment in added} | also_clear
    else:
        partitions = by.row_counts(table.read_staged(added)).keys() | also_clear

    replaced = {
        segment
        for segment in base.segments
        if segment.layout == by and segment.partition in partitions
    }
    if segments_to_scan := [
        segment for segment in base.segments if segment.layout != by
    ]:
        existing = read_segments(
            table.spark, segments_to_scan, base.schema, with_file=True
        )
        if affected := SegmentIndex(table.spark, segments_to_scan).holding(
            existing.filter(by.within(partitions))
        ):
            added += table.stage(
                read_segments(table.spark, affected, base.schema).filter(
                    ~by.within(partitions)
                )
            )
            replaced.update(affected)
    retained = [segment for segment in base.segments if segment not in replaced]
    return table.commit("overwrite", base, add=added, keep=retained, **commit_kwargs)


class _KeyedChange:
    """A change to the rows matching a set of distinct keys. One Spark job counts the keys and finds their partitions.

    Up to ``MAX_BROADCAST_ROWS`` keys are broadcast, which avoids shuffling existing rows. Above that threshold, the
    rows of the affected segments are shuffled.
    """

    def __init__(self, table: VersionedTable, base: Snapshot, keys: DataFrame):
        self._table = table
        self._base = base
        self._keys = keys
        active_layouts = {segment.layout for segment in base.segments} - {None}
        layouts = [layout for layout in active_layouts if layout.column in keys.columns]
        partition_aggs = (
            collect_set(struct(layout.partition().cast("string"))) for layout in layouts
        )
        n_keys, *collected = keys.agg(count("*"), *partition_aggs).first()
        partitions = {
            layout: {name for (name,) in names}
            for layout, names in zip(layouts, collected, strict=True)
        }
        self._are_few = n_keys <= MAX_BROADCAST_ROWS.of(table.spark)
        self.candidates = SegmentIndex(
            table.spark,
            (
                seg
                for seg in base.segments
                if seg.layout not in partitions
                or seg.partition in partitions[seg.layout]
            ),
        )

    def stored_rows(self, *columns: Column) -> DataFrame:
        """Return the key columns, ``FILE_URI`` and ``columns`` for each existing row that matches a key."""
        existing = read_segments(
            self._table.spark,
            self.candidates.segments,
            self._base.schema,
            with_file=True,
        )
        return self._join(
            existing.select(*self._keys.columns, FILE_URI, *columns),
            self._keys,
            "left_semi",
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition shuffled rows by the table's layout, if any, to avoid writing many small files."""
        return self._base.layout.gather(rows) if self._base.layout else rows

    def commit(
        self,
        operation: str,
        affected: Sequence[Segment],
        keys: DataFrame,
        staged: Sequence[Segment],
    ) -> Snapshot:
        """Rewrite the ``affected`` segments without the rows matching ``keys`` and commit them with ``staged``."""
        base, rewritten = self._base, []
        if affected:
            remaining = self._join(
                read_segments(self._table.spark, affected, base.schema),
                keys,
                "left_anti",
            )
            if base.layout and not self._are_few:
                remaining = remaining.withColumn(
                    STRAY_FLAG,
                    ~base.layout.within(find_large_partitions(base.partition_bytes)),
                )
            rewritten = self._table.stage(remaining)
        retained = [segment for segment in base.segments if segment not in affected]
        return self._table.commit(
            operation, base, add=[*rewritten, *staged], keep=retained
        )

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows, broadcast(keys) if self._are_few else keys, keys.columns, how
        )


def _digest(columns: Sequence[str]) -> Column:
    """Return a row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    return xxhash64(*columns, *map(isnull, columns))
