"""Matching a batch against a stored table, at a cost that scales with batch size rather than table size."""

from collections.abc import Mapping, Sequence, Set
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit, xxhash64

from meterhouse.operators.limits import MAX_BROADCAST_ROWS
from meterhouse.sources.layouts import Layout, find_large_partitions
from meterhouse.sources.segments import read_segments
from meterhouse.sources.tables import VersionedTable

# Prefiltering a partition pays off if it stores at least this many bytes per batch row in that partition.
_PREFILTER_MIN_BYTES_PER_ROW = 100


def find_candidate_matches(
    table: VersionedTable,
    batch: DataFrame,
    on: Sequence[str],
    layout: Layout,
    batch_counts: Mapping[str | None, int],
) -> DataFrame:
    """Return a superset of the stored rows that match ``batch`` on the ``on`` columns, without shuffling them.

    ``batch_counts`` holds the batch's row count per partition of ``layout``, whose column must be in ``on``. Partitions
    with no batch rows are pruned. Those with only a few late-arriving rows are prefiltered by broadcasting those rows'
    hashes, up to ``MAX_BROADCAST_ROWS`` in total. The remaining partitions are returned in full.
    """
    spark = batch.sparkSession
    snapshot = table.snapshot()
    sparse = _partitions_to_prefilter(
        batch_counts, snapshot.partition_bytes, MAX_BROADCAST_ROWS.of(spark)
    )
    dense = batch_counts.keys() - sparse

    unfiltered = [
        segment
        for segment in snapshot.segments
        if segment.layout != layout or segment.partition in dense
    ]
    to_filter = [
        segment
        for segment in snapshot.segments
        if segment.layout == layout and segment.partition in sparse
    ]
    # Cast to the table's types, since equal numbers of different widths hash differently.
    row_hash = xxhash64(
        *(col(name).cast(snapshot.schema[name].dataType) for name in on)
    )
    hashes = broadcast(
        batch.filter(layout.within(sparse)).select(row_hash.alias("_hash")).distinct()
    )
    prefiltered = read_segments(spark, to_filter, snapshot.schema).join(
        hashes, row_hash == col("_hash"), "left_semi"
    )
    return read_segments(spark, unfiltered, snapshot.schema).unionByName(prefiltered)


def find_new_rows(table: VersionedTable, batch: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in the table, partitioned for writing with ``layout``.

    Null equals null, NaN equals NaN and 0.0 equals -0.0. Rows are compared by aggregation, so heavily duplicated rows
    are combined map-side before the shuffle.
    """
    row_counts = layout.row_counts(batch)

    def find_new_in_partitions(partitions: Set[str | None]) -> DataFrame:
        df = batch.filter(layout.within(partitions))
        stored = find_candidate_matches(
            table,
            df,
            batch.columns,
            layout,
            {name: row_counts[name] for name in partitions},
        )
        combined = df.withColumn("_stored", lit(False)).unionByName(
            stored.withColumn("_stored", lit(True))
        )
        deduplicated = combined.groupBy(*batch.columns).agg(
            bool_or("_stored").alias("_stored")
        )
        return deduplicated.filter("NOT _stored").drop("_stored")

    large_partitions = find_large_partitions(row_counts)
    return layout.gather(
        find_new_in_partitions(row_counts.keys() - large_partitions)
    ).unionByName(find_new_in_partitions(large_partitions))


def _partitions_to_prefilter(
    batch_counts: Mapping[str | None, int],
    stored_bytes: Mapping[str | None, int],
    max_rows: int,
) -> set[str | None]:
    """Select partitions that are much larger in the table than in the batch, up to ``max_rows`` batch rows in total."""
    eligible = [
        name
        for name, count in batch_counts.items()
        if stored_bytes[name] >= count * _PREFILTER_MIN_BYTES_PER_ROW
    ]
    eligible.sort(key=batch_counts.get)
    running_totals = accumulate(map(batch_counts.get, eligible))
    return {
        name
        for name, total in zip(eligible, running_totals, strict=True)
        if total <= max_rows
    }
