"""Compare table versions while scanning each segment only once."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from meterhouse.sources.segments import FILE_URI, SegmentIndex, read_segments
from meterhouse.sources.tables import VERSION, VersionedTable


def aggregate_by_version(
    table: VersionedTable,
    aggregates: Sequence[Column],
    by: Sequence[Column | str] = (),
    versions: Iterable[int] | None = None,
) -> DataFrame:
    """Compute aliased counts and sums grouped by ``VERSION`` and the ``by`` keys, for all versions by default.

    Rows are pre-aggregated per file in a single scan. These partial aggregates are then summed for each version
    that references the file's segment, so the scan cost does not grow with the number of versions.
    """
    snapshots = (
        table.history()
        if versions is None
        else map(table.snapshot, sorted(set(versions)))
    )
    schemas, version_ranges = [], defaultdict(list)
    for snapshot in snapshots:
        if snapshot.schema not in schemas:
            schemas.append(snapshot.schema)
        for segment in snapshot.segments:
            ranges = version_ranges[replace(segment, version=None)]
            first_version = (
                ranges.pop()[0]
                if ranges and ranges[-1][1] == snapshot.version - 1
                else snapshot.version
            )
            ranges.append((first_version, snapshot.version))
    if len(schemas) > 1:
        raise ValueError("Versions with different schemas have to be read one by one")

    df = read_segments(
        table.spark,
        version_ranges,
        schemas[0] if schemas else table.snapshot().schema,
        with_file=True,
    )
    per_file = df.groupBy(FILE_URI, *by).agg(*aggregates)
    keys = per_file.columns[1 : len(by) + 1]
    measures = per_file.columns[len(by) + 1 :]
    range_rows = [
        (segment, *bounds)
        for segment, ranges in version_ranges.items()
        for bounds in ranges
    ]
    with_ranges = SegmentIndex(table.spark, version_ranges).label(
        per_file, range_rows, "_first bigint, _last bigint"
    )
    per_version = with_ranges.withColumn(
        VERSION, explode(sequence("_first", "_last"))
    ).groupBy(VERSION, *keys)
    return per_version.agg(*(F.sum(name).alias(name) for name in measures))
