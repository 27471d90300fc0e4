"""Inspect the partitions, files and history of a versioned table as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterhouse.sources.frames import create_small_df, union_all
from meterhouse.sources.layouts import Layout
from meterhouse.sources.segments import Segment, list_segment_files, read_segments
from meterhouse.sources.tables import VersionedTable


def aggregate_by_partition(table: VersionedTable, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` over the current snapshot, grouped by ``layout`` grain and ``partition``."""
    snapshot = table.snapshot()

    def aggregate_layout(layout: Layout | None) -> DataFrame:
        segments = [
            segment for segment in snapshot.segments if segment.layout == layout
        ]
        grain, partition = (
            (layout.grain, layout.partition()) if layout else (None, lit(None))
        )
        return (
            read_segments(table.spark, segments, snapshot.schema)
            .groupBy(
                lit(grain).cast("string").alias("layout"), partition.alias("partition")
            )
            .agg(*aggregates)
            .withColumn("partition", col("partition").cast("string"))
        )

    return union_all(
        map(
            aggregate_layout,
            {snapshot.layout, *(segment.layout for segment in snapshot.segments)},
        )
    )


def list_files_with_partition(
    spark: SparkSession, segments: Sequence[Segment]
) -> DataFrame:
    """List the files referenced by ``segments``, along with each file's ``partition``."""
    segment_partitions = [(segment.path, segment.partition) for segment in segments]
    partitions = create_small_df(
        spark, segment_partitions, "segment_path string, partition string"
    )
    return list_segment_files(spark, segments).join(partitions, "segment_path")


def get_partition_sizes(table: VersionedTable) -> DataFrame:
    """Return the number of live ``files`` and their total ``bytes`` per ``partition``."""
    files = list_files_with_partition(table.spark, table.snapshot().segments)
    return files.groupBy("partition").agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
