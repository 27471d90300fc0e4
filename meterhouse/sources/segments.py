"""Segments: the directories of Parquet files that make up a versioned table.

Segments are immutable. There is one per write and partition, so the segment count depends on write frequency and
the date range covered, not on the number of rows or files.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from meterhouse.functions.paths import extract_parent_dir
from meterhouse.sources.files import is_hidden, list_files
from meterhouse.sources.frames import create_small_df, union_all
from meterhouse.sources.layouts import MAX_OPEN_FILES, STRAY_FLAG, Layout
from meterhouse.sources.locations import Location, OwnedLocation

FILE_URI = "_file_uri"

_FOLDER_URI = "_folder_uri"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Keep row groups smaller than files: each open writer buffers one, and a row group cannot be split across read tasks.
_ROW_GROUP_BYTES = 16 * 2**20

# Spark adds an open cost of several megabytes per file when planning splits, so many tiny segments would pack the
# large files into a few tasks. Segments below this size are scanned separately.
_TINY_BYTES = 2**20


@dataclass(frozen=True)
class Segment:
    """A single data directory of a table.

    Attributes:
        path: The directory path. It may be outside the table location, e.g. for a landed delivery.
        layout: The partition layout it was written with, if any.
        partition: Its partition name in that layout.
        size_bytes: The total size of its files, if the table wrote them.
        version: The table version that added it, or ``None`` while it is staged.
        stored_names: A (current name, physical name or ``None``) pair for each column renamed or added since the write.
    """

    path: str
    layout: Layout | None = None
    partition: str | None = None
    size_bytes: int | None = None
    version: int | None = None
    stored_names: tuple[tuple[str, str | None], ...] = ()


class SegmentIndex:
    """Maps rows to their source segments using the ``FILE_URI`` column."""

    def __init__(self, spark: SparkSession, segments: Iterable[Segment]):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._uris = {
            segment: hadoop_path(segment.path).toUri().toString()
            for segment in segments
        }
        self.segments = list(self._uris)

    def folder_of_row(self) -> Column:
        """Return a row's segment URI: its file's parent directory, or the file itself if registered as a segment."""
        file_uri = col(FILE_URI)
        uris = list(self._uris.values())
        nested_error = raise_error(
            concat(
                lit("Files in subfolders of a segment are not supported: "), file_uri
            )
        )
        return (
            when(extract_parent_dir(file_uri).isin(uris), extract_parent_dir(file_uri))
            .when(file_uri.isin(uris), file_uri)
            .otherwise(nested_error)
        )

    def at(self, segment_uris: Iterable[str | None]) -> list[Segment]:
        """Look up segments by the URIs that ``folder_of_row`` produces."""
        requested_uris = set(segment_uris)
        return [segment for segment, uri in self._uris.items() if uri in requested_uris]

    def holding(self, df: DataFrame) -> list[Segment]:
        """Return the segments that contain at least one row of ``df``."""
        return self.at(
            uri for (uri,) in df.select(self.folder_of_row()).distinct().collect()
        )

    def label(self, df: DataFrame, labels: Iterable[tuple], schema: str) -> DataFrame:
        """Left join ``(segment, *values)`` labels onto ``df`` and drop ``FILE_URI``. Unmatched rows get nulls."""
        records = [(self._uris[segment], *values) for segment, *values in labels]
        labels_df = create_small_df(
            df.sparkSession, records, f"{_FOLDER_URI} string, {schema}"
        )
        keyed_df = df.withColumn(_FOLDER_URI, self.folder_of_row()).drop(FILE_URI)
        return keyed_df.join(labels_df, _FOLDER_URI, "left").drop(_FOLDER_URI)


def write_partitioned(
    df: DataFrame,
    output_dir: Location,
    layouts: Sequence[Layout],
    columns: Sequence[str],
) -> None:
    """Write ``columns`` of ``df`` to a new directory, with one partition level per layout."""
    _write(
        df,
        output_dir,
        {layout.label: layout.partition() for layout in layouts},
        columns,
    )


def write_with_strays(
    df: DataFrame,
    output_dir: Location,
    layouts: Sequence[Layout],
    columns: Sequence[str],
) -> list[Location]:
    """Write like ``write_partitioned``, compacting rows marked with ``STRAY_FLAG``. Return the output directories.

    The input is read once, without a shuffle. Each task writes its stray rows to one file in a staging directory,
    ignoring the innermost partition level. Only the staged rows are read back and shuffled into their partitions.
    """
    *outer_layouts, inner_layout = layouts
    is_stray = col(STRAY_FLAG)
    outer_labels = [layout.label for layout in outer_layouts]
    outer_exprs = {"stray": is_stray} | {
        layout.label: layout.partition() for layout in outer_layouts
    }
    with OwnedLocation(output_dir / "stray=true") as staging_dir:
        _write(
            df,
            output_dir,
            outer_exprs
            | {inner_layout.label: when(~is_stray, inner_layout.partition())},
            columns,
        )
        if staging_dir.exists():
            partition_fields = [
                StructField(layout.label, StringType()) for layout in layouts
            ]
            schema = StructType([*df.select(*columns).schema, *partition_fields])
            staged_df = df.sparkSession.read.schema(schema).parquet(str(staging_dir))
            exprs = {label: col(label) for label in outer_labels} | {
                inner_layout.label: inner_layout.partition()
            }
            _write(
                inner_layout.gather(staged_df), output_dir / "gathered", exprs, columns
            )
    return [output_dir / "stray=false", output_dir / "gathered"]


def partition_folders(root: Location, layout: Layout) -> dict[str | None, Location]:
    """Return the partition directories under ``root``, keyed by partition name."""
    prefix = f"{layout.label}="
    subdirs = {
        unquote(name.removeprefix(prefix)): root / name
        for name in root.names()
        if name.startswith(prefix)
    }
    return {
        None if name == _NULL_PARTITION else name: location
        for name, location in subdirs.items()
    }


def segments_in(output_dir: Location, layout: Layout | None) -> list[Segment]:
    """Return the segments produced by a completed write to ``output_dir``."""
    segment_dirs = (
        partition_folders(output_dir, layout) if layout else {None: output_dir}
    )
    return [
        Segment(str(location), layout, name, location.size_bytes())
        for name, location in segment_dirs.items()
    ]


def read_segments(
    spark: SparkSession,
    segments: Iterable[Segment],
    schema: StructType,
    with_file: bool = False,
) -> DataFrame:
    """Read segments into one DataFrame with ``schema``. ``with_file`` adds the ``FILE_URI`` column.

    Columns are matched by name. Missing columns are null, extra columns are ignored, and numeric types are widened.
    """
    scan_groups = defaultdict(list)
    for segment in segments:
        is_tiny = segment.size_bytes is not None and segment.size_bytes < _TINY_BYTES
        scan_groups[segment.stored_names, is_tiny].append(segment)
    if not scan_groups:
        extra_fields = [StructField(FILE_URI, StringType())] if with_file else []
        return create_small_df(
            spark, [], StructType([*schema.toNullable(), *extra_fields])
        )
    return union_all(
        _scan_segments(spark, group, schema, with_file)
        for group in scan_groups.values()
    )


def list_segment_files(spark: SparkSession, segments: Iterable[Segment]) -> DataFrame:
    """List the data files in ``segments`` with their ``segment_path``, excluding hidden and zero-byte files."""
    files_df = list_files(spark, *(segment.path for segment in segments))
    return files_df.filter(~is_hidden() & (col("size_bytes") > 0)).withColumnRenamed(
        "root", "segment_path"
    )


def _write(
    df: DataFrame,
    output_dir: Location,
    partition_exprs: Mapping[str, Column],
    columns: Sequence[str],
) -> None:
    """Write partitioned Parquet. Unless already configured, enable concurrent writers to avoid sorting by partition."""
    conf = df.sparkSession.conf
    if conf.get(_OPEN_FILES_SETTING, None) is None:
        conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    df = df.select(
        *columns, *(expr.alias(label) for label, expr in partition_exprs.items())
    )
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        *partition_exprs
    ).parquet(str(output_dir))


def _scan_segments(
    spark: SparkSession,
    segments: Sequence[Segment],
    schema: StructType,
    with_file: bool,
) -> DataFrame:
    name_mapping = {name: name for name in schema.names} | dict(
        segments[0].stored_names
    )
    file_schema = StructType(
        [
            StructField(name_mapping[f.name], f.dataType)
            for f in schema
            if name_mapping[f.name]
        ]
    )
    # recursiveFileLookup disables partition discovery, so directory names such as year=2025 do not become columns.
    reader = spark.read.schema(file_schema).option("recursiveFileLookup", True)
    df = reader.parquet(*(segment.path for segment in segments))
    columns = ["*"]
    if segments[0].stored_names:
        columns = [
            (
                col(name_mapping[f.name])
                if name_mapping[f.name]
                else lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in schema
        ]
    if with_file:
        columns.append(col("_metadata.file_path").alias(FILE_URI))
    return df.select(*columns)
