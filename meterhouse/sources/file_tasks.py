"""Executor-side functions to list, describe, copy and delete files. Trip rows are never deserialized in Python.

This module is pickled by value, so executors need PyArrow but not ``meterhouse``. It must not import from the package.
"""

import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyarrow.parquet import FileMetaData, read_metadata
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_OUTCOME_SCHEMA = "label string, row_count bigint, error string"
LISTING_SCHEMA = (
    "root string, object_path string, size_bytes bigint, modified_at timestamp_ntz"
)
FILE_RECORD_SCHEMA = """
    segment_path string, file_path string, file_size bigint, record_count bigint,
    min_pickup timestamp_ntz, max_pickup timestamp_ntz
"""

_COPY_BUFFER_BYTES = 8 * 2**20
_QUALIFIED_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)", re.DOTALL)


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, authority, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups(
        default=""
    )
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def is_subpath(path: str, parent_dir: str) -> bool:
    """Return whether a qualified path is under ``parent_dir``."""
    return path.startswith(f"{parent_dir}/") and ".." not in path.split("/")


def list_folders(
    in_depth: bool, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each entry with a null size into its file metadata or, for a directory, its direct children.

    With ``in_depth``, list directories recursively and return only files. Nonexistent paths are skipped.
    """
    for batch in listing:
        yield batch.filter(batch["size_bytes"].is_valid())
        for entry in batch.filter(batch["size_bytes"].is_null()).to_pylist():
            fs, path = resolve_filesystem(entry["object_path"])
            file_infos = [fs.get_file_info(path)]
            if not file_infos[0].is_file:
                file_infos = fs.get_file_info(
                    FileSelector(path, allow_not_found=True, recursive=in_depth)
                )
            entries = [
                (
                    entry["root"],
                    entry["object_path"] + info.path[len(path) :],
                    info.size,
                    info.mtime,
                )
                for info in file_infos
                if info.is_file or (info.type == FileType.Directory and not in_depth)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(batch.schema))
            )


def describe_files(
    time_column: str, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the row count and the min/max of ``time_column`` from the footer of each listed Parquet file."""
    str_cols = ("segment_path", "file_path")
    int_cols = ("file_size", "record_count")
    ts_cols = ("min_pickup", "max_pickup")
    column_types = (
        (str_cols, pa.string()),
        (int_cols, pa.int64()),
        (ts_cols, pa.timestamp("us")),
    )
    record_type = pa.struct(
        [(name, dtype) for names, dtype in column_types for name in names]
    )
    for batch in listing:
        records = []
        for entry in batch.to_pylist():
            fs, path = resolve_filesystem(entry["object_path"])
            footer = read_metadata(path, filesystem=fs)
            file_fields = (
                entry["segment_path"],
                entry["object_path"],
                entry["size_bytes"],
            )
            records.append(
                (*file_fields, footer.num_rows, *_time_bounds(footer, time_column))
            )
        yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))


def copy_files(transfers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``origin`` to its ``target`` and yield its ``label`` with either a ``row_count`` or an ``error``."""
    schema = pa.schema(
        [("label", pa.string()), ("row_count", pa.int64()), ("error", pa.string())]
    )
    for batch in transfers:
        for transfer in batch.to_pylist():
            try:
                result = {
                    "row_count": copy_parquet(transfer["origin"], transfer["target"])
                }
            except (pa.ArrowInvalid, OSError) as error:
                result = {
                    "error": f"Could not copy {transfer['origin']} as Parquet: {error}"
                }
            yield pa.RecordBatch.from_pylist(
                [{"label": transfer["label"], **result}], schema
            )


def copy_parquet(source: str, target: str) -> int:
    """Copy a Parquet file and return its row count. Writes a temp file and renames it, so task retries are safe."""
    source_fs, source_path = resolve_filesystem(source)
    target_fs, target_path = resolve_filesystem(target)
    with source_fs.open_input_file(source_path) as source_file:
        row_count = read_metadata(source_file).num_rows
        if target_fs.get_file_info(target_path).size != source_file.size():
            target_dir, _, file_name = target_path.rpartition("/")
            temp_path = f"{target_dir}/.{file_name}.{uuid.uuid4().hex}"
            target_fs.create_dir(target_dir)
            source_file.seek(0)
            with target_fs.open_output_stream(temp_path, compression=None) as temp_file:
                shutil.copyfileobj(source_file, temp_file, _COPY_BUFFER_BYTES)
            target_fs.move(temp_path, target_path)
    return row_count


def remove_files(own_folder: str, rows: Iterable[tuple[str]]) -> None:
    """Delete the given files if they exist. Raises ``PermissionError`` for a path outside ``own_folder``."""
    for (qualified_path,) in rows:
        if not is_subpath(qualified_path, own_folder):
            raise PermissionError(f"{qualified_path} was not made by this run")
        fs, path = resolve_filesystem(qualified_path)
        if fs.get_file_info(path).is_file:
            fs.delete_file(path)


def _time_bounds(
    footer: FileMetaData, column: str
) -> tuple[datetime | None, datetime | None]:
    """Return a column's min and max, or ``(None, None)`` if any non-empty row group lacks timestamp statistics."""
    if column not in footer.schema.names:
        return None, None
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    statistics = [
        group.column(footer.schema.names.index(column)).statistics
        for group in row_groups
        if group.num_rows
    ]
    if any(
        stats is None or stats.logical_type.type != "TIMESTAMP" for stats in statistics
    ):
        return None, None
    timestamps = [
        ts for stats in statistics if stats.has_min_max for ts in (stats.min, stats.max)
    ]
    return min(timestamps, default=None), max(timestamps, default=None)
