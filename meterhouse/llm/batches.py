"""Helpers for processing Arrow batches of text on executors, with memory usage independent of partition size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of ``text``. An oversized row gets its own batch.

    Arrow's memory pool retains freed memory and workers are reused across tasks, so it is released after each batch.
    """
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's contiguous bytes and its value offsets, including the final end offset."""
    binary_array = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and value ``offsets``, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def compress_zstd(data: bytes) -> bytes:
    """Compress ``data`` with Zstandard, which produces less shuffle data than Spark's default codec."""
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def decompressed(packed: bytes) -> bytes:
    """Decompress the output of ``compress_zstd``."""
    return pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``rows``, which may be empty."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
