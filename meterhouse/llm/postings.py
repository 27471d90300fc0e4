"""A positional inverted index of a corpus, stored as a regular table.

The index is partitioned by document. A segment holds a few megabytes of consecutive documents, with word positions
numbered across the segment and one posting list row per term. Row size is independent of corpus size, even for
frequent terms, and building the index requires no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.batches import (
    split_batches_by_size,
    to_byte_buffer,
    strings_from_buffer,
)
from meterhouse.llm.documents import limit_arrow_batch_size, select_id_and_text

_INDEX_SCHEMA = pa.schema(
    [
        ("segment", pa.int64()),
        ("term", pa.string()),
        ("gaps", pa.binary()),
        ("doc_id", pa.int64()),
        ("doc_no", pa.int64()),
        ("n_words", pa.int64()),
    ]
)
_GAP_TYPE = np.dtype("<u4")
_SEGMENTS_PER_TASK = 2**32

# Translation table that lowercases ASCII letters and maps word delimiters (all non-alphanumeric ASCII) to 0.
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, lowercasing ASCII letters only. Return all words in order and the word count of each text."""
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_TERM_BYTES), np.uint8
    )
    in_word = normalized != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = boundaries[::2], boundaries[1::2]
    words = strings_from_buffer(
        normalized[in_word], np.concatenate(([0], np.cumsum(stops - starts)))
    )
    return words.dictionary_encode(), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def build_index(docs: DataFrame, segment_bytes: int = 4 * 2**20) -> DataFrame:
    """Build an inverted index of every word in the documents. Write it to Parquet to reuse it across searches.

    Rows with a ``term`` store its positions in a ``segment``, delta-encoded as ``gaps``. Rows with a null term store
    document metadata: ``doc_id``, ``doc_no`` (its ordinal in the segment) and ``n_words``.

    Null or empty text has no words, and text larger than ``segment_bytes`` gets its own segment. Every row is indexed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    return limit_arrow_batch_size(select_id_and_text(docs)).mapInArrow(
        partial(_index_partition, segment_bytes), from_arrow_schema(_INDEX_SCHEMA)
    )


def decode_positions(gaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode posting lists into a flat array of positions, ascending within each row, and the count per row."""
    data, offsets = to_byte_buffer(gaps)
    prefix_sums = np.cumsum(data.view(_GAP_TYPE), dtype=np.int64)
    row_starts = offsets // _GAP_TYPE.itemsize
    counts = np.diff(row_starts)
    return (
        prefix_sums
        - np.repeat(np.concatenate(([0], prefix_sums))[row_starts[:-1]], counts),
        counts,
    )


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() * _SEGMENTS_PER_TASK
    for segment, batch in enumerate(
        split_batches_by_size(batches, segment_bytes), first_segment
    ):
        words, n_words = split_terms(batch["text"])
        yield _build_index_batch(
            segment,
            doc_id=batch["doc_id"],
            doc_no=np.arange(len(batch)),
            n_words=n_words,
        )
        yield _build_index_batch(
            segment,
            term=words.dictionary.cast(pa.string()),
            gaps=_encode_positions(words),
        )


def _encode_positions(words: pa.DictionaryArray) -> pa.Array:
    """Delta-encode each distinct word's positions as its first position followed by the gaps between positions."""
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(_GAP_TYPE)
    row_starts = np.concatenate(([0], np.cumsum(np.bincount(term_ids))))
    gaps = positions - np.roll(positions, 1)
    gaps[row_starts[:-1]] = positions[row_starts[:-1]]
    offsets = (row_starts * _GAP_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_starts) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(gaps)],
    )


def _build_index_batch(segment: int, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_cols = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.RecordBatch.from_pydict(
        {**null_cols, "segment": np.full(n_rows, segment), **columns}, _INDEX_SCHEMA
    )
