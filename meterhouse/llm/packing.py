"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Each context window is a bin. The algorithm balances the number of open windows across fill levels, so the next
document is likely to fill one exactly, whatever its length.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.batches import rows_to_batch, split_batches_by_size
from meterhouse.llm.documents import limit_arrow_batch_size, select_id_and_text
from meterhouse.llm.tokenization import BatchEncoder, load_tokenizer, token_sizes

ID_TYPE = np.dtype("<u4")

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_BATCH_BYTES = 2_600_000
_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Piece":
        """Return a piece with a copy of ``ids[start:stop]``. A view would keep the whole document in memory."""
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


def find_best_fill_level(open_counts: np.ndarray, size: int) -> int:
    """Return the fill level where adding ``size`` minimizes the sum of squared counts; 0 means a new window.

    ``open_counts[level]`` counts the partially filled windows, for levels 0 to capacity. Ties go to the fullest window.
    """
    source_counts = open_counts[: len(open_counts) - size]
    target_counts = open_counts[size:]
    cost_delta = np.where(
        source_counts > 0, 2 * (target_counts - source_counts + 1), np.inf
    )
    cost_delta[0] = 2 * target_counts[0] + 1
    # A window that becomes full is no longer counted.
    cost_delta[-1] -= 1
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


class SumOfSquaresPacker:
    """An online bin packer that emits each window as soon as it is full."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._reset()

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Split a document into full windows and a remainder, pack the pieces, and yield any completed windows."""
        for start in range(0, len(document.ids), self._capacity):
            piece = document.part(start, start + self._capacity)
            level = find_best_fill_level(self._open_at, len(piece.ids))
            window = self._take(level) if level else []
            window.append(piece)
            if level + len(piece.ids) == self._capacity:
                yield window
            else:
                self._put(level + len(piece.ids), window)
        if self._n_open > self._max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Flush all open windows, filling the fullest from the emptiest so that only the last can be partial."""
        windows = deque(
            (level, window)
            for level in sorted(self._windows)
            for window in self._windows[level]
        )
        self._reset()
        unassigned: list[Piece] = []
        while windows or unassigned:
            level, window = windows.pop() if windows else (0, [])
            while (free_space := self._capacity - level) and (unassigned or windows):
                unassigned = unassigned or windows.popleft()[1]
                piece = unassigned.pop()
                if len(piece.ids) > free_space:
                    unassigned.append(piece.part(free_space))
                window.append(piece.part(0, free_space))
                level += len(window[-1].ids)
            yield window

    def _take(self, level: int) -> list[Piece]:
        self._open_at[level] -= 1
        self._n_open -= 1
        return self._windows[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self._open_at[level] += 1
        self._n_open += 1
        self._windows[level].append(window)

    def _reset(self) -> None:
        self._open_at = np.zeros(self._capacity + 1, np.int64)
        self._n_open = 0
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian uint32. Every token belongs to exactly one piece.

    Partitions are packed independently, so there is no shuffle and failed tasks can simply be retried. A document is
    split if it exceeds the capacity, or to fill open windows during a flush, which happens at the end of a task and
    whenever more than ``max_open`` are open. Each flush leaves at most one partial sequence. Sequence ids are unique
    but not consecutive, and which documents share a sequence depends on the input partitioning.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one id")
    tokenizer = load_tokenizer(tokenizer_file)
    # The vocabulary has a fixed size. Broadcast it so that it is loaded once per worker instead of once per task.
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, token_sizes(tokenizer))
    )
    pack = partial(_pack_partition, vocabulary, end_id, capacity, max_open)
    return limit_arrow_batch_size(select_id_and_text(docs)).mapInArrow(
        pack, from_arrow_schema(_PIECES_SCHEMA)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column to packed pieces so that readers can verify ``ids``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and the piece ``lengths`` in order.

    A sequence whose length is a power of two is not padded, as it can be batched with others of that length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_ids") == 1, col("n_ids")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        ids, padded_length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_ids")
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _pack_partition(
    vocabulary: Broadcast,
    end_id: int,
    capacity: int,
    max_open: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(*vocabulary.value)
    packer = SumOfSquaresPacker(capacity, max_open)
    sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
    eos_ids = np.array([end_id], ID_TYPE)
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        windows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            windows.extend(
                packer.add(
                    Piece(
                        doc_id,
                        len(ids) + 1,
                        0,
                        np.concatenate((ids, eos_ids), dtype=ID_TYPE),
                    )
                )
            )
        yield _windows_to_batch(windows, sequence_ids)
    yield _windows_to_batch(list(packer.close()), sequence_ids)


def _windows_to_batch(
    windows: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return rows_to_batch(rows, _PIECES_SCHEMA)
