"""Detect benchmark contamination in a corpus using phrase and proximity search over a positional index."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.batches import slice_by_weight, concat_ranges
from meterhouse.llm.documents import text_or_empty
from meterhouse.llm.postings import build_index, decode_positions, split_terms
from meterhouse.sources.frames import union_all
from meterhouse.sources.scratch import LoopState, materialize

_DOCUMENT_KEY = ["segment", "doc_no"]
_SPAN_COLUMNS = (*_DOCUMENT_KEY, "doc_id", "start", "end")
_MATCHES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SPAN_COLUMNS), ("item_id", pa.string())]
)
_CANDIDATE_BATCH_SIZE = 2**19


class _Phrases(NamedTuple):
    """Equal-length phrases, each stored as a row of term IDs and the index of its source item."""

    terms: np.ndarray
    items: np.ndarray


class _Postings:
    """A segment's posting lists as one sorted key array, with term ID in the high 32 bits and position in the low."""

    def __init__(self, terms: np.ndarray, gaps: pa.Array, n_terms: int):
        positions, counts = decode_positions(gaps)
        keys = np.sort(np.repeat(terms.astype(np.int64), counts) << 32 | positions)
        self._keys = np.concatenate(([-(2**32)], keys, [(n_terms + 1) << 32]))
        self._firsts = np.searchsorted(self._keys, np.arange(n_terms + 1) << 32)
        self.frequencies = np.diff(self._firsts)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return all positions of each term, concatenated in input order."""
        return self._keys[
            concat_ranges(self._firsts[terms], self.frequencies[terms])
        ] & (2**32 - 1)

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value far past the segment if none."""
        return self._keys[np.searchsorted(self._keys, (terms << 32) + positions)] - (
            terms << 32
        )

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position, or a large negative value if none."""
        return self._keys[
            np.searchsorted(self._keys, (terms << 32) + positions) - 1
        ] - (terms << 32)


def search_index(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Search the indexed documents for phrases from the benchmark ``items`` (``item_id``, ``text``).

    A phrase is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where its words
    appear in order with at most ``slop`` intervening words in total; 0 requires an exact match. Overlapping matches
    from the same item are merged. Returns ``segment``, ``doc_no``, ``doc_id``, the word offsets ``start`` and ``end``
    (exclusive), and ``item_id`` as a string.

    Items are processed in blocks of about ``block_bytes`` to limit the data sent to each task. Only the postings for a
    block's terms are shuffled, grouped by segment. Items without words match nothing, and a null ``item_id`` is
    treated as an empty string.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative"
        )
    items = items.select(
        *(text_or_empty(col(name)).alias(name) for name in ("item_id", "text"))
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    blocks = (
        items.where(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == i)
        for i in range(n_blocks)
    )
    return union_all(
        materialize(_search_block(index, block.toArrow(), window, slop))
        for block in blocks
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Search the documents for benchmark items, using a temporary index about the size of the corpus.

    For each row, returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted matching
    ``item_ids``, and their ``spans`` as word offsets. Null or empty text has no words and no matches. Each input row
    produces one output row, including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces empty output.
    """
    state = LoopState()
    index = state.replace(build_index(docs))
    sorted_spans = sort_array(collect_set(struct("start", "end", "item_id")))
    matches_df = (
        search_index(index, items, window, slop)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sorted_spans.alias("spans"))
    )
    spans = coalesce("spans", array().cast(matches_df.schema["spans"].dataType))
    joined_df = index.where(col("term").isNull()).join(
        matches_df, _DOCUMENT_KEY, "left"
    )
    result_df = joined_df.select(
        "doc_id",
        "n_words",
        _count_covered_words(spans).alias("n_hit"),
        sort_array(array_distinct(spans["item_id"])).alias("item_ids"),
        spans.alias("spans"),
    )
    return state.replace(result_df)


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        new_words = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    return aggregate(
        sorted_spans, expr("named_struct('words', 0L, 'end', 0L)"), add_span
    )["words"]


def _search_block(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    words, n_words = split_terms(items["text"].combine_chunks())
    phrases = _windows(words.indices.to_numpy(), n_words, window)
    n_terms = len(words.dictionary)
    vocabulary = pa.table(
        {"term": words.dictionary.cast(pa.string()), "term_no": np.arange(n_terms)}
    )
    joined_df = index.join(
        broadcast(index.sparkSession.createDataFrame(vocabulary)), "term", "left"
    )
    filtered_df = joined_df.where(
        col("term").isNull() | col("term_no").isNotNull()
    ).drop("term")
    search = partial(
        _search_segment, phrases, items["item_id"].combine_chunks(), n_terms, slop
    )
    return filtered_df.groupBy("segment").applyInArrow(
        lambda rows: search(rows), from_arrow_schema(_MATCHES_SCHEMA)
    )


def _windows(terms: np.ndarray, n_words: np.ndarray, window: int) -> list[_Phrases]:
    lengths = np.minimum(n_words, window)
    item_offsets = np.cumsum(n_words) - n_words
    phrase_groups = []
    for length in np.unique(lengths[lengths > 0]):
        items = np.flatnonzero(lengths == length)
        counts = n_words[items] - length + 1
        starts = concat_ranges(item_offsets[items], counts)
        phrase_groups.append(
            _Phrases(
                terms[starts[:, None] + np.arange(length)], np.repeat(items, counts)
            )
        )
    return phrase_groups


def _search_segment(
    phrases: list[_Phrases], item_ids: pa.Array, n_terms: int, slop: int, rows: pa.Table
) -> pa.Table:
    documents = rows.filter(pc.field("doc_no").is_valid()).sort_by("doc_no")
    posting_lists = rows.filter(pc.field("term_no").is_valid())
    postings = _Postings(
        posting_lists["term_no"].to_numpy(),
        posting_lists["gaps"].combine_chunks(),
        n_terms,
    )
    doc_offsets = np.concatenate(([0], np.cumsum(documents["n_words"].to_numpy())))
    spans = np.empty((3, 0), np.int64)
    for phrase_group in phrases:
        for matches in _find_phrase_matches(postings, phrase_group, slop):
            in_same_doc = np.searchsorted(
                doc_offsets, matches[1], "right"
            ) == np.searchsorted(doc_offsets, matches[2], "right")
            spans = _merge_overlapping_spans(
                np.hstack((spans, matches[:, in_same_doc]))
            )
    items, first_pos, last_pos = spans
    doc_nos = np.searchsorted(doc_offsets, first_pos, "right") - 1
    matched_docs = documents.select([*_DOCUMENT_KEY, "doc_id"]).take(doc_nos)
    relative_offsets = [
        first_pos - doc_offsets[doc_nos],
        last_pos + 1 - doc_offsets[doc_nos],
    ]
    return pa.table(
        [*matched_docs.columns, *relative_offsets, item_ids.take(items)],
        schema=_MATCHES_SCHEMA,
    )


def _find_phrase_matches(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[np.ndarray]:
    """Yield the item index, first position and last position of every phrase match, in bounded batches.

    Candidates come from the positions of each phrase's rarest term. They are then intersected with the posting lists
    of the remaining terms, rarest first, with each list shifted by the term's offset in the phrase.
    """
    frequencies = postings.frequencies[phrases.terms]
    eligible_indices = np.flatnonzero(frequencies.min(axis=1))
    for batch_slice in slice_by_weight(
        frequencies[eligible_indices].min(axis=1), _CANDIDATE_BATCH_SIZE
    ):
        batch_indices = eligible_indices[batch_slice]
        terms = phrases.terms[batch_indices].astype(np.int64)
        frequency_order = np.argsort(frequencies[batch_indices], axis=1)
        rarest_terms = terms[np.arange(len(batch_indices)), frequency_order[:, 0]]
        phrase_indices = np.repeat(
            np.arange(len(batch_indices)), postings.frequencies[rarest_terms]
        )
        starts = postings.positions(rarest_terms) - frequency_order[phrase_indices, 0]
        for offsets in frequency_order.T[1:]:
            expected = starts + offsets[phrase_indices]
            within_slop = (
                postings.next_from(
                    terms[phrase_indices, offsets[phrase_indices]], expected - slop
                )
                <= expected + slop
            )
            phrase_indices = phrase_indices[within_slop]
            starts = starts[within_slop]
        for shift in range(slop + 1):
            matched_indices, first_pos, last_pos = _find_shortest_spans(
                postings, terms, phrase_indices, starts - shift, slop
            )
            yield np.stack(
                (phrases.items[batch_indices[matched_indices]], first_pos, last_pos)
            )


def _find_shortest_spans(
    postings: _Postings,
    terms: np.ndarray,
    phrase_indices: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index and shortest span of each phrase whose terms occur in order from its start, within ``slop``."""
    last_pos = starts - 1
    for offset in range(terms.shape[1]):
        last_pos = postings.next_from(terms[phrase_indices, offset], last_pos + 1)
        within_slop = last_pos <= starts + offset + slop
        phrase_indices = phrase_indices[within_slop]
        starts = starts[within_slop]
        last_pos = last_pos[within_slop]
    first_pos = last_pos
    for offset in reversed(range(terms.shape[1] - 1)):
        first_pos = postings.last_before(terms[phrase_indices, offset], first_pos)
    return phrase_indices, first_pos, last_pos


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans of the same item. Each column of ``spans`` is (item, first position, last position)."""
    items, first_pos, last_pos = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max = np.maximum.accumulate(items << 32 | last_pos)
    is_new_span = (items << 32 | first_pos) > np.concatenate(([-1], running_max))[:-1]
    return np.stack(
        (
            items[is_new_span],
            first_pos[is_new_span],
            running_max[np.roll(is_new_span, -1)] & (2**32 - 1),
        )
    )
