"""Token n-gram counting by 64-bit hash. Hashes are stable across tasks, so partial counts can be summed."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(pages: pa.ListArray, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's start offset in the flattened tokens and its hash. N-grams never cross page boundaries."""
    tokens = pages.flatten().dictionary_encode()
    page_indices = pages.value_parent_indices().to_numpy()
    vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        tokens.indices.to_numpy()
    ]
    hashes = np.zeros(max(len(token_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += token_hashes[offset : offset + len(hashes)]
    starts = np.flatnonzero(
        page_indices[: len(hashes)] == page_indices[ngram_size - 1 :]
    )
    return starts, hashes[starts].view(np.int64)


def count_distinct_owners(
    ngrams: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``ngrams`` and the number of distinct owners of each. ``owner_ids`` are zero-based."""
    unique_ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    pairs = np.sort(ngram_ids << 32 | owner_ids)
    return unique_ngrams, np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32)


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray, dup_group_ids: np.ndarray
) -> np.ndarray:
    """Return the total count of each entry's n-gram. Entries sharing an n-gram and a positive group id count once."""
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(ngram_ids, counts * (dup_group_ids == 0)).astype(np.int64)
    group_ngram_ids = (
        np.unique((ngram_ids << 32 | dup_group_ids)[dup_group_ids > 0]) >> 32
    )
    return (totals + np.bincount(group_ngram_ids, minlength=len(totals)))[ngram_ids]


def max_ngram_count_per_token(
    pages: pa.ListArray, ngram_size: int, ngrams: pa.Array, counts: np.ndarray
) -> np.ndarray:
    """Return the maximum count of any n-gram covering each token. N-grams missing from ``ngrams`` default to 1."""
    starts, hashes = hash_ngrams(pages, ngram_size)
    match_indices = pc.index_in(hashes, value_set=ngrams).fill_null(-1).to_numpy()
    starts = starts[match_indices >= 0]
    counts = counts[match_indices[match_indices >= 0]]
    max_counts = np.ones(len(pages.flatten()), np.int64)
    for offset in range(ngram_size):
        max_counts[starts + offset] = np.maximum(max_counts[starts + offset], counts)
    return max_counts
