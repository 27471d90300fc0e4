"""Detection of token n-grams shared across pages, using a suffix array built by prefix doubling."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix start offsets, sorted by their first ``depth`` tokens, and each suffix's LCP interval id.

    Suffixes share an interval if and only if their longest common prefix (LCP) has at least ``depth`` tokens. Sorting
    deeper is unnecessary, as a longer repeat is covered by its substrings of that length. Tokens must be non-negative.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] += ranks[step:] + 1
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        intervals = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        prefix_length += step
        if prefix_length == depth:
            return suffix_array, intervals
        ranks[suffix_array] = intervals


def max_page_count_per_token(
    tokens: np.ndarray,
    page_indices: np.ndarray,
    canonical_ids: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Return, for each token, the maximum number of distinct pages sharing an n-gram that covers it (at least 1).

    ``tokens`` holds the concatenated tokens of all pages, and ``page_indices`` maps each token to its page. N-grams
    never cross page boundaries. Pages with the same value in ``canonical_ids`` count as one.
    """
    suffix_array, intervals = build_suffix_array(tokens, ngram_size)
    is_repeated = (np.bincount(intervals)[intervals] > 1) & (
        suffix_array + ngram_size <= len(tokens)
    )
    starts = suffix_array[is_repeated]
    intervals = intervals[is_repeated]
    is_within_page = page_indices[starts] == page_indices[starts + ngram_size - 1]
    starts = starts[is_within_page]
    intervals = intervals[is_within_page]
    page_counts = np.bincount(
        np.unique(intervals << 32 | canonical_ids[page_indices[starts]]) >> 32
    )[intervals]
    max_counts = np.ones(len(tokens), np.int64)
    for offset in range(ngram_size):
        max_counts[starts + offset] = np.maximum(
            max_counts[starts + offset], page_counts
        )
    return max_counts
