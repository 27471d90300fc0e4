"""A hierarchical index for Hamming distance search over 64-bit fingerprints (Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node of a binary tree over that order stores a
mask of the bits shared by its whole subtree, along with their values. A node's mask is a superset of its parent's, so
the distance between two nodes never decreases with depth. Once it exceeds the threshold, all pairs below are pruned.
"""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 2**17


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A binary tree index over a non-empty array of unsigned 64-bit fingerprints."""

    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        patterns = fingerprints[self._order]
        masks = ~np.zeros_like(patterns)
        self._levels = [(masks, patterns)]
        while len(patterns) > 1:
            left = np.arange(0, len(patterns), 2)
            right = np.minimum(left + 1, len(patterns) - 1)
            masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            patterns = patterns[left] & masks
            self._levels.append((masks, patterns))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs within Hamming distance ``max_distance``, in batches of bounded size."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield self._order[left[left < right]], self._order[right[left < right]]
                continue
            masks, patterns = self._levels[height - 1]
            left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
            right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
            is_valid = (left <= right) & (right < len(masks))
            left, right = left[is_valid], right[is_valid]
            is_close = (
                np.bitwise_count(
                    (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
                )
                <= max_distance
            )
            left, right = left[is_close], right[is_close]
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((height - 1, left[batch], right[batch]))

    def clusters(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest index in its connected component, using close pairs as edges."""
        roots = np.arange(len(self._order))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        return roots
