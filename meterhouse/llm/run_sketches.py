"""Approximate membership sketches that prune n-gram lookups, using one or two bytes per n-gram.

A sketch stores the hash buckets of its n-grams. It can return false positives, but never false negatives.
"""

from collections.abc import Sequence

import numpy as np

from meterhouse.llm.batches import compress_zstd, decompressed, concat_ranges

_BUCKET_BITS = 22


def build_sketch(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a sketch from n-gram ``hashes`` sorted in ascending order. Those with a count above 1 are stored twice."""
    deltas = np.diff(np.repeat(_hash_buckets(hashes), np.minimum(counts, 2)), prepend=0)
    # Byte-shuffle the deltas: their high bytes are mostly zero and compress best when contiguous.
    return compress_zstd(deltas.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def find_candidate_duplicates(
    hashes: np.ndarray, sketches: Sequence[bytes]
) -> list[np.ndarray]:
    """Return the ``hashes`` each sketch may contain, excluding those whose bucket occurs only once across sketches."""
    decoded = list(map(_decode_sketch, sketches))
    hashes = np.sort(
        hashes[
            np.bincount(np.concatenate(decoded), minlength=2**_BUCKET_BITS)[
                _hash_buckets(hashes)
            ]
            > 1
        ]
    )
    hashes = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
    buckets = _hash_buckets(hashes)
    is_candidate = np.zeros(2**_BUCKET_BITS, bool)
    is_candidate[buckets] = True

    def find_matching_hashes(sketch_buckets: np.ndarray) -> np.ndarray:
        sketch_buckets = sketch_buckets[
            is_candidate[sketch_buckets] & (np.diff(sketch_buckets, prepend=-1) > 0)
        ]
        starts = np.searchsorted(buckets, sketch_buckets)
        return hashes[
            concat_ranges(
                starts, np.searchsorted(buckets, sketch_buckets, "right") - starts
            )
        ]

    return list(map(find_matching_hashes, decoded))


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)) + 2 ** (_BUCKET_BITS - 1)


def _decode_sketch(sketch: bytes) -> np.ndarray:
    deltas = (
        np.frombuffer(decompressed(sketch), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
    )
    return np.cumsum(deltas, dtype=np.int64)
