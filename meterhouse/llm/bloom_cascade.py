"""Bloom filter cascades for exact, join-free set membership over a known key universe (Larisch et al., 2017).

The first filter contains the listed keys. The second contains the first filter's false positives among the unlisted
keys, the third contains the second's false positives among the listed keys, and so on until none remain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from meterhouse.sources.scratch import materialize

# A cascade is serialized with every task and takes two to eight bytes per listed key.
MAX_CASCADE_KEYS = 4_000_000

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, with one hash function per seed in ``seeds``."""

    seeds: range
    words: tuple[int, ...]

    def may_hold(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible, but false negatives are not."""
        # Spark constant-folds this into one array; a list of literals would be sent to the JVM one value at a time.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        bits = _bit_positions(key, self.seeds, len(self.words))
        return forall(
            bits,
            lambda bit: getbit(words[_word_index(bit)], (bit % _WORD_BITS).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternate between listed and unlisted keys, covering hash partition ``part`` of ``parts``."""

    levels: tuple[BloomFilter, ...]
    part: int
    parts: int

    def contains(self, key: Column) -> Column:
        """Test whether a key from the universe is listed and belongs to this partition.

        The first level that rejects the key determines the result.
        """
        level_results = [
            when(~level.may_hold(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        ]
        is_listed = coalesce(*level_results, lit(len(self.levels) % 2 == 1))
        return (_hash_partition_id(key, self.parts) == self.part) & is_listed


def build_cascades(
    listed: DataFrame,
    universe: DataFrame,
    error_rate: float = 1 / 16,
    max_keys: int = MAX_CASCADE_KEYS,
) -> Iterator[BloomCascade]:
    """Build cascades that together determine exactly which ``key`` values in ``universe`` are also in ``listed``.

    Each cascade covers up to roughly ``max_keys`` listed keys present in the universe, which bounds the size of the
    bit arrays collected to the driver at once. ``error_rate`` is the false positive rate per level; a lower rate
    uses more bits but fewer levels. Null keys are dropped and the rest are deduplicated.
    """
    combined = listed.select("key", lit(True).alias("listed")).union(
        universe.select("key", lit(False))
    )
    tagged = (
        combined.dropna()
        .groupBy("key")
        .agg(F.max("listed").alias("listed"), F.min("listed").alias("unused"))
    )
    keys = materialize(tagged.filter("NOT unused").drop("unused"))
    n_parts = max(math.ceil(keys.filter("listed").count() / max_keys), 1)
    for part in range(n_parts):
        part_keys = keys.filter(_hash_partition_id(col("key"), n_parts) == part)
        yield BloomCascade(
            _build_levels(
                part_keys.filter("listed"), part_keys.filter("NOT listed"), error_rate
            ),
            part,
            n_parts,
        )


def _build_levels(
    included: DataFrame, excluded: DataFrame, error_rate: float
) -> tuple[BloomFilter, ...]:
    n_excluded = excluded.count()
    levels: list[BloomFilter] = []
    while n_included := included.count():
        # The first level is probed with the whole universe, so cap its error rate to keep later levels no larger.
        n_hashes = math.ceil(
            -math.log2(min(error_rate, n_included / max(n_excluded, 1)))
        )
        n_words = math.ceil(n_included * n_hashes / math.log(2) / _WORD_BITS)
        first_seed = levels[-1].seeds.stop if levels else 0
        levels.append(
            _build_filter(included, range(first_seed, first_seed + n_hashes), n_words)
        )
        false_positives = materialize(excluded.filter(levels[-1].may_hold(col("key"))))
        included, excluded, n_excluded = false_positives, included, n_included
    return tuple(levels)


def _build_filter(keys: DataFrame, seeds: range, n_words: int) -> BloomFilter:
    bits = keys.select(explode(_bit_positions(col("key"), seeds, n_words)).alias("bit"))
    mask = expr(f"shiftleft(1L, int(bit % {_WORD_BITS}))")
    words = dict(bits.groupBy(_word_index(col("bit"))).agg(bit_or(mask)).collect())
    return BloomFilter(seeds, tuple(words.get(index, 0) for index in range(n_words)))


def _bit_positions(key: Column, seeds: range, n_words: int) -> Column:
    all_seeds = sequence(lit(seeds[0]), lit(seeds[-1]))
    return transform(
        all_seeds, lambda seed: pmod(xxhash64(seed, key), lit(n_words * _WORD_BITS))
    )


def _word_index(bit: Column) -> Column:
    return floor(bit / _WORD_BITS).cast("int")


def _hash_partition_id(key: Column, n_parts: int) -> Column:
    return pmod(xxhash64(key), lit(n_parts))
