"""Near-duplicate detection that clusters documents by the Hamming distance between their SimHash fingerprints."""

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterhouse.llm.components import find_connected_components
from meterhouse.llm.documents import (
    broadcast_if_small,
    limit_arrow_batch_size,
    select_id_and_text,
    text_or_empty,
    exclude_doc_ids,
)
from meterhouse.llm.gray_index import GrayIndex
from meterhouse.operators.joins import lookup_join
from meterhouse.sources.frames import union_all
from meterhouse.sources.scratch import materialize

SEED = 42
BITS = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in over half its XXH64 shingle hashes, including duplicates.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text shorter than ``shingle_words`` is treated
    as a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(SEED)),
        "<u8",
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    majority = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little"), "little")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``, stored as a signed long."""
    fingerprint = _fingerprint_column(col("text"), shingle_words).alias("fingerprint")
    return limit_arrow_batch_size(select_id_and_text(docs)).select(
        "doc_id", fingerprint
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, index_size: int = 2**15
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) that connect the near duplicates among distinct ``fingerprints``.

    The edges form the same connected components as all pairs within Hamming distance ``max_distance``. Each task
    searches a Gray-order index of about ``index_size`` fingerprints and emits at most one edge per fingerprint instead
    of all pairs. Fingerprints are bucketed with the same banding scheme used within an index; see ``_band_masks``.
    Oversized buckets (``node``), such as those with very many near duplicates, are split recursively.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"The distance must be under {BITS // 2} bits, by which unrelated texts differ"
        )
    root_masks = (
        fingerprints.sparkSession.range(-1, 0)
        .toDF("varying")
        .select(_band_masks(max_distance))
        .first()[0]
    )
    root = fingerprints.select(
        "fingerprint",
        lit(0).alias("node"),
        lit(root_masks).cast("array<long>").alias("masks"),
    )
    pending, finalized = _split_nodes(root), []
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    while True:
        bucket_stats = pending.groupBy("node").agg(
            count("*").alias("members"), varying_bits
        )
        oversized = bucket_stats.filter(
            col("members") > max(index_size, 2**max_distance)
        )
        split_masks = materialize(oversized.select("node", _band_masks(max_distance)))
        if split_masks.isEmpty():
            break
        with_masks = lookup_join(pending, split_masks, ["node"])
        finalized.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = materialize(_split_nodes(with_masks))
    members = union_all([*finalized, pending])
    n_indexes = max(
        math.ceil(members.count() / index_size),
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = members.select(
        pmod("node", lit(n_indexes)).alias("index"), "fingerprint"
    )
    return partitioned.groupBy("index").applyInArrow(
        lambda table: _links_in_index(table, max_distance),
        "fingerprint long, other long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    index_size: int = 2**15,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false negatives. They are
    deduplicated before the search, and the texts are never shuffled. ``root``, the component's minimum fingerprint,
    identifies the component even when ids are not unique.

    Null and empty texts have fingerprint zero and are linked normally. Every row gets a result, including duplicates.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored. Empty input produces
    empty output.
    """
    doc_fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    deduplicated = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        link_fingerprints(deduplicated, max_distance, index_size)
    ).toDF("fingerprint", "root")
    with_roots = deduplicated.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id", "root"
    )
    return lookup_join(doc_fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` from each near-duplicate group, preserving all columns.

    Rows with duplicate or null ids are distinguished by fingerprint. Remaining ties keep the row whose JSON
    serialization sorts first. Null and empty texts form one group. Empty input produces empty output.
    """
    groups = materialize(find_near_duplicate_groups(docs, shingle_words, max_distance))
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_ids = materialize(
        groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated = exclude_doc_ids(
        docs, groups.filter(~has_min_id).select("doc_id").union(duplicate_ids)
    )
    if not (n_duplicate_ids := duplicate_ids.count()):
        return deduplicated
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    candidates = docs.join(
        broadcast_if_small(duplicate_ids, n_duplicate_ids), join_condition, "left_semi"
    )
    return deduplicated.union(
        _select_representatives(candidates, groups.filter(has_min_id), shingle_words)
    )


def _select_representatives(
    candidates: DataFrame, min_id_rows: DataFrame, shingle_words: int
) -> DataFrame:
    keyed_rows = candidates.select(
        struct("*").alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        _fingerprint_column(text_or_empty(col("text")), shingle_words).alias(
            "fingerprint"
        ),
    )
    join_keys = ["doc_id", "fingerprint"]
    eligible = lookup_join(
        keyed_rows,
        min_id_rows.select(*join_keys, "root").distinct(),
        join_keys,
        "inner",
        nulls_match=True,
    )
    return (
        eligible.groupBy("root")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _fingerprint_column(text: Column, shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            compute_fingerprint(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return arrow_udf(fingerprint_batch, "long")(text)


def _band_masks(max_distance: int) -> Column:
    """Distribute a bucket's ``varying`` bits round-robin across ``max_distance + 1`` band masks.

    By the pigeonhole principle, two fingerprints in the bucket within ``max_distance`` must match on at least one band.
    """
    varying_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    band_bits = (
        f"filter({varying_bits}, (bit, rank) -> rank % {max_distance + 1} = part)"
    )
    band_mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return expr(f"transform(sequence(0, {max_distance}), part -> {band_mask}) AS masks")


def _split_nodes(members: DataFrame) -> DataFrame:
    """Assign each ``fingerprint`` to one child bucket (``node``) per band in ``masks``, keyed by its masked bits."""
    exploded = members.select("node", "fingerprint", explode("masks").alias("mask"))
    band_value = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.select(
        xxhash64("node", "mask", band_value).alias("node"), "fingerprint"
    )


def _links_in_index(table: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = np.unique(table["fingerprint"].to_numpy())
    roots = fingerprints[GrayIndex(fingerprints.view(np.uint64)).clusters(max_distance)]
    return pa.table(
        {
            "fingerprint": fingerprints[fingerprints != roots],
            "other": roots[fingerprints != roots],
        }
    )
