"""Tests that the SimHash index and connected components match a brute-force pairwise comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from meterhouse.llm.components import find_connected_components
from meterhouse.llm.gray_index import GrayIndex, gray_rank
from meterhouse.llm.queries import simhash_components
from meterhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import simhash, smallest_reachable
from tests.llm.corpus import make_numbered_documents, prose


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints: isolated values, short chains, and a dense cluster that varies in only 12 bits."""
    rng = Random(seed)
    cluster_center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 12)
    fingerprints = [
        0,
        2**64 - 1,
        *(
            cluster_center ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
            for _ in range(count // 3)
        ),
    ]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        fingerprints.append(fingerprints[-1] ^ flip_mask)
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
@pytest.mark.parametrize("count", [1, 2, 7, 400])
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    fingerprints = make_clustered_fingerprints(count, count)[:count]
    index = GrayIndex(np.array(fingerprints, np.uint64))
    actual = [
        pair
        for batch in index.close_pairs(distance)
        for pair in zip(*batch, strict=True)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        [left, right]
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= distance
    ]
    assert sorted(map(sorted, actual)) == expected


def test_splitting_oversized_index_node_preserves_links(spark):
    fingerprints = make_clustered_fingerprints(1, 600)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    links_df = link_fingerprints(
        create_small_df(spark, zip(signed_fingerprints), "fingerprint long"),
        index_size=8,
    )
    expected = [
        pair
        for pair in zip(
            signed_fingerprints,
            smallest_reachable(signed_fingerprints, fingerprints),
            strict=True,
        )
        if pair[0] != pair[1]
    ]
    assert_same_rows(find_connected_components(links_df), expected)


def test_finds_connected_components_of_long_chain_and_star_graph(cramped_spark):
    chain = Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (600, None),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in (999, *range(201, 300))),
    ]
    assert_same_rows(
        find_connected_components(
            create_small_df(cramped_spark, edges, "one long, other long")
        ),
        expected,
    )


def test_groups_edge_case_rows(awkward_docs, awkward_rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in awkward_rows]
    min_id_by_fingerprint = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in doc_fingerprints if row[0]), reverse=True
        )
    }
    groups = find_near_duplicate_groups(awkward_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert_same_rows(
        actual,
        [
            (doc_id, fingerprint, min_id_by_fingerprint.get(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )


def test_deduplicates_edge_case_rows_to_one_per_group(awkward_docs, awkward_rows):
    deduplicated_df = drop_near_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    expected = {
        row for row in awkward_rows if row[0] not in (2, 3, 7) and row != (None, None)
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_drops_near_duplicates_when_ids_exceed_broadcast_threshold(cramped_spark):
    original = prose(1, 5000)
    deduplicated_df = drop_near_duplicates(
        make_numbered_documents(
            cramped_spark, [prose(2), original, original.upper(), f"{original} more"]
        )
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (1,)])


def test_simhash_components_match_brute_force_on_sample(
    spark, sample_dir, sample_texts
):
    doc_ids = list(sample_texts)
    fingerprints = list(map(simhash, sample_texts.values()))
    expected = zip(
        doc_ids,
        map("{:016x}".format, fingerprints),
        smallest_reachable(doc_ids, fingerprints),
        strict=True,
    )
    assert_same_rows(simhash_components(spark, sample_dir), expected)
