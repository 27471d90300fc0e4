"""Tests that shards are balanced, slots are contiguous, and linked documents are colocated when capacity allows."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

from meterhouse.llm.queries import SHARDS, document_shards
from meterhouse.llm.sharding import shard_documents
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_numbered_documents


def get_shard_sizes(rows) -> list[int]:
    """Return the size of each shard, asserting that its slots are contiguous and start at 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    ]


def test_sample_shards_are_balanced_and_duplicates_are_colocated(
    spark, sample_dir, sample_texts
):
    rows = document_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert {(row.shard, row.law, row.grown_shard) for row in rows} == {
        (shard, "bytes", None) for shard in range(40)
    }
    assert max(get_shard_sizes(rows)) < 1.1 * min(get_shard_sizes(rows))
    assert len({(sample_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(sample_texts.values())
    )


def test_skewed_group_fills_shards_without_exceeding_capacity(cramped_spark):
    texts = ["same" if i % 3 == 0 else f"{i:04d}" for i in range(600)]
    rows = shard_documents(
        make_numbered_documents(cramped_spark, texts), shards=10, max_steps=3
    ).collect()
    assert get_shard_sizes(rows) == [60 * 20] * 10
    assert (
        Counter(row.shard for row in rows if row.doc_id % 3 == 0).most_common(3)[-1][1]
        == 60
    )


def test_small_groups_do_not_repeatedly_target_shard_filled_by_large_group(spark):
    texts = [
        *["same"] * 150,
        *(f"{i // 3:04d}" for i in range(240)),
        *map("x{:03d}".format, range(610)),
    ]
    rows = shard_documents(make_numbered_documents(spark, texts), shards=10).collect()
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in rows}
    )
    assert (
        shards_per_text.pop("same") <= 3
        and sum(n_shards > 1 for n_shards in shards_per_text.values()) <= 8
    )
    assert get_shard_sizes(rows) == [100 * 20] * 10


def test_large_group_spans_minimum_number_of_shards(spark):
    texts = ["same" if i % 3 == 0 else f"{i:04d}" for i in range(2400)]
    rows = shard_documents(make_numbered_documents(spark, texts), SHARDS).collect()
    n_group_shards = len({row.shard for row in rows if row.doc_id % 3 == 0})
    assert n_group_shards == 14
    assert get_shard_sizes(rows) == [60 * 20] * SHARDS


def test_colocates_duplicate_pairs_when_corpus_is_loaded_twice(spark):
    rows = shard_documents(
        make_numbered_documents(spark, [f"{i % 1000:04d}" for i in range(2000)]), SHARDS
    ).collect()
    n_split_pairs = len({(row.doc_id % 1000, row.shard) for row in rows}) - 1000
    assert n_split_pairs == 0
    assert get_shard_sizes(rows) == [50 * 20] * SHARDS


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    intra_edges = [
        pair
        for start in range(0, 120, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    links_df = create_small_df(spark, intra_edges, "source long, target long")
    rows = shard_documents(
        make_numbered_documents(spark, map("{:04d}".format, range(120))),
        shards=2,
        links=links_df,
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    n_cut_edges = sum(
        shard_by_doc[left] != shard_by_doc[right] for left, right in intra_edges
    )
    assert n_cut_edges < 0.15 * len(intra_edges)
    assert get_shard_sizes(rows) == [60 * 20] * 2


def test_colocates_communities_of_linked_documents(spark):
    intra_edges = [
        pair
        for start in range(0, 200, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    inter_edges = [(start, start + 7) for start in range(0, 190, 10)]
    links_df = create_small_df(
        spark,
        [*intra_edges, *inter_edges, (1, None), (2, 2), (3, 999)],
        "source long, target long",
    )
    docs_df = make_numbered_documents(spark, map("{:04d}".format, range(200)))
    rows = shard_documents(
        docs_df, shards=4, links=links_df, slack=0.2, max_steps=6
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(get_shard_sizes(rows)) <= 1.2 * 50 * 20
    assert sum(
        shard_by_doc[left] != shard_by_doc[right] for left, right in intra_edges
    ) < 0.1 * len(intra_edges)


def test_assigns_slot_to_every_edge_case_row(awkward_docs, awkward_rows):
    rows = shard_documents(awkward_docs, shards=40, max_steps=1).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in awkward_rows]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert sum(get_shard_sizes(rows)) == sum(row.size for row in rows) and all(
        0 <= row.shard < 40 for row in rows
    )
