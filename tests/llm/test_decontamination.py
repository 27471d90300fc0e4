"""Tests that exact and proximity phrase searches on the index match a brute-force scan."""

import hashlib
from itertools import combinations
from random import Random

import pytest

from meterhouse.llm.decontamination import find_contamination, search_index
from meterhouse.llm.postings import build_index
from meterhouse.llm.queries import benchmark_overlap
from meterhouse.sources.datasets import read_input
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.brute_force import build_ngram_index, compute_ngram_overlap
from tests.llm.corpus import make_numbered_documents, prose, with_clashing_columns

EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ... "),
    (10, "two, Words!"),
    (9, "words"),
    (9, "words"),
    (None, prose(6)[100:300]),
    (3, "again " * 12),
    (4, "éè"),
    (5, "ÉÈ İ"),
]


def items(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def find_minimal_spans(
    words: list[str], phrase: tuple[str, ...], slop: int
) -> set[tuple[int, int]]:
    spans = {
        (first, (first, *rest)[-1] + 1)
        for first in range(len(words))
        for rest in combinations(
            range(first + 1, min(first + len(phrase) + slop, len(words))),
            len(phrase) - 1,
        )
        if tuple(words[pos] for pos in (first, *rest)) == phrase
    }
    return {
        span
        for span in spans
        if not any(span[0] <= start and end <= span[1] for start, end in spans - {span})
    }


@pytest.mark.parametrize(
    "item_rows", [EDGE_CASE_ITEMS, []], ids=["odd items", "no items"]
)
def test_contamination_matches_brute_force_on_edge_case_rows(
    spark, awkward_docs, awkward_rows, item_rows
):
    result_df = find_contamination(
        awkward_docs, with_clashing_columns(items(spark, item_rows))
    )
    ngram_index = build_ngram_index(item_rows, 10)
    assert_same_rows(
        result_df.drop("spans"),
        [
            (doc_id, *compute_ngram_overlap(text, ngram_index))
            for doc_id, text in awkward_rows
        ],
    )


def test_phrase_matches_do_not_cross_document_boundaries(spark):
    result_df = find_contamination(
        make_numbered_documents(spark, ["x a b", "", "c d", "x a b c d"]),
        items(spark, [(1, "a b c d")]),
    )
    assert [row.spans for row in sorted(result_df.collect())] == [
        [],
        [],
        [],
        [(1, 5, "1")],
    ]


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_materialized_index_finds_all_matches_across_segments_and_blocks(spark, slop):
    rng = Random(slop)
    tokenized_docs = [rng.choices("aaabbcde", k=rng.randint(0, 40)) for _ in range(40)]
    item_rows = [
        (item_id, " ".join(rng.choices("aabcdef", k=rng.randint(1, 7))))
        for item_id in range(12)
    ]
    index_df = materialize(
        build_index(
            make_numbered_documents(spark, map(" ".join, tokenized_docs)),
            segment_bytes=300,
        )
    )
    matches = search_index(
        index_df, items(spark, item_rows), window=4, slop=slop, block_bytes=50
    ).collect()
    assert index_df.select("segment").distinct().count() > 4
    assert sorted(
        (row.doc_id, row.item_id, pos)
        for row in matches
        for pos in range(row.start, row.end)
    ) == sorted(
        {
            (doc_id, item_id, pos)
            for doc_id, words in enumerate(tokenized_docs)
            for phrase, item_ids in build_ngram_index(item_rows, 4).items()
            for span in find_minimal_spans(words, phrase, slop)
            for pos in range(*span)
            for item_id in item_ids
        }
    )


def test_benchmark_overlap_matches_brute_force_on_sample(
    spark, sample_dir, sample_texts
):
    ngram_index = build_ngram_index(
        read_input(spark, sample_dir, "benchmark").collect(), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, text in sample_texts.items()
        for n_words, n_matched, item_ids in [compute_ngram_overlap(text, ngram_index)]
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
