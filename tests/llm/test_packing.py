"""Tests that sequence packing preserves all token IDs, follows the sum-of-squares heuristic and needs little padding."""

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm import tokenization
from meterhouse.llm.packing import (
    ID_TYPE,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    find_best_fill_level,
    pack_documents,
)
from meterhouse.llm.queries import packed_pieces
from meterhouse.llm.tokenization import (
    DEFAULT_TOKENIZER,
    BatchEncoder,
    load_tokenizer,
    token_sizes,
)
from tests.llm.corpus import make_numbered_documents, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'sta1Aé×\u00a0\u0085\u2003漢\U0001f600\x00",
    "'ll",
    "! !",
    "<|endoftext|>",
    "\n\n",
]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder() -> BatchEncoder:
    tokenizer = load_tokenizer()
    sizes = token_sizes(tokenizer)
    assert sizes is not None
    return BatchEncoder(tokenizer, sizes)


def get_sequence_lengths(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence's pieces are non-empty and contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return sorted(sequence_lengths.values())


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
    ] == list(map(ids_of, texts))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, encoder, ids_of):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 100)
    for text in map(prose, (1, 2, 1)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Two  WORDS ! ! and more."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    tokenizer = load_tokenizer(path)
    assert (
        BatchEncoder(tokenizer, token_sizes(tokenizer))
        .encode(pa.array([text]))[0]
        .tolist()
        == expected
    )


def test_best_fill_level_minimizes_sum_of_squares():
    rng, capacity = Random(0), 9
    for _ in range(500):
        open_bin_counts, size = [
            0,
            *rng.choices(range(4), k=capacity - 1),
            0,
        ], rng.randint(1, capacity)
        sum_of_squares = {}
        for level in (
            level
            for level in range(capacity - size + 1)
            if level == 0 or open_bin_counts[level]
        ):
            updated_counts = (
                Counter(dict(enumerate(open_bin_counts)))
                - Counter([level])
                + Counter([level + size])
            )
            sum_of_squares[level] = sum(
                updated_counts[partial_level] ** 2
                for partial_level in range(1, capacity)
            )
        assert find_best_fill_level(np.array(open_bin_counts), size) == min(
            sum_of_squares, key=lambda level: (sum_of_squares[level], -level)
        )


def test_documents_that_fit_together_are_not_split():
    packer = SumOfSquaresPacker(capacity=10, max_open=100)
    documents = [
        Piece(doc_id, size, 0, np.zeros(size))
        for doc_id, size in enumerate([7, 6, 4, 3])
    ]
    sequences = [
        sequence for document in documents for sequence in packer.add(document)
    ]
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [1, 2],
        [0, 3],
    ]
    assert list(packer.close()) == []


def test_documents_that_never_fit_together_are_flushed_as_full_sequences():
    packer = SumOfSquaresPacker(capacity=10, max_open=9)
    sequences = [
        sequence
        for doc_id in range(100)
        for sequence in packer.add(Piece(doc_id, 7, 0, np.zeros(7)))
    ]
    assert [sum(len(piece.ids) for piece in sequence) for sequence in sequences] == [
        10
    ] * 70


def test_packs_all_edge_case_rows(awkward_docs, awkward_rows, ids_of):
    pieces = pack_documents(awkward_docs, end_id=1, capacity=100).collect()
    expected = Counter(
        (doc_id, len(token_ids), position, token)
        for doc_id, text in awkward_rows
        for token_ids in [[*ids_of(text), 1]]
        for position, token in enumerate(token_ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start
        )
    )
    assert set(get_sequence_lengths(pieces)[2:]) <= {100}


def test_packs_sample_without_losing_tokens(spark, sample_dir, sample_texts, ids_of):
    pieces = packed_pieces(spark, sample_dir).orderBy("start").collect()
    remaining_tokens = {
        doc_id: np.array([*ids_of(text), 1], ID_TYPE)
        for doc_id, text in sample_texts.items()
    }
    for piece in pieces:
        assert piece.doc_tokens - piece.start == len(remaining_tokens[piece.doc_id])
        token_ids, remaining_tokens[piece.doc_id] = np.split(
            remaining_tokens[piece.doc_id], [piece.length]
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
    assert not any(map(len, remaining_tokens.values()))
    assert set(get_sequence_lengths(pieces)[1:]) == {2048}


def test_sequences_are_assembled_and_padded(spark, ids_of):
    pieces_df = pack_documents(
        make_numbered_documents(spark, ["Hello world"]), end_id=1, capacity=5
    )
    sequence = assemble_sequences(pieces_df, pad_id=70_000, capacity=5).first()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [
        *ids_of("Hello world"),
        1,
        70_000,
        70_000,
    ]
    assert sequence.lengths == [3]


def test_sequence_with_power_of_two_length_is_not_padded(spark, ids_of):
    pieces_df = pack_documents(
        make_numbered_documents(spark, ["Hello big world"]), end_id=1, capacity=16
    )
    sequence = assemble_sequences(pieces_df, pad_id=70_000, capacity=16).first()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [
        *ids_of("Hello big world"),
        1,
    ]
    assert sequence.lengths == [4]
