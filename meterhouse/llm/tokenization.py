"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterhouse.llm.batches import to_byte_buffer, strings_from_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 12 * 2**20
# Limit the input per call, since the tokenizer holds a few hundred bytes of metadata per token.
_BYTES_PER_CALL = 2**12

# Texts are split before these characters when they follow a word.
_SPACES, _STOPS = " \n", ".,"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer cannot encode word by word."""
    if not _encodes_word_by_word(json.loads(tokenizer.to_str())):
        return None
    # A byte-level vocabulary represents each byte as one character; added tokens are plain text.
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _encodes_word_by_word(config: dict) -> bool:
    """Check whether splitting a text at word boundaries leaves its token ids unchanged."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            set(_SPACES + _STOPS) & set(token["content"]) for token in added_tokens
        )
    )


class BatchEncoder:
    """Encodes batches to the tokenizer's exact ids, without special tokens. ``sizes`` comes from ``token_sizes``."""

    def __init__(self, tokenizer: Tokenizer, sizes: np.ndarray | None):
        self._tokenizer = tokenizer
        self._sizes = sizes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if self._sizes is None:
            return [
                np.array(self._ids_of_text(text), np.uint32)
                for text in texts.to_pylist()
            ]
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.append(_word_boundary_mask(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_buffer(data, word_offsets).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        starts = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return np.split(ids.values.to_numpy(), starts[1:-1])

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        """Look up cached ids and tokenize the misses. If the cache grows too large, keep only this batch's words."""
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = distinct_words, ids
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word.

        To reduce per-call overhead, words are concatenated wherever no token can span two of them. The ids are then
        split back into words using token byte lengths.
        """
        data, offsets = to_byte_buffer(words)
        starts = offsets[:-1]
        is_chunk_start = ~_word_boundary_mask(data)[starts] | (
            np.diff(starts // _BYTES_PER_CALL, prepend=-1) > 0
        )
        id_buffer = array("I")
        for text in strings_from_buffer(
            data, np.append(starts[is_chunk_start], len(data))
        ).to_pylist():
            id_buffer.fromlist(self._ids_of_text(text))
        ids = np.array(id_buffer, np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._sizes[ids]), offsets, "right"), ids
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a new token.

    These are a space or newline after a visible character (ASCII or U+00C0 to U+07FF), and a period or comma after a-z.
    """
    prev_byte = np.roll(data, 1)
    prev2_byte = np.roll(data, 2)
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (prev2_byte >= 0xC3) & (prev2_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_space, is_punctuation = (
        np.logical_or(*(data == ord(char) for char in chars))
        for chars in (_SPACES, _STOPS)
    )
    return (is_space & after_visible) | (is_punctuation & after_letter)
