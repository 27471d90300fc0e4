"""Fuzzy matching of lexicon terms in text, with context scoring to distinguish abusive use from mentions."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from meterhouse.llm.batches import slice_by_weight
from meterhouse.llm.fuzzy_lexicon import (
    INVISIBLE_CHARS,
    FuzzyLexicon,
    count_obfuscation_edits,
    detect_obfuscation,
)

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted quote quotes reported word words term slur insult "
    "sagte schrieb nannte zitat wort dit écrit traité citation mot dijo escribió llamó cita palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein euch toi vous tú eres usted".split()
)

# Maximum size of the context window on each side of a hit, in words and in characters.
CONTEXT_WORDS, CONTEXT_CHARS = 6, 200

_TOKEN = re.compile(r"\S+", re.ASCII)
_WORD = re.compile(r"[^\W_]+")
_MASKED_WORD = re.compile(rf"[$@]?[^\W_]++(?:[!$*@{INVISIBLE_CHARS}]++[^\W_]++)*\$*")
_NEXT_WORDS = re.compile(rf"[\W_]*+(?:[^\W_]++[\W_]*+){{0,{CONTEXT_WORDS}}}")
_BLOCK_QUOTE = "> "
_OPENING_QUOTE = re.compile(r"""(?:[“„«‘]|(?<![^\s(\[:])["'](?!\s))[^"”»\n]*\Z""")
_CLOSING_QUOTE = re.compile(r"""[^"„«\n]*?(?:[”“»]|(?<!\s)["'’](?!\w))""")
_BATCH_BYTES = 4 * 2**20

_Hit = tuple[int, int, str, int, float, float]
_HITS_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("term", pa.string()),
            ("edits", pa.int32()),
        ]
        + [("weight", pa.float64()), ("abuse", pa.float64())]
    )
)


class Term(NamedTuple):
    """A term's toxicity weight (0 to 1) for an exact match, with discount factors per typo and per obfuscation.

    A typo in the first letter is further discounted by ``first_letter``, since unrelated words often differ only there.
    """

    weight: float = 1.0
    per_edit: float = 0.8
    per_disguise: float = 0.8
    first_letter: float = 1.0


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    term: str
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, plus an allowlist (``innocent``) of benign words with similar spellings.

    A term is a single lowercase word, or a stem such as ``idiot*`` that matches any word with that prefix.
    """

    terms: Mapping[str, Term]
    innocent: frozenset[str] = field(default_factory=frozenset)

    def __post_init__(self):
        if invalid_terms := [term for term in self.terms if not _TOKEN.fullmatch(term)]:
            raise ValueError(f"A term must be one word, unlike {invalid_terms}")


def find_toxic_hits(text: Column, lexicon: Lexicon) -> Column:
    """Return the hits in a non-null text, with ``start``, ``end``, ``term``, ``edits``, ``weight`` and ``abuse``."""

    def find_batch_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = HitFinder(lexicon)
        for texts in batches:
            chunks = slice_by_weight(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
            yield pa.array(
                [hits for chunk in chunks for hits in finder.hits(texts[chunk])],
                _HITS_TYPE,
            )
            pa.default_memory_pool().release_unused()

    return arrow_udf(find_batch_hits, from_arrow_type(_HITS_TYPE))(text)


def abuse_score(before: str, after: str, in_block_quote: bool = False) -> float:
    """Score a term by its context, from 1 (used directly) down to 0 (quoted or discussed)."""
    words = set(_WORD.findall(f"{before} {after}".lower()))
    is_reported, is_direct_address = (
        not words.isdisjoint(cues) for cues in (REPORTING_WORDS, SECOND_PERSON_WORDS)
    )
    if in_block_quote or (
        _OPENING_QUOTE.search(before) and _CLOSING_QUOTE.match(after)
    ):
        return 0.0 if is_reported else 0.3
    return 0.5 if is_reported and not is_direct_address else 1.0


class HitFinder:
    """Runs the automaton once over a batch's distinct tokens, then resolves offsets only in texts with a hit.

    Tokens are whitespace-delimited, so a word stays intact even when symbols replace some of its letters.
    """

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = FuzzyLexicon(lexicon.terms)

    def hits(self, texts: pa.Array) -> list[list[_Hit]]:
        """Return the hits for each text, in order."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        matches = {}
        is_match = np.zeros(len(distinct_tokens), bool)
        for index in self._suspects(distinct_tokens):
            if token_matches := self._matches_in(distinct_tokens[index]):
                matches[distinct_tokens[index]], is_match[index] = token_matches, True
        hit_rows = set(
            tokens.value_parent_indices()
            .to_numpy()[is_match[encoded.indices.to_numpy()]]
            .tolist()
        )
        return [
            self._located(texts[row].as_py(), matches) if row in hit_rows else []
            for row in range(len(texts))
        ]

    def _suspects(self, tokens: np.ndarray) -> list[int]:
        """Return the indices of tokens containing a word that the automaton accepts or that may be obfuscated."""
        codes = np.frombuffer(
            f" {' '.join(tokens).lower()} ".encode("utf-32-le"), "<u4"
        )
        in_word = np.strings.isalnum(codes.view("<U1"))
        is_space = codes == ord(" ")
        starts, stops = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        # Treat "!" and "*" as punctuation unless the word continues after them.
        is_candidate = np.where(
            np.isin(codes, list(b"!*")),
            np.roll(in_word, -1),
            detect_obfuscation(codes) & ~is_space,
        )
        is_candidate[starts[self._automaton.accepts(codes, starts, stops)]] = True
        return np.unique(
            np.searchsorted(np.flatnonzero(is_space), np.flatnonzero(is_candidate)) - 1
        ).tolist()

    def _located(
        self, text: str, matches_by_token: Mapping[str, list[_Match]]
    ) -> list[_Hit]:
        hits, line_start, end = [], 0, 0
        for token in _TOKEN.finditer(text):
            for match in matches_by_token.get(token[0], ()):
                line_start = text.rfind("\n", end, token.start()) + 1 or line_start
                start = token.start() + match.start
                end = token.start() + match.end
                abuse = abuse_score(
                    *_context_window(text, start, end),
                    text.startswith(_BLOCK_QUOTE, line_start),
                )
                hits.append((start, end, match.term, match.edits, match.weight, abuse))
        return hits

    def _matches_in(self, token: str) -> list[_Match]:
        """Match a token, treating inner symbols as punctuation if that needs fewer edits, otherwise as obfuscation."""
        matches = []
        for masked_word in _MASKED_WORD.finditer(token):
            part_spans = [
                word.span() for word in _WORD.finditer(token, *masked_word.span())
            ]
            part_matches = (
                []
                if part_spans == [masked_word.span()]
                else self._matches_at(token, part_spans)
            )
            min_edits = min((match.edits for match in part_matches), default=len(token))
            full_matches = (
                self._matches_at(token, [masked_word.span()]) if min_edits else []
            )
            matches += [
                match for match in full_matches if match.edits <= min_edits
            ] or part_matches
        return matches

    def _matches_at(self, token: str, spans: list[tuple[int, int]]) -> list[_Match]:
        matches = []
        for start, end in spans:
            word = token[start:end].lower()
            if word not in self._lexicon.innocent and (
                match := self._automaton.match(word)
            ):
                matches.append(_Match(start, end, *match, self._weight(word, *match)))
        return matches

    def _weight(self, word: str, edits: int, term: str) -> float:
        weight, typo_factor, obfuscation_factor, first_letter_factor = (
            self._lexicon.terms[term]
        )
        obfuscation_edits = count_obfuscation_edits(word, term, edits)
        if edits > obfuscation_edits and word[0] != term[0]:
            weight *= first_letter_factor
        return (
            weight
            * typo_factor ** (edits - obfuscation_edits)
            * obfuscation_factor**obfuscation_edits
        )


def _context_window(text: str, start: int, end: int) -> tuple[str, str]:
    """Return the context before and after a text span."""
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    after = text[end : end + CONTEXT_CHARS]
    return _NEXT_WORDS.match(before[::-1])[0][::-1], _NEXT_WORDS.match(after)[0]
