"""Fuzzy lexicon lookup using Levenshtein automata over a trie of terms."""

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

# A term ending in this wildcard is a prefix term: it matches any word that starts with the prefix.
SUFFIX_WILDCARD = "*"

# Soft hyphens, a combining dot on an i, and zero-width characters evade filters without affecting readability.
INVISIBLE_CHARS = "\u00ad\u0307\u200b\u200c\u200d"

# Map digits, symbols and Cyrillic homoglyphs to Latin letters. "1" is handled separately, as it can be "i" or "l".
_HOMOGLYPH_MAP = str.maketrans("03457@$!аеіорсху", "oeastasiaeiopcxy", INVISIBLE_CHARS)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_OBFUSCATION_PATTERN = re.compile(
    f"[1{''.join(map(chr, _HOMOGLYPH_MAP))}]|{_REPEATED_CHAR_PATTERN.pattern}"
)

# Symbols that can mask any letter.
_MASK_CHARS = "*@$!"

# A state is the set of trie nodes reachable from the input so far. Each entry holds the node, its minimum edit count
# and, midway through a transposition, the character expected next.
_State = frozenset[tuple[int, int, str]]

_ENDING = "ending"
_MAX_CACHED_TRANSITIONS = 50_000
_CODE_POINTS = 0x110000


def max_edit_distance(term: str) -> int:
    """Return the number of arbitrary edits allowed for a term.

    Prefix terms and short terms are prone to false positives, so they allow only a masked letter or a transposition.
    """
    return 0 if term.endswith(SUFFIX_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


def deobfuscate_word(word: str) -> set[str]:
    """Return candidate spellings for a word with homoglyphs, invisible characters or repeated letters."""
    if not (_OBFUSCATION_PATTERN.search(word) and any(map(str.isalpha, word))):
        return set()
    normalized = (
        word.translate(_HOMOGLYPH_MAP).replace("1", letter) for letter in "il"
    )
    return {
        _REPEATED_CHAR_PATTERN.sub(repl, spelling)
        for spelling in normalized
        for repl in (r"\1", r"\1\1")
    }


def count_obfuscation_edits(word: str, term: str, edits: int) -> int:
    """Count the ``edits`` between a word and its term that come from obfuscation rather than chance similarity."""
    if not edits:
        return 0
    distances = (
        match[0]
        for match in map(_get_term_lexicon(term).nearest, deobfuscate_word(word))
        if match
    )
    return min(
        edits,
        max(edits - min(distances, default=edits), sum(map(word.count, _MASK_CHARS))),
    )


def detect_obfuscation(codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that ``deobfuscate_word`` treats as obfuscation."""
    return np.isin(codes, [ord("1"), *_HOMOGLYPH_MAP]) | (
        (codes == np.roll(codes, 1)) & (codes == np.roll(codes, 2))
    )


class FuzzyLexicon:
    """A lazily determinized intersection of a trie with the Levenshtein automata of its terms.

    Terms with a common prefix share states, and a lookup exits early once no term is reachable. An edit inserts,
    deletes or substitutes one character, or transposes two adjacent ones (Schulz and Mihov, 2002). Any character may
    be edited, including the first. Terms with an edit budget of zero are also indexed under their masked and
    transposed variants.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._term_at: dict[int, str] = {}
        self._slips_at: dict[int, list[str]] = {}
        self._endings: set[int] = set()
        self._longest_spelling = 1
        self._steps: dict[tuple[_State, str], _State] = {}
        for term in terms:
            self._term_at[
                self._add(term, max_edit_distance(term), term.endswith(SUFFIX_WILDCARD))
            ] = term
            for variant in (
                () if max_edit_distance(term) else _generate_spelling_variants(term)
            ):
                self._slips_at.setdefault(
                    self._add(variant, 0, term.endswith(SUFFIX_WILDCARD)), []
                ).append(term)
        self._start = self._with_omissions([(0, 0)])

    def match(self, word: str) -> tuple[int, str] | None:
        """Like ``nearest``, but also try deobfuscating the word. This counts as one edit, which every term allows."""
        best_match = self.nearest(word)
        for edits, term in filter(None, map(self.nearest, deobfuscate_word(word))):
            if edits + 1 <= max(max_edit_distance(term), 1):
                best_match = min(
                    filter(None, (best_match, (edits + 1, term))), key=_match_sort_key
                )
        return best_match

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest term, or None. Whole terms win ties over prefix terms."""
        state = self._start
        for char in word:
            if not (state := self._following(state, char)):
                return None
        return self._closest(state)

    def accepts(
        self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return whether each word ``codes[start:stop]`` has a ``nearest`` term. Words must be non-empty.

        The lookup is vectorized across words, and transitions for a shared prefix are computed once.
        """
        accepted = np.zeros(len(starts), bool)
        active = np.arange(len(starts))
        states, state_ids = [self._start], np.zeros_like(active)
        for offset in range(self._longest_spelling):
            keys, state_ids = np.unique(
                state_ids * _CODE_POINTS + codes[starts[active] + offset],
                return_inverse=True,
            )
            states = [
                self._following(states[key // _CODE_POINTS], chr(key % _CODE_POINTS))
                for key in keys.tolist()
            ]
            can_match = np.array([bool(state) for state in states], bool)[state_ids]
            accepted[active] = np.array(
                [bool(state and self._closest(state)) for state in states], bool
            )[state_ids]
            still_active = can_match & (starts[active] + offset + 1 < stops[active])
            active, state_ids = active[still_active], state_ids[still_active]
        accepted[active] = [
            any(node in self._endings for node, _, _ in states[state_id])
            for state_id in state_ids
        ]
        return accepted

    def _following(self, state: _State, char: str) -> _State:
        next_state = self._steps.get((state, char))
        if next_state is None:
            if len(self._steps) >= _MAX_CACHED_TRANSITIONS:
                self._steps.clear()
            next_state = self._steps[state, char] = self._step(state, char)
        return next_state

    def _closest(self, state: _State) -> tuple[int, str] | None:
        candidates = (
            (edits, self._term_at[node])
            for node, edits, expected in state
            if node in self._term_at and not expected
        )
        matches = [
            candidate
            for candidate in candidates
            if candidate[0] <= max_edit_distance(candidate[1])
        ]
        variant_matches = [
            (1, term)
            for node, edits, _ in state
            if not edits
            for term in self._slips_at.get(node, ())
        ]
        return min(matches + variant_matches, key=_match_sort_key, default=None)

    def _add(self, spelling: str, max_edits: int, is_prefix: bool) -> int:
        """Insert a spelling and return its node. A wildcard gets its own label to distinguish it from a mask."""
        node = 0
        self._budget[node] = max(self._budget[node], max_edits)
        for label in [*spelling[:-1], _ENDING] if is_prefix else spelling:
            if label not in self._children[node]:
                self._children[node][label] = len(self._children)
                self._children.append({})
                self._budget.append(0)
            node = self._children[node][label]
            self._budget[node] = max(self._budget[node], max_edits)
        self._longest_spelling = max(self._longest_spelling, len(spelling) + max_edits)
        if is_prefix:
            self._endings.add(node)
        return node

    def _step(self, state: _State, char: str) -> _State:
        reached = [(node, edits) for node, edits, expected in state if expected == char]
        transpositions = []
        for node, edits in (
            (node, edits) for node, edits, expected in state if not expected
        ):
            reached.append((node, edits + (node not in self._endings)))
            for label, child in self._children[node].items():
                reached.append((child, edits + (label != char)))
                if (
                    grandchild := self._children[child].get(char)
                ) and edits < self._budget[grandchild]:
                    transpositions.append((grandchild, edits + 1, label))
        return self._with_omissions(reached).union(transpositions)

    def _with_omissions(self, stack: list[tuple[int, int]]) -> _State:
        """Return the epsilon closure: the given nodes and descendants reachable by deletions, within edit budgets."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                stack.extend(
                    (child, edits + (child not in self._endings))
                    for child in self._children[node].values()
                )
        return frozenset((node, edits, "") for node, edits in min_edits.items())


@lru_cache(maxsize=256)
def _get_term_lexicon(term: str) -> FuzzyLexicon:
    return FuzzyLexicon([term])


def _generate_spelling_variants(term: str) -> list[str]:
    """Return the variants of a term or prefix with one letter masked or two adjacent letters transposed."""
    n_letters = len(term.removesuffix(SUFFIX_WILDCARD))
    masked = {
        term[:i] + mask + term[i + 1 :]
        for i in range(n_letters)
        for mask in _MASK_CHARS
    }
    transposed = {
        term[:i] + term[i + 1] + term[i] + term[i + 2 :] for i in range(n_letters - 1)
    }
    return sorted((masked | transposed) - {term})


def _match_sort_key(found: tuple[int, str]) -> tuple[int, bool, str]:
    edits, term = found
    return edits, term.endswith(SUFFIX_WILDCARD), term
