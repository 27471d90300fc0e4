"""Brute-force reference implementations of the operators, for a single text or a small corpus."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_SECRET_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def compute_base_quality_metrics(
    text: str | None,
) -> tuple[int, int, int, int, int, bool]:
    """Return counts of words, word characters, symbols, duplicate lines and repeated-trigram words, and a fail flag."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def build_ngram_index(
    items: Iterable[tuple[object, str | None]], ngram_size: int
) -> dict[tuple[str, ...], set[str]]:
    """Map each n-gram to the IDs of the items that contain it."""
    index: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in items:
        words = TERM_PATTERN.findall(ascii_lower(text))
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            index.setdefault(tuple(words[i : i + ngram_size]), set()).add(
                "" if item_id is None else str(item_id)
            )
    return index


def compute_ngram_overlap(
    text: str | None, index: dict[tuple[str, ...], set[str]]
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by indexed n-grams, and the matching item IDs."""
    words = TERM_PATTERN.findall(ascii_lower(text))
    matched_positions, matched_ids = set(), set()
    for ngram_size in set(map(len, index)):
        for i in range(len(words) - ngram_size + 1):
            if item_ids := index.get(tuple(words[i : i + ngram_size])):
                matched_positions.update(range(i, i + ngram_size))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_ids)


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bits)]
            for column in zip(*bits, strict=True)
        ),
        2,
    )


def smallest_reachable(
    ids: Sequence[int], fingerprints: Sequence[int], max_distance: int = 2
) -> list[int]:
    """Return the minimum ID in each ID's connected component, by pairwise Hamming distance of unsigned fingerprints."""
    bits = np.array(fingerprints, np.uint64)
    component_ids: list[int | None] = [None] * len(ids)
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = ids[root]
                stack.extend(
                    np.flatnonzero(np.bitwise_count(bits ^ bits[node]) <= max_distance)
                )
    return component_ids


def certain_secrets(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{secret_type}:{match.start()}:{match.end()}")
        for rank, (secret_type, pattern, min_length) in enumerate(
            HIGH_CONFIDENCE_SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def match_url_rule(
    url: str | None, rules: Iterable[tuple[str, str, str]]
) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host and path, the longest matching rule, and that rule's verdict."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def edit_distance(left: str, right: str) -> int:
    """Return the optimal string alignment (restricted Damerau-Levenshtein) distance."""
    prev_row, row = [], list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
            if (
                i > 1
                and j > 0
                and (left[i - 2], left_char) == (right_char, right[j - 1])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]
