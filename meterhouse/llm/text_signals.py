"""Count-based text quality signals. Each is a row-level expression, so no shuffle is needed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from meterhouse.llm.documents import evaluate_once, select_id_and_text

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for with as was on be by this are".split(),
    *"der die das und zu den von mit ist nicht ein für".split(),
    *"le la les de des du et un une que qui dans pour".split(),
    *"el los las y en del se por con para no".split(),
)


def compute_text_signals(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the counts below for each row. Words are split on ASCII whitespace; null text has none.

    - ``n_words``, ``n_distinct_words``, ``n_stop_words``, and ``word_chars`` (total code points in words).
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and ``n_open_lines`` lack
      terminal punctuation.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_non_letters`` in words, and ``n_mark_runs`` such as ``!!``.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = select_id_and_text(docs).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": evaluate_once(
            evaluate_once(words, _repeated_window_starts), _count_covered_words
        ),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_lines": size(lines),
        "n_open_lines": size(
            F.filter(lines, lambda line: ~right(line, lit(3)).rlike("[.!?…。！？]"))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_mark_runs": regexp_count(text, lit("[!?#*$%&|<>~^=]{2,}")),
    }
    return tokenized.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in signals.items())
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the start positions of repeated n-grams in ascending order.

    Sorting packed (hash, position) longs is cheap and leaves few candidates. Only those are compared as strings.
    """

    def pack_hash_and_position(first_word: Column, position: Column) -> Column:
        ngram_hash = F.hash(
            first_word,
            *(words[position + offset] for offset in range(1, REPEAT_WINDOW))
        )
        return shiftleft(ngram_hash.cast("long"), 32) + position

    def extract_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    candidates = _entries_with_duplicate_key(
        transform(first_words, pack_hash_and_position),
        lambda entry: shiftright(entry, 32),
    )
    return sort_array(
        _entries_with_duplicate_key(
            transform(candidates, extract_ngram), lambda ngram: ngram["text"]
        )["start"]
    )


def _entries_with_duplicate_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. ``key`` must be the entries' primary sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return evaluate_once(sort_array(entries), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    newly_covered = transform(
        starts, lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1))
    )
    return aggregate(newly_covered, lit(0), lambda total, words: total + words)
