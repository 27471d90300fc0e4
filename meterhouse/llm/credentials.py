"""Detect and redact credentials in text.

Some strings can be identified as secrets on their own. Others, such as a random 40-character string, a username or a
database address, are only sensitive in combination. These weak candidates are reported only if a complementary
credential component appears in the same scope.
"""

import math
import re
from bisect import bisect_right
from codecs import BOM_UTF32_BE
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    decode,
    encode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from meterhouse.llm.documents import (
    broadcast_if_small,
    evaluate_once,
    limit_arrow_batch_size,
    select_id_and_text,
    text_or_empty,
)
from meterhouse.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Regex rule that detects one kind of credential component.

    ``pattern`` must capture the component in a group named ``value`` and behave identically in Python and RE2.

    Matches are leftmost and non-overlapping. A match is dropped if its value is shorter than ``min_length`` or has
    fewer than ``min_entropy`` bits of entropy per character. A ``weak`` match is reported only with a complementary
    match. If ``with_key`` is set, the span begins at the start of the full match so that it includes the key name.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0
    weak: bool = False
    with_key: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# Matches schemes such as jdbc:postgresql. The length limit avoids a quadratic search for slashes in "url:url:...".
_SCHEME = r"(?:[a-z:+]{1,40}://)?"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[\w+/.=-]+)",
        6,
        with_key=True,
    ),
    Detector("access", IDENTIFIER, r"(?P<value>AKIA[A-Z0-9]+)", 20),
    Detector("hex", SECRET, r"(?P<value>[0-9a-f]{24,})"),
    Detector(
        "url_password", SECRET, r"://[^\s/:@]+:(?P<value>[^\s/@]+)@", 3, weak=True
    ),
    Detector(
        "short_key",
        SECRET,
        rf"(?:\b|_)(?i:pwd?|pass|passphrase|key){_ASSIGNMENT_PATTERN}(?P<value>[^\s\"',;]+)",
        6,
        weak=True,
    ),
    Detector(
        "random", SECRET, r"(?P<value>[\w+/-]{32,}={0,2})", min_entropy=4.3, weak=True
    ),
    Detector("url_user", IDENTIFIER, r"://(?P<value>[^\s/:@]+):[^\s/@]+@", weak=True),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?:\b|_)(?i:user(?:_?name)?|uid|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}(?P<value>[\w.@+-]+)",
        3,
        weak=True,
    ),
    Detector(
        "url_host", ENDPOINT, r"://[^\s/@]+@(?P<value>[\w.-]*\w(?::\d+)?)", weak=True
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?:\b|_)(?i:host(?:_?name)?|server|endpoint|url){_ASSIGNMENT_PATTERN}(?P<value>{_SCHEME}[\w.-]*\w(?::\d+)?)",
        4,
        weak=True,
    ),
)

# A scope is a paragraph, a config file section, or one document in a multi-document YAML file.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[|---)")
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        [
            (name, pa.int32())
            for name in ("start", "detector", "end", "value_start", "scope")
        ]
    )
)


def scan_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the credential ``spans`` of each row.

    Spans are sorted by start offset, then by detector order. Each has a ``start`` and an exclusive ``end`` in code
    points, a ``kind``, a ``role``, and the roles of its linked candidates in ``linked_to``. An assignment's span starts
    at its key, and ``value_start`` is the offset of its value. Two candidates are linked if they are in the same scope
    (at any distance), their values do not overlap, and exactly one is a secret. The text is read once, and only the
    candidates are shuffled.

    Null or empty text has no spans. Each row is scanned independently, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input produces empty output.
    """
    candidates_df = limit_arrow_batch_size(select_id_and_text(docs)).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _detect_candidates(F.col("text"), detectors).alias("parts"),
    )
    materialized_df = materialize(candidates_df)
    detector_cols = {
        attr: lit([getattr(detector, attr) for detector in detectors])[
            F.col("detector")
        ]
        for attr in ("kind", "role", "weak")
    }
    roles = {detector.role for detector in detectors}
    linked_df = _with_links(
        materialized_df.select("row", inline("parts")).withColumns(detector_cols), roles
    )
    reported_df = linked_df.where(~F.col("weak") | (size("linked_to") > 0))
    span_struct = struct(
        "start", "detector", "end", "kind", "role", "linked_to", "value_start"
    )
    sorted_spans = sort_array(collect_list(span_struct))
    spans_df = reported_df.groupBy("row").agg(
        transform(sorted_spans, lambda span: span.dropFields("detector")).alias("spans")
    )
    spans = coalesce("spans", array().cast(spans_df.schema["spans"].dataType))
    return materialized_df.join(spans_df, "row", "left").select(
        "doc_id", "text_hash", spans.alias("spans")
    )


def redact_credentials(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace detected credentials in ``text`` with ``placeholder``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent values are merged into one span, and key names are preserved. If an ``n_chars`` column
    exists, it is recomputed for redacted rows. Null text stays null, and rows with duplicate or null IDs are
    distinguished by their text hash. The text is shuffled only if there are too many spans to broadcast.
    """
    spans_df = materialize(_merge_redaction_spans(scan_credentials(docs, detectors)))
    n_spans = spans_df.agg(F.sum(size("stretches"))).first()[0] or 0
    text = text_or_empty(docs["text"])
    join_condition = docs["doc_id"].eqNullSafe(spans_df["doc_id"]) & (
        xxhash64(text) == spans_df["text_hash"]
    )
    joined_df = docs.join(broadcast_if_small(spans_df, n_spans), join_condition, "left")
    redacted_text = when(
        spans_df["stretches"].isNotNull(),
        _replace_spans(text, spans_df["stretches"], placeholder),
    )
    updated_cols = {"text": redacted_text, "n_chars": length(redacted_text)}
    original_cols = {name: docs[f"`{name}`"] for name in docs.columns}
    return joined_df.select(
        *(
            (
                coalesce(updated_cols[name], col).alias(name)
                if name in updated_cols
                else col
            )
            for name, col in original_cols.items()
        )
    )


def _with_links(candidates_df: DataFrame, roles: set[str]) -> DataFrame:
    """Add ``linked_to``, the roles of complementary, non-overlapping candidates in the same scope.

    A role's minimum end and maximum value start in the scope are enough to tell whether it has such a candidate.
    """
    scope_window = Window.partitionBy("row", "scope")

    def role_if_linked(role: str) -> Column:
        min_end = F.min(when(F.col("role") == role, F.col("end"))).over(scope_window)
        max_start = F.max(when(F.col("role") == role, F.col("value_start"))).over(
            scope_window
        )
        is_complementary = (F.col("role") == SECRET) != lit(role == SECRET)
        return when(
            is_complementary
            & ((min_end <= F.col("value_start")) | (max_start >= F.col("end"))),
            role,
        )

    linked_df = candidates_df.withColumn(
        "linked_to", array(*map(role_if_linked, sorted(roles)))
    )
    return linked_df.withColumn("linked_to", array_compact("linked_to"))


def _merge_redaction_spans(scanned_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent value spans into a sorted array per ``doc_id`` and ``text_hash`` that has any."""
    keys = ["doc_id", "text_hash"]
    spans_df = (
        scanned_df.select(*keys, inline("spans"))
        .selectExpr(*keys, "value_start AS start", "end")
        .distinct()
    )
    span_window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    numbered_df = flagged_df.withColumn("stretch", F.sum("opens").over(span_window))
    merged_df = numbered_df.groupBy(*keys, "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("start", "end"))).alias("stretches")
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span of ``text`` with ``placeholder``.

    Slicing fixed-width UTF-32 avoids rescanning the text from the beginning to locate every span.
    """

    def split_around_spans(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = concat(
                lit(BOM_UTF32_BE),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text))
        return zip_with(starts, ends, decode_slice)

    return array_join(
        evaluate_once(encode(text, "UTF-32"), split_around_spans), placeholder
    )


def _detect_candidates(text: Column, detectors: Sequence[Detector]) -> Column:
    """Find credential candidates. A fast RE2 prefilter rules out most texts; Python locates matches in the rest."""
    prefilter_patterns = [
        detector.pattern.replace("?P<value>", "?:") for detector in detectors
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        has_match = pc.match_substring_regex(
            texts, "|".join(prefilter_patterns)
        ).to_pylist()
        matches = (
            list(_iter_matches(text.as_py(), detectors)) if hit else []
            for text, hit in zip(texts, has_match, strict=True)
        )
        return pa.array(list(matches), _CANDIDATES_TYPE)

    return arrow_udf(scan_batch, from_arrow_type(_CANDIDATES_TYPE))(text)


def _iter_matches(
    text: str, detectors: Sequence[Detector]
) -> Iterator[tuple[int, int, int, int, int]]:
    scope_starts = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    for detector_idx, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span("value")
            if (
                end - start >= detector.min_length
                and _entropy(match["value"]) >= detector.min_entropy
            ):
                span_start = match.start() if detector.with_key else start
                yield span_start, detector_idx, end, start, bisect_right(
                    scope_starts, start
                )


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
