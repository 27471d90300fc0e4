"""URL filtering with allow/block rules and blocklists of any size, without a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from meterhouse.llm.bloom_cascade import MAX_CASCADE_KEYS, BloomCascade, build_cascades
from meterhouse.llm.documents import text_or_empty
from meterhouse.sources.scratch import LoopState

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, drug sales or advertising.
BLOCKED_HOST_KEYWORDS = (
    *("casino", "poker", "bet", "bets", "betting"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for ``filter_urls`` from a short list of (verdict, host, path) tuples."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_entries))


def find_hosts_by_keyword(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Build a blocklist of each page ``host`` that has one of ``keywords`` as a dot- or hyphen-delimited part."""
    hosts = pages.select(url_host(col("url")).alias("host"))
    return hosts.filter(
        exists(split("host", "[.-]"), lambda part: part.isin(*keywords))
    ).distinct()


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    max_keys: int = MAX_CASCADE_KEYS,
) -> DataFrame:
    """Allow or block each page by its ``url``. Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains by path prefix.
    The longest match wins, and ties resolve to block. If no rule matches, ``rule`` is null and the page is blocked
    if its host or a parent domain is a ``host`` in ``blocked_hosts``; that entry is returned as ``listed_host``.

    Every entry that could match a page is encoded as a key, and a Bloom filter cascade over the keys of all pages
    determines which ones exist. Pages are scanned twice, for their URL only, and must not change between scans. If
    more than ``max_keys`` entries match at least one page, multiple cascades are applied in sequence.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries without a host and rules
    with an unknown verdict are ignored; a null path matches all paths. Every row gets a verdict, including duplicates
    and rows with a null id. Extra columns are ignored, and empty input yields empty output.
    """
    entries = _build_rule_entries(rules, blocked_hosts)
    parsed_urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    candidates = _candidate_entries(entries)
    cascades = build_cascades(
        listed=entries.select(
            _entry_key(struct("is_rule", "verdict", "host", "path")).alias("key")
        ),
        universe=parsed_urls.select(
            explode(transform(candidates, _entry_key)).alias("key")
        ),
        max_keys=max_keys,
    )
    best_match, state = col("winner"), LoopState()
    result = parsed_urls.withColumn(
        "winner", _best_matching_entry(candidates, next(cascades))
    )
    for cascade in cascades:
        result = state.replace(result).withColumn(
            "winner", greatest(best_match, _best_matching_entry(candidates, cascade))
        )
    return result.select(
        *parsed_urls.columns,
        when(
            best_match["is_rule"], concat(best_match["host"], best_match["path"])
        ).alias("rule"),
        coalesce(best_match["verdict"], lit(ALLOW)).alias("verdict"),
        when(~best_match["is_rule"], best_match["host"]).alias("listed_host"),
    )


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    host = _ascii_lower(col("host")).alias("host")
    entries = rules.select(
        lit(True).alias("is_rule"),
        "verdict",
        host,
        text_or_empty(col("path")).alias("path"),
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(False), lit(BLOCK), host, lit(""))
        )
    return entries.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))


def _candidate_entries(entries: DataFrame) -> Column:
    """Generate the entries that could match a row's ``host`` and ``path``, as structs that sort by precedence.

    Only distinct shapes (entry type, verdict, host label count and path length) are collected to the driver, so the
    collected size depends on the number of distinct lengths rather than the number of entries.
    """
    label_count = size(split("host", r"\.")).alias("labels")
    path_length = length("path").alias("path_length")
    shapes = entries.agg(
        collect_set(struct("is_rule", "verdict", label_count, path_length)).alias(
            "shapes"
        )
    )
    shapes_literal = from_json(
        lit(shapes.select(to_json("shapes")).first()[0]),
        shapes.schema["shapes"].dataType,
    )

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        path = left(col("path"), shape["path_length"])
        return struct(
            shape["is_rule"].alias("is_rule"),
            (length(host) + length(path)).alias("length"),
            shape["verdict"].alias("verdict"),
            host.alias("host"),
            path.alias("path"),
        )

    return transform(shapes_literal, build_candidate)


def _best_matching_entry(candidates: Column, cascade: BloomCascade) -> Column:
    return array_max(
        F.filter(candidates, lambda candidate: cascade.contains(_entry_key(candidate)))
    )


def _entry_key(entry: Column) -> Column:
    """Build an entry's lookup key. A page's host and path cannot contain the ``#`` delimiter, so keys don't collide."""
    return concat_ws(
        "#",
        entry["is_rule"].cast("string"),
        entry["verdict"],
        entry["host"],
        entry["path"],
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
