"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array finds long sequences shared by distinct pages.
These are treated as the site template and removed, regardless of markup. Reader comments and infrequent ads are as
unique as the article itself, so a final step filters the remaining text by its markup.

A host that is too large for one task is split into partitions. Each partition selects the candidate n-grams whose
counts could affect the result and builds sketches of all its n-grams. The candidates are then counted in every
partition that may contain them, and the counts are summed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from meterhouse.llm.batches import (
    rows_to_batch,
    split_batches_by_size,
    compress_zstd,
    decompressed,
)
from meterhouse.llm.documents import (
    broadcast_if_small,
    limit_arrow_batch_size,
    text_or_empty,
)
from meterhouse.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    Block,
    extract_visible_blocks,
)
from meterhouse.llm.run_counts import (
    max_ngram_count_per_token,
    count_distinct_owners,
    hash_ngrams,
    sum_ngram_counts,
)
from meterhouse.llm.run_sketches import find_candidate_duplicates, build_sketch
from meterhouse.llm.suffix_array import max_page_count_per_token
from meterhouse.llm.urls import url_host
from meterhouse.sources.scratch import materialize

BLOCK_SEPARATOR = "\n\n"

_PAGE_FIELDS = [("page_id", pa.int64()), ("url", pa.string())]
_CONTENT_FIELDS = [("host", pa.int64()), ("content", pa.int64())]
_PARSED_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("packed_text", pa.binary()),
        ("zones", pa.binary()),
        *_CONTENT_FIELDS,
    ]
)
_SIZES_SCHEMA = pa.schema([*_CONTENT_FIELDS, ("chars", pa.int64())])
# The n-gram hashes (``runs``) that a partition must count.
_COUNT_REQUESTS_SCHEMA = pa.schema(
    [("host", pa.int64()), ("part", pa.int64()), ("runs", pa.list_(pa.int64()))]
)
# Per partition and hash bucket: the candidate n-grams to count, and a sketch of all n-grams.
_SKETCHES_SCHEMA = pa.schema(
    [*_COUNT_REQUESTS_SCHEMA, ("bucket", pa.int64()), ("sketch", pa.binary())]
)
# Per partition and hash bucket: n-grams and their distinct page counts. Duplicate pages that span several partitions
# are counted separately, with their content hash in ``copy_of``, so that they contribute only once to the total.
_RUN_COUNTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("host", "part", "bucket", "copy_of")]
    + [(name, pa.list_(pa.int64())) for name in ("runs", "counts")]
)
_EXTRACTED_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("text", pa.string()),
        ("n_chars", pa.int64()),
        ("n_template_words", pa.int64()),
    ]
)
_BATCH_BYTES = 4 * 2**20
_BLOCK_END = b"\n"
_PARTITIONS_PER_BUCKET = 8
# Minimum fraction of the remaining text that a marked-up content zone must hold to be treated as the article.
_MIN_MARKED_SHARE = 0.25


@dataclass(frozen=True)
class RepetitionThreshold:
    """Minimum number and fraction of distinct pages that must contain an n-gram."""

    pages: int
    share: float

    def among(self, n_pages: int) -> float:
        """Return the page count required to meet the threshold when comparing ``n_pages`` pages."""
        return max(self.pages, self.share * n_pages)


@dataclass(frozen=True)
class TemplateSettings:
    """Template detection thresholds and partition size limits.

    A repeated sequence must have at least ``min_run`` tokens, counting words and end-of-block markers. Outside an
    article, any sequence shared by two pages is template text. Articles can quote each other, so inside one a sequence
    must meet the ``site_wide`` threshold. Where the markup is inconclusive, it must meet the ``frequent`` threshold.

    A host is split into partitions of about ``part_pages`` pages or ``cohort_chars`` characters, whichever is smaller.
    These two settings limit memory use and do not affect the result.
    """

    min_run: int = 8
    frequent: RepetitionThreshold = RepetitionThreshold(pages=2, share=0.1)
    site_wide: RepetitionThreshold = RepetitionThreshold(pages=5, share=0.7)
    part_pages: int = 400
    cohort_chars: int = 2 * 2**20


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_words``, the number of words removed as
    repeated text. HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line. Repetition is counted across the whole host. The visible text is compressed and shuffled
    once. Hosts with multiple partitions also shuffle n-gram sketches and the hashes of candidate template n-grams.

    Null or empty HTML produces empty text. Pages without a host are not compared with other pages. Pages with identical
    content count once, so duplicate pages and rows all keep their text. IDs may be null. Other columns are ignored, and
    empty input produces empty output.
    """

    def sketch_ngrams(partition: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                rows_to_batch(
                    list(_build_sketches(partition, settings)), _SKETCHES_SCHEMA
                )
            ]
        )

    def count_ngrams(partition: pa.Table, requests: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                rows_to_batch(
                    list(_count_requested_runs(partition, requests, settings.min_run)),
                    _RUN_COUNTS_SCHEMA,
                )
            ]
        )

    def extract_text(partition: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_extract_partition(partition, totals, settings)])

    with_hosts_df = limit_arrow_batch_size(_with_hosts(pages))
    parsed_df = with_hosts_df.mapInArrow(
        _parse_pages, from_arrow_schema(_PARSED_SCHEMA)
    )
    page_sizes_df = with_hosts_df.mapInArrow(
        _measure_pages, from_arrow_schema(_SIZES_SCHEMA)
    )
    partitions = _assign_partitions(parsed_df, page_sizes_df, settings).groupBy(
        "host", "part"
    )
    sketches_df = partitions.applyInArrow(
        sketch_ngrams, from_arrow_schema(_SKETCHES_SCHEMA)
    )
    requests_df = sketches_df.groupBy("host", "bucket").applyInArrow(
        _build_count_requests, from_arrow_schema(_COUNT_REQUESTS_SCHEMA)
    )
    counts_df = partitions.cogroup(requests_df.groupBy("host", "part")).applyInArrow(
        count_ngrams, from_arrow_schema(_RUN_COUNTS_SCHEMA)
    )
    totals_df = counts_df.groupBy("host", "bucket").applyInArrow(
        _aggregate_host_counts, from_arrow_schema(_RUN_COUNTS_SCHEMA)
    )
    return partitions.cogroup(totals_df.groupBy("host", "part")).applyInArrow(
        extract_text, from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    with_hosts_df = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty(col("html")).alias("text"),
        url_host(col("url")).alias("host"),
    )
    host_hash = when(col("host") == "", xxhash64("page_id", "text")).otherwise(
        xxhash64("host")
    )
    return with_hosts_df.withColumn("host", host_hash)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        rows = [
            (page_id, url, compress_zstd(text.encode()), *rest)
            for page_id, url, text, *rest in _extract_visible_content(batch)
        ]
        yield rows_to_batch(rows, _PARSED_SCHEMA)


def _measure_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        rows = [
            (host, content_hash, len(text) + len(url or ""))
            for _, url, text, _, host, content_hash in _extract_visible_content(batch)
        ]
        yield rows_to_batch(rows, _SIZES_SCHEMA)


def _extract_visible_content(pages: pa.RecordBatch) -> Iterator[tuple]:
    for page_id, url, html, host in zip(*pages.to_pydict().values(), strict=True):
        blocks = extract_visible_blocks(html)
        content = _join_blocks(
            [block for block in blocks if block.zone != FURNITURE]
        ).encode()
        zones = bytes(block.zone for block in blocks)
        yield page_id, url, _join_blocks(blocks), zones, host, xxh3_64_intdigest(
            content
        ) - 2**63


def _assign_partitions(
    parsed_df: DataFrame, page_sizes_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Assign each page a partition ID (``part``) within its host.

    Hosts with multiple partitions also get their partition count (``parts``) and distinct page count (``compared``).
    Duplicate pages share a partition unless they exceed its size limit, in which case they are salted across several
    and ``copy_of`` holds their content hash. Sizes come from a separate pass over the HTML to avoid storing all visible
    text a second time.
    """

    def count_required_partitions(n_pages: Column, n_chars: Column) -> Column:
        return ceil(
            greatest(n_pages / settings.part_pages, n_chars / settings.cohort_chars)
        )

    def prepare_lookup(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        return broadcast_if_small(materialized_df, materialized_df.count())

    content_groups = page_sizes_df.groupBy("host", "content")
    sizes_df = materialize(
        content_groups.agg(count("*").alias("n"), F.sum("chars").alias("chars"))
    )
    salts_df = sizes_df.select(
        "host",
        "content",
        count_required_partitions(col("n"), col("chars")).alias("spread"),
    )
    hosts_df = sizes_df.groupBy("host").agg(
        count_required_partitions(F.sum("n"), F.sum("chars")).alias("parts"),
        count("*").alias("compared"),
    )
    joined_df = parsed_df.join(
        prepare_lookup(hosts_df.where("parts > 1")), "host", "left"
    )
    joined_df = joined_df.join(
        prepare_lookup(salts_df.where("spread > 1")), ["host", "content"], "left"
    )
    n_partitions, n_salts = (coalesce(name, lit(1)) for name in ("parts", "spread"))
    partition_id = (
        pmod("content", n_partitions)
        + pmod(xxhash64("url", "page_id", "packed_text"), n_salts)
    ) % n_partitions
    return joined_df.withColumns(
        {"part": partition_id, "copy_of": when(n_salts > 1, col("content"))}
    ).drop("spread")


def _build_sketches(partition: pa.Table, settings: TemplateSettings) -> Iterator[tuple]:
    """Yield each bucket's sketch and the candidate n-grams to count host-wide. Single-partition hosts are skipped.

    Outside a page's main content, one other page is enough to make an n-gram template text, so all n-grams there are
    candidates. Inside it, only n-grams on a minimum fraction of the host's pages matter. Such an n-gram either reaches
    that fraction in some partition, which selects it, or occurs in duplicate pages salted across partitions.
    """
    host, partition_id, n_partitions = (
        partition[name][0].as_py() for name in ("host", "part", "parts")
    )
    if n_partitions is None:
        return
    tokens = _tokenize(_texts(partition))
    content_ids = _encode_content_ids(partition)
    starts, hashes = hash_ngrams(tokens, settings.min_run)
    page_indices = tokens.value_parent_indices().to_numpy()[starts]
    is_salted = partition["copy_of"].is_valid().to_numpy()
    ngrams, counts = count_distinct_owners(hashes, content_ids[page_indices])
    min_fraction = min(settings.frequent.share, settings.site_wide.share)
    is_candidate = counts >= np.floor(min_fraction * len(set(content_ids[~is_salted])))
    non_content_cumsum = np.append(
        0, np.cumsum(~_content_token_mask(partition, tokens))
    )
    has_non_content = (
        non_content_cumsum[starts + settings.min_run] > non_content_cumsum[starts]
    )
    is_candidate[
        np.searchsorted(ngrams, hashes[has_non_content | is_salted[page_indices]])
    ] = True
    for bucket, indices in _group_by_bucket(ngrams, n_partitions):
        yield host, partition_id, ngrams[
            indices[is_candidate[indices]]
        ], bucket, build_sketch(ngrams[indices], counts[indices])


def _build_count_requests(sketches: pa.Table) -> pa.Table:
    """Combine a bucket's candidate n-grams and return, per partition, those it may share with another page."""
    requested_ngrams = find_candidate_duplicates(
        sketches["runs"].combine_chunks().flatten().to_numpy(),
        sketches["sketch"].to_pylist(),
    )
    rows = zip(
        sketches["host"].to_pylist(),
        sketches["part"].to_pylist(),
        requested_ngrams,
        strict=True,
    )
    return pa.Table.from_batches(
        [rows_to_batch([row for row in rows if len(row[-1])], _COUNT_REQUESTS_SCHEMA)]
    )


def _count_requested_runs(
    partition: pa.Table, requests: pa.Table, ngram_size: int
) -> Iterator[tuple]:
    """Yield the distinct page counts of the requested n-grams in a partition."""
    if not len(requests):
        return
    host, partition_id, n_partitions = (
        partition[name][0].as_py() for name in ("host", "part", "parts")
    )
    requested_ngrams = requests["runs"].combine_chunks().flatten()
    for copy_of in partition["copy_of"].unique().to_pylist():
        pages = partition.filter(
            pc.is_null(partition["copy_of"])
            if copy_of is None
            else pc.equal(partition["copy_of"], copy_of)
        )
        tokens = _tokenize(_texts(pages))
        starts, hashes = hash_ngrams(tokens, ngram_size)
        is_requested = pc.is_in(hashes, value_set=requested_ngrams).to_numpy(
            zero_copy_only=False
        )
        page_indices = tokens.value_parent_indices().to_numpy()[starts[is_requested]]
        ngrams, counts = count_distinct_owners(
            hashes[is_requested], _encode_content_ids(pages)[page_indices]
        )
        for bucket, indices in _group_by_bucket(ngrams, n_partitions):
            yield host, partition_id, bucket, copy_of, ngrams[indices], counts[indices]


def _group_by_bucket(
    ngrams: np.ndarray, n_partitions: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty hash bucket with the indices of its n-grams in ascending order."""
    buckets = ngrams % math.ceil(n_partitions / _PARTITIONS_PER_BUCKET)
    indices_by_bucket = np.split(
        np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets))
    )
    return (
        (bucket, indices)
        for bucket, indices in enumerate(indices_by_bucket)
        if len(indices)
    )


def _aggregate_host_counts(tallies: pa.Table) -> pa.Table:
    """Replace a bucket's per-partition counts with host-wide totals, dropping n-grams found on only one page."""
    ngrams, counts, content_hashes = (
        tallies[name].combine_chunks() for name in ("runs", "counts", "copy_of")
    )
    hashes = ngrams.flatten().to_numpy()
    row_indices = ngrams.value_parent_indices().to_numpy()
    duplicate_group_ids = (
        content_hashes.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    totals = sum_ngram_counts(
        hashes, counts.flatten().to_numpy(), duplicate_group_ids[row_indices]
    )
    offsets = pa.array(
        np.searchsorted(row_indices[totals > 1], np.arange(len(tallies) + 1)),
        pa.int32(),
    )
    repeated_cols = [
        pa.ListArray.from_arrays(offsets, values[totals > 1])
        for values in (hashes, totals)
    ]
    aggregated = pa.Table.from_arrays(
        [*tallies.select(_RUN_COUNTS_SCHEMA.names[:-2]).columns, *repeated_cols],
        schema=_RUN_COUNTS_SCHEMA,
    )
    return aggregated.filter(np.diff(offsets) > 0)


def _extract_partition(
    partition: pa.Table, totals: pa.Table, settings: TemplateSettings
) -> pa.RecordBatch:
    texts = _texts(partition)
    all_page_counts, n_pages = _count_pages_sharing_runs(
        partition, _tokenize(texts), totals, settings.min_run
    )
    columns = partition.select(["page_id", "url", "zones"]).to_pydict().values()
    rows = []
    for page_id, url, zones, visible_text, page_counts in zip(
        *columns, texts, all_page_counts, strict=True
    ):
        blocks = list(map(Block, visible_text.decode().split(BLOCK_SEPARATOR), zones))
        text, n_removed = _remove_boilerplate(blocks, page_counts, n_pages, settings)
        rows.append((page_id, url, text, len(text), n_removed))
    return rows_to_batch(rows, _EXTRACTED_SCHEMA)


def _count_pages_sharing_runs(
    partition: pa.Table, tokens: pa.ListArray, totals: pa.Table, ngram_size: int
) -> tuple[list[np.ndarray], int]:
    """Return per-token page counts for each page, and the host's total number of distinct pages.

    A token's count is the highest number of distinct pages that share an n-gram covering it. For hosts with multiple
    partitions, an n-gram that is too rare to be template text in its zone may be counted as unique.
    """
    n_pages = partition["compared"][0].as_py()
    if n_pages is None:
        token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
        content_ids = _encode_content_ids(partition)
        page_counts = max_page_count_per_token(
            token_ids, tokens.value_parent_indices().to_numpy(), content_ids, ngram_size
        )
        n_pages = int(content_ids.max()) + 1
    else:
        ngrams, counts = (
            totals[name].combine_chunks().flatten() for name in ("runs", "counts")
        )
        page_counts = max_ngram_count_per_token(
            tokens, ngram_size, ngrams, counts.to_numpy()
        )
    return np.split(page_counts, tokens.offsets.to_numpy()[1:-1]), n_pages


def _texts(pages: pa.Table) -> list[bytes]:
    return list(map(decompressed, pages["packed_text"].to_pylist()))


def _tokenize(texts: list[bytes]) -> pa.ListArray:
    separator = BLOCK_SEPARATOR.encode()
    end_marker = b" " + _BLOCK_END
    return pc.split_pattern(
        pa.array(
            [text.replace(separator, end_marker + b" ") + end_marker for text in texts],
            pa.binary(),
        ),
        " ",
    )


def _content_token_mask(pages: pa.Table, tokens: pa.ListArray) -> np.ndarray:
    """Return a mask of main-content tokens across all pages. A page without blocks is treated as one empty block."""
    block_masks = [
        _is_page_content(np.frombuffer(zones or bytes([UNMARKED]), np.uint8))
        for zones in pages["zones"].to_pylist()
    ]
    block_ends = np.flatnonzero(
        pc.equal(tokens.flatten(), _BLOCK_END).to_numpy(zero_copy_only=False)
    )
    return np.repeat(np.concatenate(block_masks), np.diff(block_ends, prepend=-1))


def _is_page_content(zones: np.ndarray) -> np.ndarray:
    """Return a mask of the main content: the ``ARTICLE`` zone if present, otherwise everything except ``FURNITURE``."""
    return zones == ARTICLE if ARTICLE in zones else zones != FURNITURE


def _encode_content_ids(pages: pa.Table) -> np.ndarray:
    return pages["content"].combine_chunks().dictionary_encode().indices.to_numpy()


def _remove_boilerplate(
    blocks: list[Block],
    page_counts: np.ndarray,
    n_pages: int,
    settings: TemplateSettings,
) -> tuple[str, int]:
    """Return a page's main text without boilerplate, and the number of template words removed."""
    if not blocks:
        return "", 0
    lengths = [block.text.count(" ") + 2 for block in blocks]
    is_template = _template_token_mask(
        np.repeat([block.zone for block in blocks], lengths),
        page_counts,
        n_pages,
        settings,
    )
    starts = np.cumsum(lengths) - lengths
    cleaned_blocks, n_removed = list(blocks), 0
    for i in np.flatnonzero(np.logical_or.reduceat(is_template, starts)):
        words = blocks[i].text.split(" ")
        remaining_words = _remove_template_words(
            words, is_template[starts[i] : starts[i] + len(words)], settings.min_run
        )
        cleaned_blocks[i] = Block(" ".join(remaining_words), blocks[i].zone)
        n_removed += len(words) - len(remaining_words)
    return (
        _join_blocks(
            _select_content_blocks([block for block in cleaned_blocks if block.text])
        ),
        n_removed,
    )


def _template_token_mask(
    zones: np.ndarray, page_counts: np.ndarray, n_pages: int, settings: TemplateSettings
) -> np.ndarray:
    """Return a mask of template tokens. Main content that is mostly shared is treated as a near-duplicate and kept."""
    is_frequent, is_site_wide = (
        page_counts >= threshold.among(n_pages)
        for threshold in (settings.frequent, settings.site_wide)
    )
    is_content = _is_page_content(zones)
    if ARTICLE in zones:
        is_near_duplicate = is_site_wide[is_content].mean() > 0.5
        return np.where(is_content, is_site_wide & ~is_near_duplicate, page_counts > 1)
    is_near_duplicate = (is_content & is_frequent & ~is_site_wide).sum() > 4 * (
        is_content & ~is_frequent
    ).sum()
    return np.where(
        is_content, is_site_wide if is_near_duplicate else is_frequent, page_counts > 1
    )


def _remove_template_words(
    words: list[str], is_template: np.ndarray, min_length: int
) -> list[str]:
    """Remove template words from a block.

    Matches shorter than ``min_length`` are treated as coincidental and kept, unless they cover the whole block.
    """
    if is_template.all():
        return []
    keep_mask = np.ones(len(is_template), bool)
    for start, stop in np.flatnonzero(
        np.diff(is_template, prepend=False, append=False)
    ).reshape(-1, 2):
        keep_mask[start:stop] = stop - start < min_length
    return list(compress(words, keep_mask.tolist()))


def _select_content_blocks(blocks: list[Block]) -> list[Block]:
    """Drop ``FURNITURE`` blocks and return those in the narrowest zone with enough text, or else all that remain."""
    content_blocks = [block for block in blocks if block.zone != FURNITURE]
    min_chars = _MIN_MARKED_SHARE * sum(len(block.text) for block in content_blocks)
    for zone in (ARTICLE, MAIN):
        zone_blocks = [block for block in content_blocks if block.zone >= zone]
        if sum(len(block.text) for block in zone_blocks) >= min_chars:
            return zone_blocks
    return content_blocks


def _join_blocks(blocks: list[Block]) -> str:
    return BLOCK_SEPARATOR.join(block.text for block in blocks)
