"""Queries that run each operator on a full table from a dataset directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from meterhouse.llm.credentials import DETECTORS, scan_credentials
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.extraction import extract_main_text
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.packing import pack_documents, with_checksums
from meterhouse.llm.quality import classify_quality
from meterhouse.llm.sharding import shard_documents
from meterhouse.llm.simhash import find_near_duplicate_groups
from meterhouse.llm.toxicity import fit_toxicity, score_toxicity
from meterhouse.llm.urls import (
    ALLOW,
    BLOCK,
    filter_urls,
    find_hosts_by_keyword,
    build_rule_table,
)
from meterhouse.sources.datasets import read_input

EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 40
BENCHMARK_WINDOW = 10
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate, ads and comments."""
    return extract_main_text(read_input(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_input(spark, data_dir, "documents"), EOS_TOKEN_ID, capacity=SEQUENCE_TOKENS
    )
    return with_checksums(chunks).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates where they fit."""
    assignments = shard_documents(read_input(spark, data_dir, "documents"), SHARDS)
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``, falling back to hostname keywords."""
    pages = read_input(spark, data_dir, "pages")
    return filter_urls(
        pages, build_rule_table(spark, URL_RULES), find_hosts_by_keyword(pages)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep/reject decision, main text signals, quality score and failed rules."""
    classified = classify_quality(read_input(spark, data_dir, "documents"))
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality", "objections"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matched item ids."""
    docs, items = (
        read_input(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_input(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = find_near_duplicate_groups(
        docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong (standalone) matches."""
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]
    return scan_credentials(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(_format_spans(_filter_spans(*strong_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, license notice spans and highest containment score."""
    return scan_licenses(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").cast("long").alias("n_notices"),
        array_max("notices.containment").alias("containment"),
        _format_spans(col("notices"), "license").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained with about 25% of the labels held out."""
    docs, labels = (
        read_input(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    terms = array_join(sort_array(array_distinct("hits.term")), ",").alias("terms")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, terms
    )


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )
