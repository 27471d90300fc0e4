"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns,
regardless of their names, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm import queries as production
from meterhouse.llm.credentials import redact_credentials
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.documents import exclude_doc_ids
from meterhouse.llm.packing import pack_documents, with_checksums
from meterhouse.llm.quality import classify_quality
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.sources.datasets import read_input
from meterhouse.sources.scratch import LoopState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts, and all rows sharing their IDs."""
    return exclude_doc_ids(docs, classify_quality(docs).filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID per group. Null and empty texts form one group."""
    return drop_near_duplicates(
        docs, production.SIMHASH_SHINGLE_WORDS, production.SIMHASH_MAX_DISTANCE
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, and all rows sharing their IDs. Null texts are not flagged."""
    contamination = find_contamination(
        docs, read_input(spark, sf_dir, "benchmark"), production.BENCHMARK_WINDOW
    )
    return exclude_doc_ids(docs, contamination.filter("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and return one row per chunk with its token IDs. A null text yields only the EOS token."""
    return with_checksums(
        pack_documents(
            docs, production.EOS_TOKEN_ID, capacity=production.SEQUENCE_TOKENS
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents``, writing each stage's output as Parquet to the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    checkpoint = LoopState()
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
