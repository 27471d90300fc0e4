"""Shared helpers for document operators: normalizing input columns and joining results back to the documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

from meterhouse.operators.limits import MAX_BROADCAST_ROWS
from meterhouse.sources.scratch import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "7m"


def text_or_empty(column: Column) -> Column:
    """Cast to string, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns that an operator adds."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty(col("text")).alias("text"),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session unless one is already configured, and return ``df`` unchanged.

    Spark defaults to 64 MB per batch, and the JVM and Python worker hold several copies for each running task.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)
    return df


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def broadcast_if_small(df: DataFrame, n_entries: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its count of fixed-width entries is within the session's limit."""
    return broadcast(df) if n_entries <= MAX_BROADCAST_ROWS.of(df.sparkSession) else df


def exclude_doc_ids(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected_df``, using a null-safe anti join.

    The text is shuffled only if there are too many rejected IDs to broadcast.
    """
    ids_df = materialize(rejected_df.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids_df, ids_df.count()),
        docs["doc_id"].eqNullSafe(ids_df["doc_id"]),
        "left_anti",
    )
