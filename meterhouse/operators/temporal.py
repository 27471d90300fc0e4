"""Slowly changing dimensions: SCD Type 2 history and point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import (
    Ordering,
    lead_struct,
    last_non_null,
    lag_struct,
)
from meterhouse.sources.frames import union_all


def build_scd2_history(
    extracts: DataFrame, keys: Sequence[str], time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from repeated extracts of a dimension.

    A version starts at a key's first extract and whenever an attribute differs from the previous extract, using
    null-safe comparison. It stays valid until the next version starts; a key missing from an extract is not expired.
    """
    records = extracts.select(
        *keys, col(time_col).alias("valid_from"), struct(*attributes).alias("state")
    )
    ordering = Ordering.measured(records, keys, "valid_from")
    states = records.groupBy(*keys, "valid_from").agg(F.max("state").alias("state"))
    changes = ordering.add(states, earlier=lag_struct("state")).filter(
        "NOT state <=> earlier.state"
    )
    return ordering.add(changes, later=lead_struct("valid_from")).select(
        *keys,
        "valid_from",
        col("later.valid_from").alias("valid_to"),
        col("later").isNull().alias("is_current"),
        "state.*",
    )


def update_scd2_history(
    history: DataFrame,
    applied: DataFrame,
    extracts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Idempotently merge new extracts into an SCD Type 2 history, given the extracts already ``applied``.

    The history records only the start of each version, which is enough for in-order updates. A key with a late-arriving
    extract (at or before its last applied one) is rebuilt from all of its extracts.
    """
    changes = history.select(*keys, col("valid_from").alias(time_col), *attributes)
    last_applied = applied.groupBy(*keys).agg(F.max(time_col).alias("_last"))
    first_new = extracts.groupBy(*keys).agg(F.min(time_col).alias("_first"))
    late_keys = lookup_join(
        first_new, last_applied, keys, "inner", nulls_match=True
    ).filter("_first <= _last")
    replayed = lookup_join(applied, late_keys, keys, "left_semi", nulls_match=True)
    records = union_all(
        df.select(*changes.columns) for df in (changes, replayed, extracts)
    )
    return build_scd2_history(records, keys, time_col, attributes)


def as_of_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` at or before ``time_col``.

    Unmatched rows get nulls. Rows and versions are sorted into one timeline and the versions are forward-filled,
    which avoids comparing each row with every version of its key.
    """
    attributes = [name for name in versions.columns if name not in keys]
    changes = versions.dropna(subset=list(keys)).select(
        *keys, col("valid_from").alias(time_col), struct(*attributes).alias("_starting")
    )
    timeline = df.unionByName(changes, allowMissingColumns=True)
    filled = Ordering.measured(timeline, keys, time_col).add(
        timeline, _version=last_non_null(col("_starting"))
    )
    return filled.filter("_starting IS NULL").select(*df.columns, "_version.*")
