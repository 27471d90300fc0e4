"""Apply a change data capture (CDC) feed of updated, inserted and voided trips to a versioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterhouse.operators.matching import find_candidate_matches
from meterhouse.operators.ranking import max_row_per_key
from meterhouse.operators.rewrite import delete_keys, replace_keys, upsert
from meterhouse.plans.models import BY_PICKUP_MONTH, fact_rows
from meterhouse.plans.rules import ALL_RULES, passes
from meterhouse.sources.datasets import TRIP_KEY
from meterhouse.sources.snapshots import Snapshot
from meterhouse.sources.tables import VersionedTable

IS_UPSERT = "change_type = 'upsert'"
IS_DELETE = "change_type = 'delete'"

# Ordering used to deduplicate a trip's changes: keep the latest, breaking ties by the highest change ID.
PRECEDENCE = ["changed_at", "change_id"]

# Extra columns that complete the trip key in a fact table, which is required to merge corrections.
KEYED_FACT_COLUMNS = ["medallion_id"]


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return deletes, plus upserts that pass the cleaning rules. Changes with a null key column are dropped."""
    return changes.filter(
        expr(IS_DELETE) | (expr(IS_UPSERT) & passes(ALL_RULES))
    ).dropna(subset=TRIP_KEY)


def merge_corrections(fact: VersionedTable, changes: DataFrame) -> Snapshot:
    """Merge the latest valid upsert for each trip into a keyed fact table, replacing or inserting its rows."""
    latest_upserts = max_row_per_key(
        filter_valid_changes(changes).filter(IS_UPSERT), TRIP_KEY, PRECEDENCE
    )
    return upsert(fact, fact_rows(latest_upserts, also=KEYED_FACT_COLUMNS), TRIP_KEY)


def delete_voided(table: VersionedTable, changes: DataFrame) -> Snapshot:
    """Delete all rows whose trip key matches a delete in the change feed."""
    return delete_keys(table, changes.filter(IS_DELETE).select(*TRIP_KEY))


def apply_changes(
    trips: VersionedTable, change_log: VersionedTable, changes: DataFrame
) -> None:
    """Idempotently apply a batch of changes to a trips table. Batches may arrive out of order.

    ``change_log`` stores every applied change, including deletes. A change is applied only if it supersedes those
    logged for its trip, so a late-arriving older upsert cannot restore a deleted trip. The log is committed last:
    if a run fails before then, the retry reapplies the same changes and produces the same rows.
    """
    incoming = filter_valid_changes(changes)
    change_log.create(incoming.schema.toNullable(), BY_PICKUP_MONTH)
    logged = find_candidate_matches(
        change_log,
        incoming,
        TRIP_KEY,
        BY_PICKUP_MONTH,
        BY_PICKUP_MONTH.row_counts(incoming),
    )
    candidates = incoming.withColumn("_applied", lit(False)).unionByName(
        logged.withColumn("_applied", lit(True))
    )
    to_apply = (
        max_row_per_key(candidates, TRIP_KEY, [*PRECEDENCE, "_applied"])
        .filter("NOT _applied")
        .drop("_applied")
    )
    if staged := change_log.stage(BY_PICKUP_MONTH.gather(to_apply)):
        to_apply = change_log.read_staged(staged)
        upserts = trips.stage(
            to_apply.filter(IS_UPSERT).select(*trips.snapshot().schema.names)
        )
        replace_keys(trips, to_apply.select(*TRIP_KEY), upserts, "merge")
        change_log.append_segments(staged)
