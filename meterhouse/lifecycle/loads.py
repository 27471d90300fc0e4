"""Batch loads: append, partition overwrite, validated append and write-audit-publish.

Each job stages all its batches in a single pass, records their files, and then commits the batches one at a time.
"""

from collections.abc import Callable
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from meterhouse.ingest.periods import Period
from meterhouse.operators.rewrite import replace_partitions
from meterhouse.plans.models import (
    BY_DELIVERY,
    BY_PICKUP_MONTH,
    repartition_by_month,
    fact_rows,
)
from meterhouse.quality.monitors import MAX_REJECTED_SHARE
from meterhouse.sources.datasets import DELIVERY
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.ledger import record_files
from meterhouse.sources.segments import Segment
from meterhouse.sources.snapshots import Snapshot
from meterhouse.sources.tables import VERSION, VersionedTable

PUBLISHED_DELIVERIES = "published_deliveries"
HELD_DELIVERIES = "held_deliveries"

AUDIT_SCHEMA = f"{DELIVERY} string, raw_rows bigint, rejected_rows bigint, published boolean, {VERSION} bigint"


def append_deliveries(
    table: VersionedTable,
    trips: DataFrame,
    commit_time: Callable[[Period], datetime] | None = None,
) -> None:
    """Append each ``load_month`` in ``trips`` as a separate version, in ascending order."""
    for delivery, segments in sorted(_stage_and_record(table, trips, DELIVERY).items()):
        committed_at = commit_time(Period.parse(delivery)) if commit_time else None
        table.append_segments(segments, at=committed_at, summary={DELIVERY: delivery})


def reload_deliveries(table: VersionedTable, reissued: DataFrame) -> Snapshot:
    """Overwrite each ``load_month`` present in ``reissued``, in a single commit.

    Rows are replaced by delivery rather than pickup time: a delivery can contain trips from other months, and
    those must not overwrite rows loaded by other deliveries.
    """
    snapshot = replace_partitions(table, reissued, BY_DELIVERY)
    record_files(table, snapshot.added)
    return snapshot


def reload_facts(fact: VersionedTable, reissued: DataFrame) -> set[str | None]:
    """Reload reissued deliveries into a fact table that has ``load_month``, and return the affected pickup months.

    Only segments containing rows from these deliveries are replaced. Late-arriving trips are stored in separate
    segments, so those in an adjacent month require rewriting one small segment rather than the whole partition.
    """
    before = fact.snapshot()
    facts = fact_rows(repartition_by_month(reissued), also=[DELIVERY])
    after = replace_partitions(
        fact, facts, BY_DELIVERY, also_clear=BY_DELIVERY.row_counts(reissued).keys()
    )
    return {segment.partition for segment in set(before.segments) ^ set(after.segments)}


def append_valid_batches(
    table: VersionedTable, df: DataFrame, batch_column: str
) -> DataFrame:
    """Append each numbered batch as a version in ascending order, rejecting batches with nulls in required columns.

    Returns one row per batch with ``batch_rows``, ``incomplete_rows``, an ``accepted`` flag, and the table's
    ``VERSION`` after the batch was processed.
    """
    required_columns = [
        field.name for field in table.snapshot().schema if not field.nullable
    ]
    is_incomplete = expr(
        " OR ".join(f"`{name}` IS NULL" for name in required_columns) or "false"
    )
    batch_stats = sorted(
        df.groupBy(batch_column).agg(count("*"), count_if(is_incomplete)).collect()
    )
    rejected_ids = [
        batch_id for batch_id, _, incomplete_count in batch_stats if incomplete_count
    ]
    staged = _stage_and_record(
        table, df.filter(~col(batch_column).isin(rejected_ids)), batch_column
    )
    results = []
    for batch_id, row_count, incomplete_count in batch_stats:
        if not incomplete_count:
            table.append_segments(
                staged[str(batch_id)],
                summary={batch_column: batch_id, "rows": row_count},
            )
        results.append(
            (
                batch_id,
                row_count,
                incomplete_count,
                not incomplete_count,
                table.snapshot().version,
            )
        )
    schema = f"{batch_column} bigint, batch_rows bigint, incomplete_rows bigint, accepted boolean, {VERSION} bigint"
    return create_small_df(table.spark, results, schema)


def audit_and_publish(
    raw: DataFrame,
    fact: VersionedTable,
    quarantine: VersionedTable,
    audits: VersionedTable,
    max_rejected_share: float = MAX_REJECTED_SHARE,
) -> None:
    """Stage each delivery's fact rows, and publish them if the raw row rejection rate is within the threshold.

    Staged rows are not visible to readers. Deliveries that fail the audit are written to ``quarantine`` for review.
    Each result is appended to ``audits`` with the fact table version visible afterwards. Deliveries published by
    a previous run are skipped.
    """
    facts = fact_rows(raw, also=[DELIVERY])
    quarantine.create(facts.schema, BY_DELIVERY)
    fact.create(facts.drop(DELIVERY).schema, BY_PICKUP_MONTH)
    published = list(fact.snapshot().progress.get(PUBLISHED_DELIVERIES, []))
    is_new = ~col(DELIVERY).isin(published)
    staged = _stage_and_record(
        fact, repartition_by_month(facts.filter(is_new)), DELIVERY
    )

    audit_results = []
    for delivery, raw_count in sorted(
        raw.filter(is_new).groupBy(DELIVERY).count().collect()
    ):
        segments = staged.get(delivery, [])
        staged_facts = fact.read_staged(segments)
        rejected_count = raw_count - staged_facts.count()
        passed = rejected_count / raw_count <= max_rejected_share
        if passed:
            published.append(delivery)
            audit_summary = {
                DELIVERY: delivery,
                "raw_rows": raw_count,
                "rejected_rows": rejected_count,
            }
            fact.append_segments(
                segments,
                progress={PUBLISHED_DELIVERIES: published},
                summary=audit_summary,
            )
        else:
            _hold_delivery(quarantine, delivery, staged_facts)
        audit_results.append(
            (delivery, raw_count, rejected_count, passed, fact.snapshot().version)
        )
    audit_df = create_small_df(fact.spark, audit_results, AUDIT_SCHEMA)
    audits.create(audit_df.schema).append(audit_df.coalesce(1))


def publish_held(
    fact: VersionedTable, quarantine: VersionedTable, delivery: str
) -> None:
    """Publish a quarantined delivery after manual approval. This operation is idempotent.

    The approval is recorded atomically, in the same commit that publishes the rows.
    """
    published = fact.snapshot().progress.get(PUBLISHED_DELIVERIES, [])
    if delivery in published:
        return
    if delivery not in quarantine.snapshot().progress.get(HELD_DELIVERIES, []):
        raise LookupError(f"{delivery} is not being held")
    facts = quarantine.read_staged(
        segment
        for segment in quarantine.snapshot().segments
        if segment.partition == delivery
    )
    staged = fact.stage(repartition_by_month(facts).drop(DELIVERY))
    record_files(fact, staged)
    approval = {DELIVERY: delivery, "approved": True}
    fact.append_segments(
        staged,
        progress={PUBLISHED_DELIVERIES: [*published, delivery]},
        summary=approval,
    )


def _hold_delivery(quarantine: VersionedTable, delivery: str, facts: DataFrame) -> None:
    held_deliveries = sorted(
        {*quarantine.snapshot().progress.get(HELD_DELIVERIES, []), delivery}
    )
    df = facts.withColumn(DELIVERY, lit(delivery))
    replace_partitions(
        quarantine,
        df,
        BY_DELIVERY,
        also_clear={delivery},
        progress={HELD_DELIVERIES: held_deliveries},
    )


def _stage_and_record(
    table: VersionedTable, df: DataFrame, batch_column: str
) -> dict[str | None, list[Segment]]:
    staged = table.stage_batches(df, batch_column)
    record_files(table, chain.from_iterable(staged.values()))
    return staged
