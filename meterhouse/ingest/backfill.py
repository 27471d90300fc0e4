"""Backfill a range of past months, some of which may be unavailable."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from meterhouse.ingest.deliveries import DeliverySource
from meterhouse.ingest.periods import Period
from meterhouse.ingest.raw import Ingestion, Outcome
from meterhouse.sources.datasets import DELIVERY
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

JOURNAL_SCHEMA = f"run_no bigint, {DELIVERY} string, outcome string, error string"


def backfill(
    ingestion: Ingestion,
    source: DeliverySource,
    start: Period,
    end: Period,
    audit_table: VersionedTable,
) -> list[Outcome]:
    """Load each missing month from ``start`` to ``end`` inclusive and append the outcomes to ``audit_table``.

    A failed month is logged and does not block the others. Rerunning the range retries the remaining months.
    """
    outcomes = list(ingestion.attempt(source, start.through(end)))
    for outcome in outcomes:
        if outcome.status == "failed":
            logger.warning("Could not backfill %s: %s", outcome.period, outcome.error)
    run_no = (
        audit_table.create(StructType.fromDDL(JOURNAL_SCHEMA))
        .snapshot()
        .progress.get("runs", 0)
        + 1
    )
    entries = [
        (run_no, str(outcome.period), outcome.status, outcome.error)
        for outcome in outcomes
    ]
    audit_table.append(
        create_small_df(audit_table.spark, entries, JOURNAL_SCHEMA).coalesce(1),
        progress={"runs": run_no},
    )
    return outcomes


def get_backfill_status(audit_df: DataFrame) -> DataFrame:
    """Return the status (loaded or missing) and first successful run of each month in the audit log."""
    months_df = audit_df.groupBy(DELIVERY).agg(
        expr("min(run_no) FILTER (WHERE outcome <> 'failed') AS loaded_in_run")
    )
    return months_df.selectExpr(
        DELIVERY,
        "if(loaded_in_run IS NULL, 'missing', 'loaded') AS status",
        "loaded_in_run",
    )
