"""End-to-end pipeline from source deliveries to the published hourly report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterhouse.ingest.deliveries import DeliverySource
from meterhouse.ingest.landing import LandingArea
from meterhouse.ingest.raw import Ingestion, registered_deliveries
from meterhouse.plans.incremental import SOURCE_VERSION
from meterhouse.plans.marts import refresh_marts
from meterhouse.plans.models import fact_rows
from meterhouse.reports.hourly import HourlySummary
from meterhouse.sources.datasets import DELIVERY
from meterhouse.sources.segments import Segment, read_segments
from meterhouse.sources.snapshots import Snapshot
from meterhouse.sources.tables import VersionedTable
from meterhouse.sources.warehouse import Warehouse

EDITION_SCHEMA = "through_month string, pickup_hour bigint, trip_count bigint, total_revenue double, avg_tip_pct double"


def ingest_and_publish_reports(
    landing: LandingArea,
    warehouse: Warehouse,
    source: DeliverySource,
    periods: Iterable[tuple[int, int]],
) -> VersionedTable:
    """Ingest deliveries, and after each one refresh and test the marts and publish an edition of the hourly report.

    An edition covers the deliveries up to its month, regardless of arrival order. Only the new delivery's facts are
    read, since hourly aggregates for the others are already stored. Returns the table of all editions. A failed test
    aborts the run before its edition is published. A rerun publishes the pending edition without republishing others.
    """
    editions = warehouse.table("reports.hourly_editions").create(
        StructType.fromDDL(EDITION_SCHEMA)
    )
    summary = HourlySummary(warehouse.table("reports.hourly_summary"))

    def publish_edition(snapshot: Snapshot) -> None:
        if (
            DELIVERY not in snapshot.summary
            or editions.snapshot().progress.get(SOURCE_VERSION) == snapshot.version
        ):
            return
        refresh_marts(warehouse, snapshot.version)
        paths_by_month = {
            str(delivery.period): delivery.path
            for delivery in registered_deliveries(landing, snapshot)
        }
        for month, path in paths_by_month.items():
            if summary.table.snapshot().progress.get(month) != path:
                summary.take_in(
                    month,
                    _read_delivery_facts(path, warehouse, snapshot),
                    progress={month: path},
                )
        through_month = snapshot.summary[DELIVERY]
        report = summary.report(
            {month for month in paths_by_month if month <= through_month}
        )
        edition = report.withColumn("through_month", lit(through_month))
        editions.append(edition, progress={SOURCE_VERSION: snapshot.version})

    Ingestion(landing, warehouse.raw, on_written=publish_edition).run(source, periods)
    return editions


def _read_delivery_facts(
    delivery_path: str, warehouse: Warehouse, raw_snapshot: Snapshot
) -> DataFrame:
    """Return the fact rows for one delivery.

    Reads the fact table's last write if it contains only this delivery. Otherwise, intervening loads by other jobs
    have mixed these rows with others, so they are recomputed from the delivery's files.
    """
    is_last_write = (
        [segment.path for segment in raw_snapshot.added] == [delivery_path]
        and _last_write_derived_from(warehouse.staging, raw_snapshot)
        and _last_write_derived_from(warehouse.fact, warehouse.staging.snapshot())
    )
    if is_last_write:
        return warehouse.fact.read_last_write()
    return fact_rows(
        read_segments(warehouse.spark, [Segment(delivery_path)], raw_snapshot.schema)
    )


def _last_write_derived_from(table: VersionedTable, source: Snapshot) -> bool:
    """Return whether the table's last write was derived solely from the last write of its source."""
    latest_snapshot = table.snapshot()
    parent_snapshot = table.log.find(latest_snapshot.parent)
    if latest_snapshot.operation == source.operation == "append":
        return (
            parent_snapshot is not None
            and parent_snapshot.progress.get(SOURCE_VERSION) == source.parent
        )
    return latest_snapshot.operation == "overwrite" and len(source.added) == len(
        source.segments
    )
