"""Load, correction, time travel and table evolution queries that read a dataset directory into temporary tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from meterhouse.functions.wallclock import month_of
from meterhouse.lifecycle import corrections, loads
from meterhouse.lifecycle.compaction import rewrite_all
from meterhouse.lifecycle.inspection import aggregate_by_partition
from meterhouse.lifecycle.versions import aggregate_by_version
from meterhouse.plans.marts import build_marts, refresh_marts, write_facts
from meterhouse.plans.models import BY_DELIVERY, BY_PICKUP_DAY, fact_rows, staged_trips
from meterhouse.sources.datasets import (
    DELIVERY,
    DROPOFF,
    PICKUP,
    read_input,
    read_trips,
)
from meterhouse.sources.frames import create_small_df, union_all
from meterhouse.sources.tables import VERSION, VersionedTable
from meterhouse.sources.warehouse import Warehouse

ORDER_SCHEMA = "id bigint NOT NULL, name string, category string, amount double"

# Maps legacy column names in the archive to their current names.
ARCHIVE_RENAMES = {
    "pickup_datetime": PICKUP,
    "dropoff_datetime": DROPOFF,
    "surcharge": "extra",
}

# Default timestamps for time travel reads.
AS_OF_TIMES = (
    datetime(2025, 1, 15),
    datetime(2025, 2, 1, 6),
    datetime(2025, 4, 1, 5, 59, 59),
    datetime(2025, 4, 15),
    datetime(2025, 6, 1),
)


def append_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order batches, reject those that violate a NOT NULL constraint, and report totals for each version."""
    orders = (
        Warehouse.temporary(spark)
        .table("sales.orders")
        .create(StructType.fromDDL(ORDER_SCHEMA))
    )
    batch_results = loads.append_valid_batches(
        orders, read_input(spark, data_dir, "order_batches"), "batch_no"
    )
    totals = aggregate_by_version(
        orders, [_row_count("table_rows"), F.sum("amount").alias("table_amount")]
    )
    return batch_results.join(totals, VERSION, "left").selectExpr(
        "batch_no",
        "batch_rows",
        "incomplete_rows AS null_ids",
        "accepted",
        f"if(accepted, {VERSION}, NULL) AS {VERSION}",
        "coalesce(table_rows, 0) AS table_rows",
        "table_amount",
    )


def audit_then_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish for each delivery, and return the audit results with the totals visible to readers."""
    warehouse = Warehouse.temporary(spark)
    fact = warehouse.fact
    audits = warehouse.table("audit.deliveries")
    loads.audit_and_publish(
        read_trips(spark, data_dir), fact, warehouse.table("audit.held_trips"), audits
    )
    totals = aggregate_by_version(
        fact, [_row_count("visible_trips"), _fare_total("visible_revenue")]
    )
    return audits.read().join(totals, VERSION, "left").drop(VERSION).fillna(0)


def publish_held_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve and publish each quarantined delivery, then approve all deliveries again to demonstrate idempotency."""
    warehouse = Warehouse.temporary(spark)
    fact = warehouse.fact
    quarantine = warehouse.table("audit.held_trips")
    audits = warehouse.table("audit.deliveries")
    loads.audit_and_publish(read_trips(spark, data_dir), fact, quarantine, audits)
    for table, progress_key in (
        (quarantine, loads.HELD_DELIVERIES),
        (fact, loads.PUBLISHED_DELIVERIES),
    ):
        for delivery in table.snapshot().progress.get(progress_key, []):
            loads.publish_held(fact, quarantine, delivery)

    commits = [
        (snapshot.version, snapshot.summary[DELIVERY]) for snapshot in fact.history()
    ]
    totals = aggregate_by_version(
        fact, [_row_count("visible_trips"), _fare_total("visible_revenue")]
    )
    publish_stats = (
        create_small_df(spark, commits, f"{VERSION} bigint, {DELIVERY} string")
        .join(
            fact.read_appended(after=0).groupBy(VERSION).agg(_row_count("trip_count")),
            VERSION,
            "left",
        )
        .groupBy(DELIVERY)
        .agg(
            F.min(VERSION).alias(VERSION),
            _row_count("times_published"),
            F.sum("trip_count").alias("trip_count"),
        )
    )
    audit_results = (
        audits.read()
        .selectExpr(DELIVERY, "NOT published AS was_held")
        .join(publish_stats, DELIVERY)
    )
    return (
        audit_results.join(totals, VERSION, "left")
        .select(*audit_results.columns, *totals.columns[1:])
        .fillna(0)
    )


def reload_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite reissued deliveries in the raw table twice, without duplicating rows or affecting other months."""
    raw = Warehouse.temporary(spark).raw.replace(
        read_trips(spark, data_dir), BY_DELIVERY
    )
    reissued = read_input(spark, data_dir, "reissued_trips")
    loads.reload_deliveries(raw, reissued)
    loads.reload_deliveries(raw, reissued)
    return (
        raw.read()
        .groupBy(DELIVERY, _pickup_month())
        .agg(_row_count(), _fare_total(), _tip_total())
    )


def refresh_fact_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload reissued deliveries into the fact table, rewriting only the affected pickup months."""
    fact = write_facts(
        Warehouse.temporary(spark).fact, read_trips(spark, data_dir), also=[DELIVERY]
    )
    base_version = fact.snapshot().version
    affected_months = loads.reload_facts(
        fact, read_input(spark, data_dir, "reissued_trips")
    )
    monthly_totals = _compare_with_version(base_version, fact, _pickup_month())
    monthly_totals = monthly_totals.withColumnsRenamed(
        {"rows_before": "trips_before", "rows_after": "trips_after"}
    )
    return monthly_totals.withColumn(
        "affected", col("pickup_month").cast("string").isin(sorted(affected_months))
    )


def refresh_marts_after_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the raw table's last delivery and a subsequent reload, then refresh the affected months."""
    trips = read_trips(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw = warehouse.raw.create(trips.schema, BY_DELIVERY)
    loads.append_deliveries(raw, trips)
    rollback_version = max(raw.snapshot().version - 1, 0)
    loads.reload_deliveries(raw, read_input(spark, data_dir, "reissued_trips"))
    build_marts(warehouse)
    layers = {"staging": warehouse.staging, "fact": warehouse.fact}
    base_snapshots = {layer: table.snapshot() for layer, table in layers.items()}
    raw.rollback(rollback_version)
    refresh_marts(warehouse)

    def summarize_layer_changes(layer: str) -> DataFrame:
        changed_segments = set(base_snapshots[layer].segments) ^ set(
            layers[layer].snapshot().segments
        )
        rewritten_partitions = {segment.partition for segment in changed_segments}
        return _compare_with_version(
            base_snapshots[layer].version, layers[layer], _pickup_month()
        ).select(
            lit(layer).alias("layer"),
            "pickup_month",
            "rows_before",
            "rows_after",
            F.round("fare_total", 2).alias("fare_total"),
            col("pickup_month")
            .cast("string")
            .isin(sorted(rewritten_partitions))
            .alias("affected"),
        )

    return union_all(map(summarize_layer_changes, layers))


def merge_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new trips by cab and pickup time, twice to show idempotency, and return the fact table."""
    trips = read_trips(spark, data_dir)
    changes = read_input(spark, data_dir, "trip_changes")
    fact = write_facts(
        Warehouse.temporary(spark).fact, trips, also=corrections.KEYED_FACT_COLUMNS
    )
    corrections.merge_corrections(fact, changes)
    corrections.merge_corrections(fact, changes)
    return fact.read()


def delete_voided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete voided trips from the staging table, and use time travel to compare it with the previous version."""
    staging = Warehouse.temporary(spark).staging.replace(
        staged_trips(read_trips(spark, data_dir)), BY_DELIVERY
    )
    base_version = staging.snapshot().version
    corrections.delete_voided(staging, read_input(spark, data_dir, "trip_changes"))
    return _compare_with_version(base_version, staging, col(DELIVERY)).selectExpr(
        DELIVERY,
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
        "fare_total",
    )


def read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries, overwrite the reissued ones, and return per-delivery totals for each table version."""
    trips = read_trips(spark, data_dir)
    raw = Warehouse.temporary(spark).raw.create(trips.schema, BY_DELIVERY)
    loads.append_deliveries(raw, trips)
    loads.reload_deliveries(raw, read_input(spark, data_dir, "reissued_trips"))
    return aggregate_by_version(
        raw, [_row_count(), _fare_total(), _tip_total()], by=[DELIVERY]
    )


def incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally read the rows appended after version 1, across a compaction that rewrites their files."""
    trips = read_trips(spark, data_dir)
    raw = Warehouse.temporary(spark).raw.create(trips.schema)
    for _, segments in sorted(raw.stage_batches(trips, DELIVERY).items()):
        if raw.append_segments(segments).version == 2:
            rewrite_all(raw)
    return raw.read_appended(after=min(1, raw.snapshot().version))


def pruned_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 2, 20, 12),
    end: datetime = datetime(2025, 3, 10),
) -> DataFrame:
    """Read a pickup time range from the fact table, using partition pruning to skip months outside the range."""
    return write_facts(
        Warehouse.temporary(spark).fact, read_trips(spark, data_dir)
    ).read_range(PICKUP, start, end)


def _compare_with_version(
    base_version: int, table: VersionedTable, key: Column
) -> DataFrame:
    """Return ``rows_before`` at ``base_version`` and the current ``rows_after`` and ``fare_total`` for each key."""
    current_version = table.snapshot().version
    totals = aggregate_by_version(
        table,
        [_row_count(), _fare_total()],
        by=[key],
        versions=[base_version, current_version],
    )
    return totals.groupBy(totals.columns[1]).agg(
        expr(f"sum(if({VERSION} = {base_version}, row_count, 0)) AS rows_before"),
        expr(f"sum(if({VERSION} = {current_version}, row_count, 0)) AS rows_after"),
        expr(
            f"sum(fare_total) FILTER (WHERE {VERSION} = {current_version}) AS fare_total"
        ),
    )


def _pickup_month() -> Column:
    return month_of(col(PICKUP)).alias("pickup_month")


def _row_count(name: str = "row_count") -> Column:
    return count("*").alias(name)


def _fare_total(name: str = "fare_total") -> Column:
    return F.sum("fare_amount").alias(name)


def _tip_total() -> Column:
    return F.sum("tip_amount").alias("tip_total")
