"""Structured Streaming job definitions.

None of these jobs sets a watermark. Some trips arrive months late and faulty clocks date others years ahead, so a
watermark would drop valid rows. Each job instead keeps inherently small state, or uses a stored table as its state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.wallclock import hour_start
from meterhouse.lifecycle.corrections import apply_changes
from meterhouse.operators.matching import find_new_rows
from meterhouse.plans.marts import TRIP_TESTS, trip_models
from meterhouse.plans.models import (
    BY_PICKUP_MONTH,
    repartition_by_month,
    fact_rows,
    staged_trips,
    trip_facts,
)
from meterhouse.quality.checks import enforce_tests
from meterhouse.quality.monitors import rejection_rates
from meterhouse.reports.metrics import metric_expressions
from meterhouse.sources.datasets import DELIVERY, PICKUP
from meterhouse.sources.layouts import Layout
from meterhouse.sources.tables import VersionedTable
from meterhouse.streaming.arrivals import FileStream


def start_mart_refresh(
    stream: FileStream, staging: VersionedTable, fact: VersionedTable
) -> StreamingQuery:
    """Append incoming raw trips to the staging and fact tables, then validate the new rows. A failure stops the job.

    The models are row-level transformations, so the result matches a full rebuild regardless of arrival order.
    """
    staged_df = staged_trips(stream.read())
    staging.create(staged_df.schema.toNullable(), BY_PICKUP_MONTH)
    fact.create(fact_rows(staged_df).schema.toNullable(), BY_PICKUP_MONTH)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_segments = staging.stage(repartition_by_month(batch_df))
        new_trips_df = staging.read_staged(staging_segments)
        fact_segments = fact.stage(fact_rows(new_trips_df))
        stream.commit_once(staging, staging_segments, batch_id)
        stream.commit_once(fact, fact_segments, batch_id)
        enforce_tests(
            trip_models(new_trips_df, fact.read_staged(fact_segments)), TRIP_TESTS
        )

    return stream.start(staged_df, "append", write_batch)


def start_deduplication(
    stream: FileStream, table: VersionedTable, layout: Layout = BY_PICKUP_MONTH
) -> StreamingQuery:
    """Stage incoming trips, deduplicating rows within and across deliveries.

    Streaming state would grow as large as the table, so the table itself is used instead: each batch is compared
    with the partitions that cover its pickup times.
    """
    staged_df = staged_trips(stream.read()).drop(DELIVERY)
    table.create(staged_df.schema.toNullable(), layout)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        stream.commit_once(
            table, table.stage(find_new_rows(table, batch_df, layout)), batch_id
        )

    return stream.start(staged_df, "append", append_new_rows)


def start_change_merge(
    stream: FileStream, trips: VersionedTable, change_log: VersionedTable
) -> StreamingQuery:
    """Merge incoming upserts and deletes into the trips table, tolerating late and duplicate changes.

    The ``change_log`` table records the applied changes and serves as the job's state.
    """
    return stream.start(
        stream.read(),
        "append",
        lambda batch_df, _batch_id: apply_changes(trips, change_log, batch_df),
    )


def start_hourly_windows(
    stream: FileStream, zones_df: DataFrame, table: VersionedTable
) -> StreamingQuery:
    """Maintain trip counts, revenue and tips per hour and pickup borough. State is one row per group."""
    boroughs_df = zones_df.selectExpr("location_id AS pu_location_id", "borough")
    hourly_df = (
        trip_facts(stream.read())
        .join(boroughs_df, "pu_location_id", "left")
        .groupBy(hour_start(col(PICKUP)).alias("window_start"), "borough")
        .agg(*metric_expressions("trip_count", "total_revenue", "total_tips"))
    )
    return _start_complete_mode_sink(stream, hourly_df, table)


def start_load_monitor(stream: FileStream, table: VersionedTable) -> StreamingQuery:
    """Maintain row counts, rejection rates and alerts per delivery and vendor. State is one row per group."""
    return _start_complete_mode_sink(stream, rejection_rates(stream.read()), table)


def _start_complete_mode_sink(
    stream: FileStream, aggregated_df: DataFrame, table: VersionedTable
) -> StreamingQuery:
    """Overwrite the table with the complete result of a streaming aggregation after each micro-batch."""
    table.create(aggregated_df.schema.toNullable())

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    return stream.start(aggregated_df, "complete", overwrite_table)
