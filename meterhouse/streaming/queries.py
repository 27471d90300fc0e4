"""Run the streaming jobs over a dataset replayed as incoming files, restarting them between batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from meterhouse.plans.models import BY_PICKUP_MONTH, repartition_by_month, trip_facts
from meterhouse.plans.rules import CHECKED_COLUMNS
from meterhouse.sources.datasets import (
    DELIVERY,
    RAW_TRIP_SCHEMA,
    TRIP_CHANGE_SCHEMA,
    read_input,
    read_trips,
)
from meterhouse.sources.layouts import STRAY_FLAG
from meterhouse.sources.scratch import RunFolder, create_scratch_dir
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import jobs
from meterhouse.streaming.arrivals import FileStream, Replay


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the staging and fact tables, stopping after the first delivery and restarting for the rest."""
    warehouse = Warehouse.temporary(spark)
    with _replay_stream(
        read_trips(spark, data_dir), col(DELIVERY), RAW_TRIP_SCHEMA
    ) as (replay, stream):
        for num_batches in (1, len(replay.waiting)):
            replay.release(num_batches)
            jobs.start_mart_refresh(
                stream, warehouse.staging, warehouse.fact
            ).awaitTermination()
    return warehouse.fact.read()


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming trips, deduplicating rows within and across deliveries."""
    table = Warehouse.temporary(spark).table("staging.distinct_trips")
    with _replay_stream(
        read_trips(spark, data_dir), col(DELIVERY), RAW_TRIP_SCHEMA
    ) as (replay, stream):
        replay.run(lambda: jobs.start_deduplication(stream, table))
    return table.read()


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, revenue and tips per hour and pickup borough as deliveries arrive."""
    trips_df = read_trips(spark, data_dir).select(
        DELIVERY, "pu_location_id", *CHECKED_COLUMNS
    )
    zones_df = read_input(spark, data_dir, "taxi_zones")
    table = Warehouse.temporary(spark).table("reports.hourly_windows")
    with _replay_stream(trips_df, col(DELIVERY), RAW_TRIP_SCHEMA) as (replay, stream):
        replay.run(
            lambda: jobs.start_hourly_windows(
                _with_state_partition_per_core(stream), zones_df, table
            )
        )
    return table.read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor row counts and rejection rates per delivery and vendor as files arrive, flagging high rates."""
    trips_df = read_trips(spark, data_dir).select(
        DELIVERY, "vendor_id", *CHECKED_COLUMNS
    )
    table = Warehouse.temporary(spark).table("audit.load_monitor")
    with _replay_stream(trips_df, col(DELIVERY), RAW_TRIP_SCHEMA) as (replay, stream):
        replay.run(
            lambda: jobs.start_load_monitor(
                _with_state_partition_per_core(stream), table
            )
        )
    return table.read()


def stream_merge_changes(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge the change feed's corrections and deletes into the trips table as they arrive, and return the result."""
    changes_df = read_input(spark, data_dir, "trip_changes")
    warehouse = Warehouse.temporary(spark)
    trips = warehouse.table("marts.current_trips")
    change_log = warehouse.table("audit.applied_changes")
    trip_columns = changes_df.drop("change_id", "changed_at", "change_type").columns
    facts_df = trip_facts(repartition_by_month(read_trips(spark, data_dir)))
    trips.replace(facts_df.select(*trip_columns, STRAY_FLAG), BY_PICKUP_MONTH)
    with _replay_stream(
        changes_df, _change_id_bucket(changes_df, num_batches), TRIP_CHANGE_SCHEMA
    ) as (replay, stream):
        replay.run(lambda: jobs.start_change_merge(stream, trips, change_log))
    return trips.read()


@contextmanager
def _replay_stream(
    rows: DataFrame, arrival: Column, schema: str
) -> Iterator[tuple[Replay, FileStream]]:
    with create_scratch_dir(rows.sparkSession) as folder:
        replay = Replay(rows, arrival, folder)
        yield replay, FileStream(
            replay.inbox, schema, RunFolder(rows.sparkSession) / "checkpoint"
        )


def _with_state_partition_per_core(stream: FileStream) -> FileStream:
    """Return the stream with one state partition per core, which is enough for one row per hour or vendor."""
    return replace(
        stream, partitions=stream.inbox.spark.sparkContext.defaultParallelism
    )


def _change_id_bucket(changes_df: DataFrame, num_buckets: int) -> Column:
    """Assign each change to an equal-width ``change_id`` bucket. IDs increase in arrival order."""
    min_id, max_id = (
        changes_df.agg(F.min("change_id"), F.max("change_id")).fillna(0).first()
    )
    normalized_id = (col("change_id").cast("double") - min_id) / (max_id - min_id + 1.0)
    return least(floor(normalized_id * num_buckets), lit(num_buckets - 1))
