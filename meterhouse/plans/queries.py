"""Entry points that build the warehouse models from a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.functions.wallclock import timestamp_ntz_lit
from meterhouse.plans import models, zones
from meterhouse.plans.marts import FACT_TESTS, build_marts, write_facts
from meterhouse.quality.checks import DataTest, enforce_tests
from meterhouse.sources.datasets import TRIP_KEY, input_location, read_input, read_trips
from meterhouse.sources.warehouse import Warehouse


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from raw trips with valid timestamps, partitioned by pickup month."""
    staged = models.staged_trips(
        models.repartition_by_month(read_trips(spark, data_dir))
    )
    return (
        Warehouse.temporary(spark)
        .staging.replace(staged, models.BY_PICKUP_MONTH)
        .read()
    )


def int_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop outliers from the staged trips and add duration, tip-to-fare ratio and fare per mile."""
    return models.enrich_trips(models.staged_trips(read_trips(spark, data_dir)))


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the trip fact table, partitioned by pickup month."""
    facts = write_facts(
        Warehouse.temporary(spark).fact, read_trips(spark, data_dir)
    ).read()
    enforce_tests({"fct_trips": facts}, FACT_TESTS)
    return facts


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension, extending its default range to cover the pickup date of every fact trip."""
    days = models.build_covering_calendar(
        models.trip_facts(read_trips(spark, data_dir))
    )
    return Warehouse.temporary(spark).calendar.replace(days).read()


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected raw trips to a quarantine table, each with the layer and rule that rejected it."""
    quarantine = Warehouse.temporary(spark).table("quarantine.trips")
    return quarantine.replace(
        models.rejected_trips(read_trips(spark, data_dir)).hint("rebalance")
    ).read()


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact row per medallion and pickup time, and test that its surrogate key is unique and non-null."""
    trips = models.unique_trips(models.trip_facts(read_trips(spark, data_dir)))
    stored_trips = (
        Warehouse.temporary(spark).table("marts.unique_trips").replace(trips).read()
    )
    tests = [
        DataTest("unique_trips", "trip_key", "not_null"),
        DataTest("unique_trips", "trip_key", "unique"),
    ]
    enforce_tests({"unique_trips": stored_trips}, tests)
    return stored_trips


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension and enrich each fact trip with its pickup and dropoff borough and zone name."""
    dimension = zones.build_zone_dimension(
        Warehouse.temporary(spark).zones, read_input(spark, data_dir, "taxi_zones")
    )
    facts = models.trip_facts(read_trips(spark, data_dir))
    trips = facts.select(
        *TRIP_KEY, "pu_location_id", "do_location_id", "fare_amount", "tip_amount"
    )
    return zones.with_zone_names(trips, dimension)


def zone_history(
    spark: SparkSession, data_dir: str, update_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Write an SCD Type 2 zone history from the extracts before ``update_from``, then merge in the rest."""
    extracts = read_input(spark, data_dir, "zone_extracts")
    table = Warehouse.temporary(spark).table("marts.zone_history")
    is_newer = col("extracted_at") >= timestamp_ntz_lit(update_from)
    zones.update_zone_history(table, extracts.filter(~is_newer))
    zones.update_zone_history(table, extracts.filter(is_newer))
    return table.read()


def trips_by_zone_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and revenue by the pickup zone version in effect at pickup time."""
    history = zones.build_zone_history(read_input(spark, data_dir, "zone_extracts"))
    return zones.revenue_by_zone_version(
        models.trip_facts(read_trips(spark, data_dir)), history
    )
