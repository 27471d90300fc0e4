"""Build the zone dimension and its SCD Type 2 history, and join trips to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from meterhouse.functions.wallclock import day_of
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.temporal import (
    as_of_join,
    build_scd2_history,
    update_scd2_history,
)
from meterhouse.quality.checks import DataTest, enforce_tests
from meterhouse.sources.datasets import PICKUP
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import VersionedTable

ZONE_KEY = ["location_id"]
ZONE_ATTRIBUTES = ["borough", "zone_name", "service_zone"]


def build_zone_dimension(table: VersionedTable, lookup: DataFrame) -> DataFrame:
    """Write and return the zone dimension. Raises ``DataTestsFailed`` on duplicate IDs, which would fan out joins."""
    zones = lookup.select(*ZONE_KEY, *ZONE_ATTRIBUTES)
    enforce_tests(
        {"dim_zones": zones}, [DataTest("dim_zones", "location_id", "unique")]
    )
    return table.replace(zones).read()


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone name to each trip, with nulls for unknown zones.

    Spark broadcasts the lookup if its files are small enough and otherwise uses a shuffle join.
    """
    for role, key in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        lookup = zones.selectExpr(
            f"location_id AS {key}",
            f"borough AS {role}_borough",
            f"zone_name AS {role}_zone",
        )
        trips = trips.join(lookup, key, "left").select(
            *trips.columns, f"{role}_borough", f"{role}_zone"
        )
    return trips


def build_zone_history(extracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from repeated extracts of the zone lookup."""
    return build_scd2_history(extracts, ZONE_KEY, "extracted_at", ZONE_ATTRIBUTES)


def update_zone_history(table: VersionedTable, extracts: DataFrame) -> None:
    """Create or update the history table from ``extracts``, which may be duplicated or arrive out of order.

    Applied extracts are stored alongside the table so they can be replayed in order when an extract arrives late.
    """
    extracts = extracts.select(*ZONE_KEY, "extracted_at", *ZONE_ATTRIBUTES)
    applied_table = VersionedTable(table.location / "applied_extracts").create(
        extracts.schema.toNullable()
    )
    applied = applied_table.read()
    applied_table.append(extracts.subtract(applied))
    if table.exists():
        table.replace(
            update_scd2_history(
                table.read(),
                applied,
                extracts,
                ZONE_KEY,
                "extracted_at",
                ZONE_ATTRIBUTES,
            )
        )
    else:
        table.replace(build_zone_history(applied_table.read()))


def revenue_by_zone_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate trip count and fare revenue by the pickup zone version in effect at pickup time.

    The exact pickup time matters only on days when the zone changed. All other trips are pre-aggregated by zone and
    day to reduce the input to the as-of join.
    """
    key = "pu_location_id"
    versions = materialize(
        history.select(
            col("location_id").alias(key), "valid_from", "borough", "zone_name"
        )
    )
    change_days = versions.select(
        key, day_of(col("valid_from")).alias("pickup_date"), lit(True).alias("changed")
    )
    as_of_time = when(col("changed"), col(PICKUP)).otherwise(
        col("pickup_date").cast("timestamp_ntz")
    )
    totals = materialize(
        lookup_join(facts, change_days.distinct(), [key, "pickup_date"])
        .groupBy(key, as_of_time.alias("moment"))
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    )
    return (
        as_of_join(totals, versions, [key], "moment")
        .groupBy(key, "valid_from", "borough", "zone_name")
        .agg(F.sum("trips").alias("trip_count"), F.sum("fares").alias("total_revenue"))
    )
