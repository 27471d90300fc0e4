"""Queries that run data tests, profiles and monitors on a dataset directory."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterhouse.operators.compare import diff_rows
from meterhouse.operators.trimming import trim_outliers
from meterhouse.plans.models import (
    BY_DELIVERY,
    calendar,
    fact_rows,
    staged_trips,
    trip_facts,
)
from meterhouse.quality import checks, monitors, profiles
from meterhouse.sources.datasets import (
    DELIVERY,
    TRIP_CONTRACT,
    TRIP_KEY,
    read_input,
    read_trips,
)
from meterhouse.sources.frames import union_all
from meterhouse.sources.warehouse import Warehouse

AMOUNT_RULES = {
    "fare_not_negative": "fare_amount >= 0",
    "tip_is_valid": "tip_amount >= 0 AND NOT isnan(tip_amount)",
}


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged trips: value ranges, counts of invalid values, and time bounds."""
    return profiles.value_ranges(staged_trips(read_trips(spark, data_dir)))


def preview_trips(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return up to ``size`` arbitrary staged trips."""
    return staged_trips(read_trips(spark, data_dir)).limit(size)


def inverted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest raw trips with a negative duration."""
    return profiles.earliest_negative_duration_trips(read_trips(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer. The nonexistent ``absent`` table demonstrates how read failures are reported."""
    raw = read_trips(spark, data_dir)
    # The fact table is a projection of the intermediate model, so both layers share one count.
    read_facts = partial(fact_rows, raw)
    layers = {
        "raw": lambda: raw,
        "staging": lambda: staged_trips(raw),
        "intermediate": read_facts,
        "marts": read_facts,
        "absent": Warehouse.temporary(spark).table("marts.absent").read,
        "calendar": lambda: calendar(spark),
    }
    return profiles.row_counts(spark, layers)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected and remaining rows for each delivery and cleaning rule."""
    return profiles.rule_funnel(read_trips(spark, data_dir))


def stray_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each delivery by pickup month to detect late-arriving rows and bad timestamps."""
    return profiles.pickup_months_by_delivery(read_trips(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, distance and tip quantiles per delivery, for choosing outlier thresholds and detecting drift."""
    staged = staged_trips(read_trips(spark, data_dir))
    return profiles.estimate_quantiles(
        staged, ["fare_amount", "trip_distance", "tip_amount"], [1, 25, 50, 75, 99]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cabs, routes and trip keys per delivery and overall, as a cheap coverage check."""
    keys = {
        "cabs": ["medallion_id"],
        "routes": ["pu_location_id", "do_location_id"],
        "trip_keys": TRIP_KEY,
    }
    return profiles.estimate_distinct_counts(read_trips(spark, data_dir), keys)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null test on every column of the raw trips. Use ``checks.null_rows`` to get the failing rows."""
    return checks.null_counts(read_trips(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys (cab and pickup time) in the raw trips."""
    return checks.find_duplicate_keys(read_trips(spark, data_dir), TRIP_KEY)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and zones in the trip facts that are missing from the calendar or the zone lookup."""
    zones = read_input(spark, data_dir, "taxi_zones").select("location_id")
    parents = {
        "pickup_date": calendar(spark).select("date_key"),
        "pu_location_id": zones,
        "do_location_id": zones,
    }
    return checks.find_orphan_keys(trip_facts(read_trips(spark, data_dir)), parents)


def check_expression(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = AMOUNT_RULES
) -> DataFrame:
    """List the raw trips that violate ``rules``. The default rules check for negative fares and invalid tips."""
    violations = checks.find_rule_violations(read_trips(spark, data_dir), rules)
    return violations.select("rule", DELIVERY, *TRIP_KEY, "fare_amount", "tip_amount")


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed tables and the fact table against the contract's columns, types and nullability."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("taxi_trips", "archive_trips", "text_trips")
    }
    tables["fct_trips"] = fact_rows(tables["taxi_trips"])
    contract = StructType.fromDDL(TRIP_CONTRACT)
    return union_all(
        checks.contract_report(df, contract).select(lit(name).alias("subject"), "*")
        for name, df in tables.items()
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the row count and the age of the latest trip in each delivery."""
    return monitors.measure_freshness(read_trips(spark, data_dir))


def daily_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 4, 30),
) -> DataFrame:
    """Flag days whose trip count is far from the recent same-weekday mean, a sign of missing or duplicated data."""
    return monitors.volume_alerts(trip_facts(read_trips(spark, data_dir)), start, end)


def trim_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a plausible fare-per-mile range for each pickup zone by iteratively trimming outliers."""
    return trim_outliers(
        trip_facts(read_trips(spark, data_dir)), ["pu_location_id"], "fare_per_mile"
    ).selectExpr(
        "pu_location_id",
        "row_count AS trip_count",
        "kept_count",
        "passes AS rounds",
        "mean AS mean_fare_per_mile",
        "low AS min_fare_per_mile",
        "high AS max_fare_per_mile",
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reissued deliveries with their originals row by row, and list every difference."""
    reissued = read_input(spark, data_dir, "reissued_trips")
    was_reissued = BY_DELIVERY.within(BY_DELIVERY.row_counts(reissued).keys())
    return diff_rows(read_trips(spark, data_dir).filter(was_reissued), reissued)
