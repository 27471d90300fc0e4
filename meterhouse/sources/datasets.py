"""Input datasets. Each is a directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.sources.locations import Location

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DELIVERY = "load_month"

# Trips have no ID column. A cab starts only one trip at a time, so these columns form a natural key.
TRIP_KEY = ["medallion_id", PICKUP]

RAW_TRIP_SCHEMA = f"""
    {DELIVERY} string, medallion_id bigint, vendor_id bigint, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz,
    passenger_count bigint, trip_distance double, rate_code bigint, store_and_fwd_flag string,
    pu_location_id bigint, do_location_id bigint, payment_type bigint, fare_amount double, extra double,
    tip_amount double, tolls_amount double, congestion_surcharge double, total_amount double
"""

TRIP_CHANGE_SCHEMA = f"""
    change_id bigint, changed_at timestamp_ntz, change_type string,
    medallion_id bigint, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz,
    passenger_count bigint, trip_distance double, fare_amount double, tip_amount double, payment_type bigint
"""

# Columns the models require in each delivery. Additional columns are passed through.
TRIP_CONTRACT = f"""
    {PICKUP} timestamp_ntz NOT NULL,
    {DROPOFF} timestamp_ntz,
    passenger_count bigint,
    trip_distance double,
    fare_amount double,
    tip_amount double,
    payment_type bigint
"""


def input_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    """Return the location of an input table."""
    return Location(spark, data_dir) / f"{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(str(input_location(spark, data_dir, table_name)))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips table from a dataset."""
    return read_input(spark, data_dir, "taxi_trips")


def export_sample(
    source: Location, target: Location, num_rows: int = 10_000
) -> DataFrame:
    """Write up to ``num_rows`` arbitrary rows from a Parquet source to a new directory and read them back."""
    source_df = source.spark.read.parquet(str(source))
    file_path_col = col("_metadata.file_path")
    # Writing after limit() launches a task per input split, so first prune the scan to only the files needed.
    sample_files = sorted(
        {uri for (uri,) in source_df.select(file_path_col).take(num_rows)}
    )
    source_df.filter(file_path_col.isin(sample_files)).limit(num_rows).write.parquet(
        str(target)
    )
    return source.spark.read.parquet(str(target))
