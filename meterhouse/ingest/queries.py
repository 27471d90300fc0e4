"""Ingestion queries that load from a dataset directory into a temporary landing area and warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from meterhouse.ingest.validation import load_text_batch
from meterhouse.sources.datasets import (
    DELIVERY,
    PICKUP,
    TRIP_CONTRACT,
    export_sample,
    input_location,
    read_input,
    read_trips,
)
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.scratch import RunFolder
from meterhouse.sources.tables import VERSION
from meterhouse.sources.warehouse import Warehouse


def sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 10,000 raw trips as a small Parquet sample with the source's schema, and read it back."""
    return export_sample(
        input_location(spark, data_dir, "taxi_trips"), RunFolder(spark) / "sample"
    )


def validate_landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trips delivered as text, load valid rows, quarantine the rest, and return each row's validation result."""
    warehouse = Warehouse.temporary(spark)
    accepted_table = warehouse.table("raw.typed_trips")
    quarantine_table = warehouse.table("quarantine.text_trips")
    batch_df = read_input(spark, data_dir, "text_trips")
    batch_id = str(input_location(spark, data_dir, "text_trips"))
    load_text_batch(
        batch_df,
        batch_id,
        StructType.fromDDL(TRIP_CONTRACT),
        accepted_table,
        quarantine_table,
    )
    validated_df = (
        accepted_table.read()
        .withColumn("bad_columns", lit(""))
        .unionByName(quarantine_table.read().drop("original"))
    )
    return validated_df.withColumn("accepted", col("bad_columns") == "")
