"""Parse text batches against a schema contract and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when
from pyspark.sql.types import StructType

from meterhouse.functions.parsing import parse_as, trim_to_null
from meterhouse.sources.layouts import Layout
from meterhouse.sources.segments import (
    partition_folders,
    segments_in,
    write_partitioned,
)
from meterhouse.sources.tables import VersionedTable

LOADED_BATCHES = "loaded_batches"

_VERDICT_LAYOUT = Layout("verdict", "value")


def validate(batch_df: DataFrame, contract: StructType) -> DataFrame:
    """Cast string columns to the types declared in ``contract``; missing and malformed values become null.

    Adds ``bad_columns``, the comma-separated names of the columns that are malformed, or required but missing. Invalid
    rows also get ``original``, a struct of their raw string values.
    """
    typed_df = batch_df.withColumn("original", struct(*contract.names)).withColumns(
        {
            field.name: parse_as(
                trim_to_null(col(field.name)), field.dataType.simpleString()
            )
            for field in contract
        }
    )
    error_exprs = []
    for field in contract:
        expects_value = (
            trim_to_null(col("original")[field.name]).isNotNull()
            if field.nullable
            else lit(True)
        )
        error_exprs.append(when(col(field.name).isNull() & expects_value, field.name))
    validated_df = typed_df.withColumn("bad_columns", concat_ws(",", *error_exprs))
    return validated_df.withColumn(
        "original", expr("if(bad_columns = '', NULL, original)")
    )


def load_text_batch(
    batch_df: DataFrame,
    batch_id: str,
    contract: StructType,
    accepted_table: VersionedTable,
    quarantine_table: VersionedTable,
) -> None:
    """Append parsed valid rows to ``accepted_table``, and quarantine invalid rows with their raw text and errors.

    Parsing dominates the cost, so all rows are written in one pass and the invalid partition is moved to quarantine.
    Each table commits ``batch_id`` with its rows, so the load is idempotent, even if resumed between the two commits.
    """
    validated_df = validate(batch_df, contract)
    accepted_table.create(
        validated_df.drop("original", "bad_columns").schema.toNullable()
    )
    quarantine_table.create(validated_df.schema.toNullable())
    if batch_id in _get_loaded_batches(
        accepted_table
    ) and batch_id in _get_loaded_batches(quarantine_table):
        return

    output_dir = accepted_table.new_data_folder()
    validation_status = expr("if(bad_columns = '', 'good', 'bad')")
    write_partitioned(
        validated_df.withColumn(_VERDICT_LAYOUT.column, validation_status),
        output_dir,
        [_VERDICT_LAYOUT],
        validated_df.columns,
    )
    partition_dirs = partition_folders(output_dir, _VERDICT_LAYOUT)
    if "bad" in partition_dirs and batch_id not in _get_loaded_batches(
        quarantine_table
    ):
        quarantine_table.data_folder.make_folder()
        quarantine_dir = quarantine_table.new_data_folder()
        partition_dirs["bad"].move_to(quarantine_dir)
        partition_dirs["bad"] = quarantine_dir
    for table, partition_dir in (
        (quarantine_table, partition_dirs.get("bad")),
        (accepted_table, partition_dirs.get("good")),
    ):
        if batch_id not in (loaded_batch_ids := _get_loaded_batches(table)):
            segments = segments_in(partition_dir, None) if partition_dir else []
            table.append_segments(
                segments, progress={LOADED_BATCHES: [*loaded_batch_ids, batch_id]}
            )


def _get_loaded_batches(table: VersionedTable) -> list[str]:
    return table.snapshot().progress.get(LOADED_BATCHES, [])
