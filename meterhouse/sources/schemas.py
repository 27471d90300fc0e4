"""Schema validation and enforcement against a table's declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import DataType, StructType

# Each type can be losslessly widened to any later type in the same chain.
_WIDENINGS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("float", "double"),
)


class SchemaMismatch(ValueError):
    """Raised when columns or types are incompatible with the table schema."""


def widens_to(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``source_type`` equals ``target_type`` or can be losslessly widened to it."""
    source = source_type.simpleString()
    target = target_type.simpleString()
    return source == target or any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENINGS
    )


def check_types(source_schema: StructType, target_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if a column in both schemas cannot be losslessly read as its target type.

    Column names are matched case-insensitively, as Spark does on read.
    """
    target_types = {field.name.lower(): field.dataType for field in target_schema}
    for field in source_schema:
        expected = target_types.get(field.name.lower(), field.dataType)
        if not widens_to(field.dataType, expected):
            actual = field.dataType.simpleString()
            raise SchemaMismatch(
                f"Column {field.name} is {actual}, but the table has {expected.simpleString()}"
            )


def conform_to_schema(
    df: DataFrame, schema: StructType, also: Sequence[str] = ()
) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``schema``, followed by any ``also`` columns present.

    Missing or unknown columns and lossy casts raise ``SchemaMismatch`` immediately. A null in a non-nullable column
    fails the job when the DataFrame is evaluated.
    """
    source_types = {
        field.name: field.dataType for field in df.schema if field.name not in also
    }
    if source_types.keys() != set(schema.names):
        raise SchemaMismatch(
            f"Columns missing or unknown: {sorted(source_types.keys() ^ set(schema.names))}"
        )
    check_types(df.schema, schema)
    cast_exprs = {}
    for field in schema:
        if not field.nullable:
            null_error = raise_error(f"Required column {field.name} is null")
            cast_exprs[field.name] = coalesce(
                col(field.name).cast(field.dataType), null_error
            )
        elif source_types[field.name] != field.dataType:
            cast_exprs[field.name] = col(field.name).cast(field.dataType)
    return df.withColumns(cast_exprs).select(
        *schema.names, *(name for name in also if name in df.columns)
    )
