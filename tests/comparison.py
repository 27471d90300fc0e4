"""Assertions that compare a DataFrame with a DuckDB query result or with expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``.

    Parquet statistics ignore NaN, so DuckDB is configured not to rely on them.
    """
    connection = duckdb.connect()
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``statement`` run in DuckDB over ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(statement)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple[str, str]:
    """Return a key that sorts by non-float values first, so rounding error rarely affects row order."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), repr(
        [f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row]
    )
